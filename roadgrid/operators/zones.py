"""Zone-side checks and per-zone and per-sensor placement summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.functions.geo import coordinates_text, multipolygon_first_ring, parse_point, valid_json
from roadgrid.functions.measure import N_MEASURES, mean_sums, mean_value, measure, with_measure
from roadgrid.functions.time import hour_instant
from roadgrid.operators.sizing import broadcast_if_small
from roadgrid.operators.spatial import first_container, zone_rings

_POLY = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"


def publish_zones(zones: DataFrame) -> DataFrame:
    """Every zone row unchanged plus ``geom_custom``, the coordinates as bracketed text."""
    return zones.select("zone_ord", "c_qu", "l_qu", "c_ar", "geom_x_y", "geom",
                        coordinates_text("geom").alias("geom_custom"))


def zone_geometry_audit(zones: DataFrame) -> DataFrame:
    """Per zone row: JSON type, rings, first-ring points and closure, holes,
    repeated ids and whether the row can place sensors."""
    v = F.try_parse_json(valid_json("geom"))
    gtype = F.try_variant_get(v, "$.type", "string")
    poly = F.when(gtype == "Polygon", F.try_variant_get(v, "$.coordinates", _POLY))
    multi = F.when(gtype == "MultiPolygon", F.try_variant_get(v, "$.coordinates", _MULTI))
    n_rings = F.when(poly.isNotNull(), F.size(poly)).when(
        multi.isNotNull(), F.aggregate(multi, F.lit(0), lambda acc, p: acc + F.size(p)))
    ring = F.coalesce(F.get(poly, 0), F.get(F.get(multi, 0), 0))
    n_points = F.size(ring)
    closed = F.when(n_points > 0, F.get(ring, 0) == F.get(ring, n_points - 1))
    repeated = F.count(F.lit(1)).over(Window.partitionBy("c_qu")) > 1
    usable = F.coalesce((gtype == "Polygon") & (F.size(F.get(poly, 0)) >= 4), F.lit(False))
    return zones.select(
        "zone_ord", "c_qu", F.when(v.isNotNull(), gtype).alias("geom_type"),
        F.when(v.isNotNull(), n_rings).cast("int").alias("n_rings"),
        F.when(ring.isNotNull(), n_points).cast("int").alias("n_points"), closed.alias("closed"),
        F.coalesce((gtype == "Polygon") & (F.size(poly) > 1), F.lit(False)).alias("has_holes"),
        repeated.alias("repeated_id"), usable.alias("usable"))


def unplaced_positions(lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Lookup rows without a zone and why: 'no_point', 'unusable_zone' (inside the
    first ring of a MultiPolygon zone, which never places) or 'outside'."""
    unplaced = lookup.where(F.col("c_qu").isNull()).select("iu_ac", "geo_point_2d")
    multi = zone_rings(zones, multipolygon_first_ring("geom"))
    hit = first_container(unplaced, multi, out_col="_multi")
    reason = (F.when(parse_point("geo_point_2d").isNull(), "no_point")
              .when(F.col("_multi").isNotNull(), "unusable_zone").otherwise("outside"))
    return hit.select("iu_ac", "geo_point_2d", reason.alias("reason"))


def zone_sensor_counts(readings: DataFrame, lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Per distinct zone id: sensors, positions, rows and measures placed there,
    each reading by its own position (no fan-out); zeros where none."""
    per_position = readings.groupBy("iu_ac", "geo_point_2d").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(measure("k")).alias("_measures"))
    placed = lookup.where(F.col("c_qu").isNotNull())
    dim, _ = broadcast_if_small(placed.select(F.col("iu_ac").alias("_iu"), F.col("geo_point_2d").alias("_g"), "c_qu"))
    cond = (F.col("iu_ac") == F.col("_iu")) & F.col("geo_point_2d").eqNullSafe(F.col("_g"))
    per_zone = per_position.join(dim, cond).groupBy("c_qu").agg(
        F.countDistinct("iu_ac").alias("n_sensors"), F.count(F.lit(1)).alias("n_positions"),
        F.sum("_rows").alias("n_rows"), F.sum("_measures").alias("n_measures"))
    ids = zones.select("c_qu").distinct()
    return ids.join(per_zone, "c_qu", "left").select(
        "c_qu", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("n_sensors", "n_positions", "n_rows", "n_measures")])


def moved_sensors(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sensors seen at two or more positions: per position its first and last
    hour, rows and zone."""
    per_position = (readings.where(F.col("geo_point_2d").isNotNull())
                    .groupBy("iu_ac", "geo_point_2d").agg(
                        F.min(hour_instant("t_1h")).alias("first_hour"),
                        F.max(hour_instant("t_1h")).alias("last_hour"),
                        F.count(F.lit(1)).alias("n_rows")))
    moved = per_position.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("iu_ac"))).where(F.col("_n") > 1)
    dim, _ = broadcast_if_small(lookup.where(F.col("geo_point_2d").isNotNull()))
    return moved.join(dim, ["iu_ac", "geo_point_2d"], "left").select(
        "iu_ac", "geo_point_2d", "first_hour", "last_hour", "n_rows", "c_qu")


def enrich_fanout(readings: DataFrame, lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Per run date: rows before and after enrichment, unplaced and zone-less
    enriched rows, and readings multiplied by repeated lookup or zone keys.

    Fan-out is computed per sensor on the small tables and weighted by the
    readings' counts, so the enriched rows are never materialised."""
    zone_rows = zones.groupBy("c_qu").agg(F.count(F.lit(1)).alias("_z"), F.count("c_ar").alias("_z_ar"))
    per_lookup = lookup.select("iu_ac", "c_qu").join(zone_rows, "c_qu", "left").select(
        "iu_ac", "c_qu",
        F.when(F.col("c_qu").isNull() | F.col("_z").isNull(), 1).otherwise(F.col("_z")).alias("_rows"),
        F.when(F.col("c_qu").isNull(), 1).otherwise(0).alias("_unplaced"),
        F.when(F.col("c_qu").isNotNull(), F.coalesce(F.col("_z") - F.col("_z_ar"), F.lit(1))).otherwise(0)
        .alias("_no_zone"),
        F.coalesce(F.col("_z") > 1, F.lit(False)).alias("_dup_zone"))
    per_sensor = per_lookup.groupBy("iu_ac").agg(
        F.sum("_rows").alias("_rows"), F.sum("_unplaced").alias("_unplaced"), F.sum("_no_zone").alias("_no_zone"),
        ((F.count(F.lit(1)) > 1) | F.max("_dup_zone")).alias("_fanned"))
    counts = readings.groupBy("run_date", "iu_ac").agg(F.count(F.lit(1)).alias("_n"))
    dim, _ = broadcast_if_small(per_sensor)
    joined = counts.join(dim, "iu_ac", "left")
    n = F.col("_n")
    return joined.groupBy("run_date").agg(
        F.sum(n).alias("n_clean"), F.sum(n * F.coalesce("_rows", F.lit(1))).alias("n_enriched"),
        F.sum(n * F.coalesce("_unplaced", F.lit(1))).alias("n_unplaced"),
        F.sum(n * F.coalesce("_no_zone", F.lit(0))).alias("n_no_zone"),
        F.sum(F.when(F.col("_fanned"), n).otherwise(0)).alias("n_fanned")).select(
        "run_date", *[F.col(c).cast("bigint") for c in ("n_clean", "n_enriched", "n_unplaced", "n_no_zone",
                                                          "n_fanned")])


def sensor_drift(readings: DataFrame) -> DataFrame:
    """For sensors reported at two or more positions: per position (in order of
    first use) its hours, measure count and mean, and the change of the mean
    from the sensor's previous position."""
    per_position = (with_measure(readings.where(F.col("geo_point_2d").isNotNull())
                                 .select("iu_ac", "geo_point_2d", "t_1h", "k"))
                    .groupBy("iu_ac", "geo_point_2d")
                    .agg(F.min(hour_instant("t_1h")).alias("first_hour"),
                         F.max(hour_instant("t_1h")).alias("last_hour"), *mean_sums()))
    positions = per_position.select("iu_ac", "geo_point_2d", "first_hour", "last_hour",
                                    F.col(N_MEASURES).alias("n_measures"), mean_value().alias("mean_k"))
    by_sensor = Window.partitionBy("iu_ac")
    ordered = by_sensor.orderBy(F.col("first_hour").asc_nulls_last(), "geo_point_2d")
    return (positions.withColumn("_n", F.count(F.lit(1)).over(by_sensor)).where(F.col("_n") > 1)
            .withColumns({"prev_geo_point_2d": F.lag("geo_point_2d").over(ordered),
                          "prev_mean_k": F.lag("mean_k").over(ordered)})
            .select("iu_ac", "geo_point_2d", "first_hour", "last_hour", "n_measures", "mean_k",
                    "prev_geo_point_2d", "prev_mean_k", (F.col("mean_k") - F.col("prev_mean_k")).alias("change")))
