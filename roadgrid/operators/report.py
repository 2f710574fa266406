"""Hourly congestion per zone and per district.

Every reading with a usable measure is joined to the dimension rows of its
sensor (fan-out as the joins imply), and the mean measure is taken per group.

Plan shape: the fact side is scanned once, meets a broadcast dimension of
narrow keys, and is aggregated partially before the only shuffle. Wide zone
attributes (the polygon text) never travel through the shuffle: groups are
keyed by a small integer and the attributes are attached after aggregation.
When the dimension is too large to broadcast, readings are first reduced to
one row per (sensor, hour), which also removes the skew of a sensor that
reports many rows per hour, and only then joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.functions.measure import (MEASURE, N_MEASURES, mean_sums, mean_value, merge_sums, risk_band,
                                        with_measure)
from roadgrid.functions.geo import coordinates_text
from roadgrid.operators.enrich import first_zone_attributes
from roadgrid.operators.sizing import broadcast_if_small

REPORT_COLUMNS = ("t_1h", "c_qu", "c_ar", "geom", "k", "risk")


def measured_readings(readings: DataFrame) -> DataFrame:
    """``iu_ac, t_1h`` and the measure columns of readings whose measure is usable."""
    return with_measure(readings.select("iu_ac", "t_1h", "k")).where(F.col(MEASURE).isNotNull()).drop("k")


def hourly_sums(readings: DataFrame, dimension: DataFrame, keys: list[str]) -> DataFrame:
    """Mean accumulators per ``t_1h`` and ``keys``.

    ``dimension`` holds ``iu_ac`` and ``keys``; one row per fan-out copy."""
    measured = measured_readings(readings)
    dim, small = broadcast_if_small(dimension)
    if small:
        return measured.join(dim, "iu_ac").groupBy("t_1h", *keys).agg(*mean_sums())
    per_sensor_hour = measured.groupBy("iu_ac", "t_1h").agg(*mean_sums())
    return per_sensor_hour.join(dim, "iu_ac").groupBy("t_1h", *keys).agg(*merge_sums())


def _placed(lookup: DataFrame) -> DataFrame:
    return lookup.where(F.col("c_qu").isNotNull()).select("iu_ac", "c_qu")


def zone_groups(zones: DataFrame) -> DataFrame:
    """Zone rows with ``_gid``: the first line position sharing their (c_qu, c_ar, geom)."""
    w = Window.partitionBy("c_qu", "c_ar", "geom")
    return zones.select("zone_ord", "c_qu", "c_ar", "geom").withColumn("_gid", F.min("zone_ord").over(w))


def zone_hourly_congestion(readings: DataFrame, lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean ``k`` and band per (t_1h, c_qu, c_ar, geom) with at least one measure."""
    groups = zone_groups(zones)
    dimension = _placed(lookup).join(groups.select("c_qu", "_gid"), "c_qu").select("iu_ac", "_gid")
    sums = hourly_sums(readings, dimension, ["_gid"])
    attrs, _ = broadcast_if_small(groups.where(F.col("zone_ord") == F.col("_gid"))
                                  .select("_gid", "c_qu", "c_ar", "geom"), bound=zones)
    k = mean_value()
    return sums.join(attrs, "_gid").select("t_1h", "c_qu", "c_ar", "geom", k.alias("k"),
                                           risk_band(k).alias("risk"))


def district_hourly(readings: DataFrame, lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean ``k`` over all readings (not zone means) per (t_1h, c_ar), with the
    number of zones that had a measure."""
    dimension = _placed(lookup).join(zones.select("c_qu", "c_ar"), "c_qu")
    per_zone = hourly_sums(readings, dimension, ["c_ar", "c_qu"])
    per_district = per_zone.groupBy("t_1h", "c_ar").agg(*merge_sums(), F.count("c_qu").alias("n_zones"))
    k = mean_value()
    return per_district.select("t_1h", "c_ar", k.alias("k"), risk_band(k).alias("risk"), "n_zones")


def zone_hourly_narrow(readings: DataFrame, lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean ``k`` per (t_1h, c_qu, c_ar) with the first zone row's bracketed coordinates."""
    dimension = _placed(lookup).join(zones.select("c_qu", "c_ar"), "c_qu")
    sums = hourly_sums(readings, dimension, ["c_qu", "c_ar"])
    custom = first_zone_attributes(zones.withColumn("geom_custom", coordinates_text("geom")),
                                   ("geom_custom",))
    custom, _ = broadcast_if_small(custom, bound=zones)
    k = mean_value()
    return sums.join(custom, "c_qu", "left").select(
        "t_1h", "c_qu", "c_ar", k.alias("k"), risk_band(k).alias("risk"), "geom_custom")


def zone_hourly_once(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (t_1h, c_qu) from rows already carrying their own ``c_qu`` (no fan-out):
    mean, band, readings used and distinct sensors; ``c_ar`` of the first zone row."""
    measured = with_measure(rows.where(F.col("c_qu").isNotNull()).select("iu_ac", "t_1h", "c_qu", "k"))
    measured = measured.where(F.col(MEASURE).isNotNull())
    per_sensor = measured.groupBy("t_1h", "c_qu", "iu_ac").agg(*mean_sums())
    per_zone = per_sensor.groupBy("t_1h", "c_qu").agg(*merge_sums(), F.count("iu_ac").alias("n_sensors"))
    first_ar, _ = broadcast_if_small(first_zone_attributes(zones, ("c_ar",)), bound=zones)
    k = mean_value()
    return per_zone.join(first_ar, "c_qu").select(
        "t_1h", "c_qu", "c_ar", k.alias("k"), risk_band(k).alias("risk"),
        F.col(N_MEASURES).alias("n_readings"), "n_sensors")

