"""Approximate aggregates that stay cheap at scale: HyperLogLog++ distinct
counts, quantile sketches and frequent-item candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.functions.measure import measure
from roadgrid.functions.time import local_date
from roadgrid.operators.enrich import first_zone_attributes, own_position_zone
from roadgrid.operators.sizing import broadcast_if_small

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def placed_measures(readings: DataFrame, lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings with a measure, each with the zone of its own position and that
    zone's district (first zone row); rows without a zone drop."""
    rows = own_position_zone(readings.select("iu_ac", "geo_point_2d", "t_1h", "k"), lookup)
    first_ar, _ = broadcast_if_small(first_zone_attributes(zones, ("c_ar",)), bound=zones)
    return (rows.where(F.col("c_qu").isNotNull()).withColumn("m", measure("k")).where(F.col("m").isNotNull())
            .join(first_ar, "c_qu"))


def approx_distinct_sensors_per_zone_day(readings: DataFrame, lookup: DataFrame, zones: DataFrame,
                                         rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct sensors with a usable measure per zone and local day."""
    return (placed_measures(readings, lookup, zones)
            .groupBy("c_qu", local_date("t_1h").alias("local_date"))
            .agg(F.approx_count_distinct("iu_ac", rsd).cast("bigint").alias("n_sensors")))


def approx_measure_quantiles(readings: DataFrame, lookup: DataFrame, zones: DataFrame,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (t_1h, district): exact count and approximate median and 90th percentile."""
    q = F.percentile_approx("m", [0.5, 0.9], accuracy)
    return (placed_measures(readings, lookup, zones).groupBy("t_1h", "c_ar")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("t_1h", "c_ar", "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90")))


def approx_heavy_sensors(readings: DataFrame, min_share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Sensors holding at least ``min_share`` of all rows.

    A frequent-items pass (support ``min_share - slack``) yields a bounded
    candidate set containing every heavy sensor; only the candidates are then
    counted, so no per-sensor count table is shuffled. The pass cannot search
    for shares under 0.0001, so ``min_share`` must exceed that by ``slack``."""
    support = min_share - slack
    if support < 1e-4:
        raise ValueError(f"min_share - slack must be at least 0.0001, not {support}")
    found = readings.stat.freqItems(["iu_ac"], support).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    total = readings.count()
    counts = (readings.where(F.col("iu_ac").isin(candidates)).groupBy("iu_ac")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.where(F.col("n_rows") >= F.lit(min_share * total)).select(
        "iu_ac", "n_rows", (F.col("n_rows") / F.lit(float(total))).alias("share"))
