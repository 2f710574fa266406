"""The shuffle paths taken when a dimension is too large to broadcast give the
same results as the broadcast paths."""

import pytest
from pyspark.sql import functions as F

from roadgrid.operators import approx, quality
from roadgrid.operators.report import district_hourly, zone_hourly_congestion
from roadgrid.operators.sizing import MAX_ROWS_CONF, _with_parts, hot_keys, join_dimension
from roadgrid.operators.spatial import build_zone_lookup
from roadgrid.session import materialize
from roadgrid.sources.tables import read_table


@pytest.fixture()
def tables(spark, small_dir):
    readings, zones = read_table(spark, small_dir, "readings"), read_table(spark, small_dir, "zones")
    return readings, materialize(build_zone_lookup(readings, zones)), zones


def _both(spark, build):
    broadcast = sorted(map(repr, build().collect()))
    spark.conf.set(MAX_ROWS_CONF, "0")
    try:
        shuffled_df = build()
        shuffled = sorted(map(repr, shuffled_df.collect()))
    finally:
        spark.conf.unset(MAX_ROWS_CONF)
    return broadcast, shuffled, shuffled_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_shuffle_path(spark, tables):
    readings, lookup, zones = tables
    a, b, _ = _both(spark, lambda: zone_hourly_congestion(readings, lookup, zones))
    assert a == b
    a, b, _ = _both(spark, lambda: district_hourly(readings, lookup, zones))
    assert a == b


def test_approx_shuffle_path(spark, tables):
    readings, lookup, zones = tables
    a, b, _ = _both(spark, lambda: approx.approx_measure_quantiles(readings, lookup, zones))
    assert a == b


def test_duplicate_audit_equals_plain_grouping(spark, tables):
    readings = tables[0]
    plain = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    assert sorted(map(repr, quality.duplicate_readings(readings).collect())) == sorted(map(repr, plain.collect()))


@pytest.fixture()
def no_broadcast(spark):
    """Dimensions count as too large, and the shuffle's partitions stay as they are, so that a spread shows on small input."""
    spark.conf.set(MAX_ROWS_CONF, "0")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset(MAX_ROWS_CONF)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_join_spreads_a_hot_key(spark, no_broadcast):
    # One made-up sensor holds every fact row.
    fact = spark.range(5000).select(F.lit("1001").alias("iu_ac"), F.col("id").cast("string").alias("t_1h"))
    dim = spark.createDataFrame([("1001", "7"), ("1001", "8")], "iu_ac string, c_qu string")
    joined = join_dimension(fact, dim, ["iu_ac"], "left")
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(per_task) == 10000
    assert len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(per_task) < 5000


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_only_hot_keys_of_a_large_dimension_are_copied(spark, no_broadcast, how):
    # Made-up sensors, two of them and the missing one with a fifth of all rows each; the dimension is as large as the facts.
    sensor = F.when(F.col("id") % 5 == 0, "hot").when(F.col("id") % 5 == 1, "warm").when(F.col("id") % 5 > 2, F.col("id").cast("string"))
    fact = spark.range(6000).select(sensor.alias("iu_ac"), F.col("id").alias("row"))
    dim = spark.range(2000, 8000).select(F.when(F.col("id") < 2003, "hot").when(F.col("id") > 2003, F.col("id").cast("string"))
                                         .alias("iu_ac"), F.col("id").alias("zone"))
    hot = {r["iu_ac"]: r["parts"] for r in hot_keys(fact, ["iu_ac"]).collect()}
    assert set(hot) == {"hot", "warm", None} and all(12 <= n <= 14 for n in hot.values())

    joined = join_dimension(fact, dim, ["iu_ac"], how, null_safe=("iu_ac",))
    same = F.col("iu_ac").eqNullSafe(F.col("d"))
    plain = fact.join(dim.select(F.col("iu_ac").alias("d"), "zone"), same, how).drop("d")
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, plain.collect()))
    copies = sum(n - 1 for n in (hot["hot"],) * 3 + (hot[None],))
    assert _with_parts(dim, ["iu_ac"], hot_keys(fact, ["iu_ac"]), ["iu_ac"]).agg(F.sum("_parts")).first()[0] == 6000 + copies
