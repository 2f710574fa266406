"""Jobs over all readings must not sort, shuffle or keep copies of the whole table."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from roadgrid.operators.daily import latest_fetch
from roadgrid.operators.quality import duplicate_readings, run_overlap_rows, sensor_daily_quality
from roadgrid.session import session_settings
from roadgrid.sources import sinks
from tests.fixtures import readings_df

HOUR = "2021-12-14T{:02d}:00:00+00:00"


def _readings(spark):
    return readings_df(spark, [("1", HOUR.format(h), str(h), "48.8, 2.3") for h in (1, 2, 2)], fetched_at="2021-12-14 09:00:00")


def _size(root):
    return sum(os.path.getsize(p) for p in glob.glob(f"{root}/**", recursive=True) if os.path.isfile(p))


def test_exports_are_compressed_and_read_back(spark, scratch):
    rows = spark.range(500).select(F.lit("2021-12-14").alias("run_date"), F.lit("[2.3, 48.8], " * 50).alias("geom"), F.lit('a "b", c').alias("name"))
    sinks.export_csv_partitioned(rows, f"{scratch}/out")
    assert _size(f"{scratch}/out") < 500 * 650 / 10
    back = spark.read.options(**sinks.CSV_EXPORT).csv(f"{scratch}/out")
    assert back.count() == 500 and back.first()["name"] == 'a "b", c'


@pytest.mark.parametrize("job", [latest_fetch, duplicate_readings, sensor_daily_quality])
def test_rows_without_copies_are_not_shuffled_whole(spark, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = job(_readings(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [_h" in plan


def test_latest_fetch_keeps_pairs_that_the_hours_newest_fetch_lacks(spark):
    def fetch(at, *rows):
        return readings_df(spark, [(s, HOUR.format(1), k, "48.8, 2.3") for s, k in rows], fetched_at=f"2021-12-14 {at}:00:00")

    rows = fetch("09", ("1", "1"), ("2", "1"), ("2", "1"), ("3", "1")).union(fetch("10", ("1", "2"), ("2", "2"))) \
        .union(fetch("11", ("1", "3"), ("1", "3"), ("1", "4")))
    assert sorted((r["iu_ac"], r["k"]) for r in latest_fetch(rows).collect()) == [("1", "3"), ("1", "4"), ("2", "2"), ("3", "1")]


def test_overlaps_compare_only_hours_that_two_runs_landed(spark):
    from roadgrid.operators.quality import _in_shared_hours

    days = [_readings(spark).withColumn("run_date", F.lit(d)).where(F.col("t_1h").isin([HOUR.format(h) for h in hours]))
            for d, hours in (("2021-12-14", (1, 2)), ("2021-12-15", (2,)), ("2021-12-17", (2,)))]
    rows = days[0].union(days[1]).union(days[2])
    assert {(r["run_date"], r["t_1h"]) for r in _in_shared_hours(rows).collect()} == {(d, HOUR.format(2)) for d in ("2021-12-14", "2021-12-15")}
    assert [tuple(r) for r in run_overlap_rows(rows).collect()] == [("2021-12-15", 1, 0)]
