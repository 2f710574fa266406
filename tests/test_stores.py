from datetime import datetime

from roadgrid.operators.daily import latest_fetch
from roadgrid.operators.spatial import build_zone_lookup
from tests.fixtures import readings_df


def _two_days(spark):
    a = readings_df(spark, run_date="2021-12-15", fetched_at="2021-12-15 00:10:00")
    b = readings_df(spark, run_date="2021-12-16", fetched_at="2021-12-16 00:10:00")
    return a.unionByName(b)


def test_latest_fetch_keeps_later_copy_and_repeats_once(spark):
    rows = [("1", "h1", "1.0", "2021-12-15 00:10:00"), ("1", "h1", "1.0", "2021-12-15 00:10:00"),
            ("1", "h1", "2.0", "2021-12-18 00:10:00"), ("2", "h1", "5.0", "2021-12-15 00:10:00"),
            ("2", "h1", "6.0", "2021-12-15 00:10:00")]
    df = spark.createDataFrame([(a, b, c, datetime.fromisoformat(d)) for a, b, c, d in rows],
                               "iu_ac string, t_1h string, k string, fetched_at timestamp")
    got = sorted((r["iu_ac"], r["k"]) for r in latest_fetch(df).collect())
    assert got == [("1", "2.0"), ("2", "5.0"), ("2", "6.0")]
