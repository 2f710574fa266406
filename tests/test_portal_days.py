"""Paged portal answers and raw files. All answers are made up for the tests."""

import os
from datetime import datetime

from roadgrid.operators import pages as ops
from roadgrid.plans import portal_days
from roadgrid.plans.zones import build_zone_lookup
from tests.fixtures import readings_df, zones_df

HEADER = "iu_ac;t_1h;k;geo_point_2d\n"
SCHEMA = ("fetch_id bigint, query_id bigint, run_date string, page_no int, page_size int, requested_at timestamp, "
          "http_status int, body string")


def line(sensor, k="5", point="48.86, 2.31"):
    return f"{sensor};2022-01-01T08:00:00+01:00;{k};{point}\n"


def pages_df(spark, fetches, page_size=2):
    """Fetches are (query, run date, page, status, body), fetched a minute apart."""
    rows = [(i, q, d, p, page_size, datetime(2022, 1, 5, 0, i), status, body)
            for i, (q, d, p, status, body) in enumerate(fetches, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def full(a, b):
    return HEADER + line(a) + line(b)


FETCHES = [
    (1, "2022-01-02", 0, 200, full("1", "2")), (1, "2022-01-02", 1, 200, HEADER + line("3")),      # complete
    (1, "2022-01-02", 0, 200, HEADER + line("1", "7") + line("2")),                                # a correction
    (2, "2022-01-03", 0, 200, full("1", "2")),                                                     # page 1 never asked for
    (3, "2022-01-04", 0, 200, full("1", "2")), (3, "2022-01-04", 1, 503, "busy"),                  # page 1 failed
    (4, "2022-01-05", 0, 200, HEADER + line("1")), (4, "2022-01-05", 1, 200, HEADER + line("2")),  # page 0 cut short
    (5, "2022-01-06", 0, 200, HEADER + line("1") + "2;2022"),                                      # cut within a line
    (6, "2022-01-07", 0, 200, full("1", "9")), (6, "2022-01-07", 1, 200, HEADER),                  # ends on a full page
    (7, "2022-01-08", 0, 500, ""),                                                                 # nothing usable
]


def test_gaps_and_complete_days(spark):
    pages = pages_df(spark, FETCHES)
    current = ops.current_pages(pages)
    gaps = ops.pages_to_refetch(pages, current)
    assert sorted(map(tuple, gaps.collect())) == [
        ("2022-01-03", 2, 1, "missing", 0), ("2022-01-04", 3, 1, "missing", 1), ("2022-01-05", 4, 0, "short", 1),
        ("2022-01-06", 5, 0, "missing", 1), ("2022-01-08", 7, 0, "missing", 1)]
    rows = ops.complete_day_rows(pages, current, gaps)
    assert sorted((r["run_date"], r["page_no"], r["line_no"], r["iu_ac"], r["k"]) for r in rows.collect()) == [
        ("2022-01-02", 0, 2, "1", "7"), ("2022-01-02", 0, 3, "2", "5"), ("2022-01-02", 1, 2, "3", "5"),
        ("2022-01-07", 0, 2, "1", "5"), ("2022-01-07", 0, 3, "9", "5")]


def test_daily_runs_in_turn_equal_one_run(spark, scratch):
    moved = HEADER + line("1", point="48.855, 2.415")
    pages_df(spark, [*FETCHES, (8, "2022-01-09", 0, 200, moved)]).write.parquet(f"{scratch}/export_pages.parquet")
    readings_df(spark).write.parquet(f"{scratch}/readings.parquet")
    zones_df(spark).write.parquet(f"{scratch}/zones.parquet")
    at_once = portal_days.portal_daily_runs(spark, scratch, out_dir=f"{scratch}/a").collect()
    in_turn = []
    for d in range(2, 10):
        date = f"2022-01-0{d}"
        in_turn += portal_days.portal_daily_runs(spark, scratch, date, date, out_dir=f"{scratch}/b").collect()
    assert sorted(map(repr, at_once)) == sorted(map(repr, in_turn))
    # Sensor 1 is in zone 1 until its second position is seen; from then on it has two.
    zones = sorted((r["run_date"], r["c_qu"]) for r in at_once if r["iu_ac"] == "1")
    assert zones == [("2022-01-02", "1"), ("2022-01-07", "1"), ("2022-01-09", "1"), ("2022-01-09", "10")]


def test_raw_files_with_their_own_headers(spark, scratch):
    for date, name, text in [("2022-01-02", "a.csv", HEADER + line("1") + "cut;off"),
                             ("2022-01-02", "b.csv", "k;note;geo_point_2d;t_1h;iu_ac\n3;x;p;h;2\n"), ("2022-01-03", "c.csv", HEADER)]:
        os.makedirs(f"{scratch}/raw/run_date={date}", exist_ok=True)
        with open(f"{scratch}/raw/run_date={date}/{name}", "w") as f:
            f.write(text)
    for _ in range(2):
        rows = portal_days.load_raw_files(spark, f"{scratch}/raw", f"{scratch}/clean", f"{scratch}/bad")
        assert sorted((r["iu_ac"], r["k"], r["month"], r["day"]) for r in rows.collect()) == [("1", "5", "01", "02"), ("2", "3", "01", "02")]
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["cut;off"]
