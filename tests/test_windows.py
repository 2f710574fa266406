from datetime import datetime

from roadgrid.operators.daily import fetch_day_window, latest_readings, trailing_window_readings
from tests.fixtures import readings_df


def _rows(spark):
    rows = [("1", "2021-12-15T00:00:00+00:00", "1", "48.86, 2.31"),
            ("2", "2021-12-14T00:00:00+00:00", "1", "48.86, 2.31"),
            ("3", "2021-12-15T01:00:00+01:00", "1", "48.86, 2.31"),
            ("4", "2021-12-15T13:00:00+00:00", "1", "48.86, 2.31"),
            ("5", "not an hour", "1", "48.86, 2.31")]
    return readings_df(spark, rows)


def test_midnight_reading_belongs_to_two_runs(spark):
    df = _rows(spark)
    run_15 = datetime(2021, 12, 15, 13, 45)
    got = sorted(r["iu_ac"] for r in fetch_day_window(df, run_15).collect())
    # 2021-12-15T01:00:00+01:00 is midnight UTC as well.
    assert got == ["1", "2", "3"]
    assert sorted(r["iu_ac"] for r in fetch_day_window(df, run_15, "left").collect()) == ["2"]
    assert sorted(r["iu_ac"] for r in fetch_day_window(df, datetime(2021, 12, 16, 0, 5)).collect()) == ["1", "3", "4"]


def test_trailing_window_is_floored_to_the_second(spark):
    df = _rows(spark)
    got = sorted(r["iu_ac"] for r in trailing_window_readings(df, datetime(2021, 12, 15, 13, 0, 0, 900000)).collect())
    assert got == ["1", "3", "4"]


def test_latest_readings_order_and_ties(spark):
    rows = [("b", "2021-12-15T10:00:00+00:00", "5", "48.86, 2.31"), ("a", "2021-12-15T10:00:00+00:00", "7", None),
            ("a", "2021-12-15T10:00:00+00:00", "6", "48.86, 2.31"), ("a", "2021-12-15T11:00:00+01:00", "1", None),
            ("c", "2021-12-15T12:00:00+00:00", None, None), ("z", "bad", "1", None)]
    df = readings_df(spark, rows)
    got = [(r["rank"], r["iu_ac"], r["k"]) for r in latest_readings(df, 4).orderBy("rank").collect()]

    def key(r):
        # Instant descending, then iu_ac, then the other columns in table order
        # (libelle is equal here, then the hour text, q NULL, then k) with NULLs first.
        instant = datetime.fromisoformat(r[1])
        return (-instant.timestamp(), r[0], r[1], r[2] is not None, r[2] or "")

    expected = sorted([r for r in rows if r[1] != "bad"], key=key)[:4]
    assert got == [(i + 1, r[0], r[2]) for i, r in enumerate(expected)]
    assert latest_readings(df, 100).count() == 5


def test_window_parameters_accept_iso_text(spark):
    df = _rows(spark)
    got = sorted(r["iu_ac"] for r in fetch_day_window(df, "2021-12-15T13:45:00+00:00").collect())
    assert got == ["1", "2", "3"]
    got = sorted(r["iu_ac"] for r in trailing_window_readings(df, "2021-12-15T13:00:00Z").collect())
    assert got == ["1", "3", "4"]
