from datetime import datetime

from roadgrid.operators import quality
from tests.fixtures import readings_df


def test_measure_classes(spark):
    ks = [None, "", " ", "nan", "NaN", "12,5", "1e400", "abc", " 14.2 ", "-1", "100", "100.01", "0"]
    rows = [(str(i), "2021-12-14T08:00:00+00:00", k, "48.86, 2.31") for i, k in enumerate(ks)]
    got = quality.measure_value_profile(readings_df(spark, rows)).first().asDict()
    assert got == {"run_date": "2021-12-15", "n_rows": 13, "n_null": 1, "n_empty": 2, "n_nan": 2,
                   "n_other_text": 3, "n_negative": 1, "n_over_100": 1, "n_valid": 3}


def test_validation_reasons(spark):
    rows = [("1", "2021-12-14T08:00:00+00:00", "12", "48.86, 2.31"),
            ("2", "2021-12-14 08:00:00", "12", "48.86, 2.31"),
            ("3", "2021-12-14T08:00:00+00:00", "12,5", "48.86,2.31"),
            ("4", "2021-12-14T08:00:00+00:00", "-3", "95.0, 2.31"),
            ("5", "2021-12-14T08:00:00+00:00", None, None),
            ("6", "2021-02-30T08:00:00+00:00", "", "48.86, 2.31")]
    got = {r["iu_ac"]: r["reasons"] for r in quality.validate_readings(readings_df(spark, rows)).collect()}
    assert got == {"1": [], "2": ["bad_hour"], "3": ["bad_k", "bad_point"], "4": ["bad_point", "k_out_of_range"],
                   "5": ["bad_point"], "6": ["bad_hour"]}


def test_sensor_daily_quality_counts_repeats(spark):
    rows = [("1", "2021-12-14T08:00:00+00:00", "12", "48.86, 2.31")] * 3 + [
        ("1", "2021-12-14T09:00:00+00:00", "abc", None), ("1", "2021-12-14T10:00:00+00:00", "101", None),
        ("1", "2021-12-14T11:00:00+00:00", " ", None)]
    got = quality.sensor_daily_quality(readings_df(spark, rows)).first().asDict()
    assert got == {"iu_ac": "1", "run_date": "2021-12-15", "n_rows": 6, "n_hours": 4, "n_missing": 1, "n_bad": 1,
                   "n_out_of_range": 1, "n_repeats": 2}


def _log(spark, rows):
    data = [("daily", t, d, n, s, datetime(2026, 3, 10, 0, m), None if e is None else datetime(2026, 3, 10, 0, e), "w")
            for t, d, n, s, m, e in rows]
    return spark.createDataFrame(data, "dag_id string, task_id string, run_date string, try_number int, state string, "
                                       "start_ts timestamp, end_ts timestamp, hostname string")


def test_scheduler_log_summaries(spark):
    rows = [("merge", "2026-03-10", 1, "failed", 0, 10), ("merge", "2026-03-10", 1, "failed", 0, 10),
            ("merge", "2026-03-10", 2, "success", 20, 50), ("merge", "2026-03-11", 1, "running", 0, None),
            ("clean", "2026-03-10", 1, "success", 0, 5), ("execute_command", "2026-03-10", 1, "success", 0, 1)]
    log = _log(spark, rows)
    summary = {r["task_id"]: tuple(r)[1:] for r in quality.task_retry_summary(log).collect()}
    assert summary["merge"] == (2, 3, 1, 1, 1, 1200.0)
    backfill = {r["run_date"]: (r["status"], r["missing_tasks"])
                for r in quality.runs_to_backfill(log, "2026-03-10", "2026-03-12").collect()}
    assert backfill == {"2026-03-11": ("incomplete", ["clean", "execute_command", "merge"]),
                        "2026-03-12": ("not_run", ["clean", "execute_command", "merge"])}
