"""Peaks, outstanding hours, forecasts and sensor capacity against plain Python on the stored tables."""

import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from roadgrid.operators import patterns
from roadgrid.operators.daily import readings_between
from roadgrid.plans import reports
from tests.fixtures import readings_df


@pytest.fixture(scope="module")
def hours(spark, small_dir):
    return reports.congestion_report_dedup(spark, small_dir).select("t_1h", "c_qu", "c_ar", "k").toPandas()


def calendar(t):
    d = date.fromisoformat(t[:10])
    return d, "weekend" if d.weekday() > 4 else "weekday", int(t[11:13])


def test_unusual_hours(spark, hours):
    groups, expected = defaultdict(list), {}
    for r in hours.itertuples():
        d, kind, h = calendar(r.t_1h)
        groups[r.c_qu, kind, h].append((d, r.t_1h, r.k))
    for (zone, *_), rows in groups.items():
        for d, t, k in rows:
            others = [x for e, _, x in rows if e != d]
            if len({e for e, *_ in rows}) > 5 and statistics.stdev(others) > 1e-6:
                score = (k - statistics.mean(others)) / statistics.stdev(others)
                if score >= 3:
                    expected[t, zone] = score
    got = {(r["t_1h"], r["c_qu"]): r["score"] for r in patterns.unusual_zone_hours(spark.createDataFrame(hours)).collect()}
    assert got and got == pytest.approx(expected, rel=1e-6)


def test_peaks(spark, hours):
    table = hours.groupby(["t_1h", "c_ar"], as_index=False)["k"].mean()
    days, sums = defaultdict(dict), defaultdict(lambda: defaultdict(list))
    for r in table.itertuples():
        d, kind, h = calendar(r.t_1h)
        days[r.c_ar, d, kind].setdefault(h, []).append(r.k)
    for (district, d, kind), by_hour in days.items():
        if len(by_hour) >= 12:
            for h, ks in by_hour.items():
                sums[district, d - timedelta(d.weekday()), kind][h] += ks
    peaks = {}
    for key, by_hour in sums.items():
        means = {h: statistics.mean(ks) for h, ks in by_hour.items()}
        peaks[key] = min(h for h, k in means.items() if k >= max(means.values()) - 1e-9)

    def shift(now, before):
        return None if before is None else next(s for s in range(-11, 13) if (before + s) % 24 == now)

    expected = {(c, w.isoformat(), kind): (h, shift(h, peaks.get((c, w - timedelta(7), kind))),
                                           shift(h, peaks.get((c, w, "weekday"))) if kind == "weekend" else None)
                for (c, w, kind), h in peaks.items()}
    got = patterns.district_peak_shift(spark.createDataFrame(table)).collect()
    assert {tuple(r[:3]): (r["peak_hour"], r["week_shift"], r["weekend_shift"]) for r in got} == expected


def test_forecast_beats_last_week_and_ignores_the_last_day(spark, hours):
    rows = patterns.zone_day_ahead_forecast(spark.createDataFrame(hours)).collect()
    at = hours.assign(at=[datetime.fromisoformat(t).timestamp() for t in hours["t_1h"]])
    known = {(r.c_qu, r.at): r.k for r in at.itertuples()}
    newest = at["at"].max()
    assert len(rows) == 48 * hours["c_qu"].nunique()
    errors = []
    for r in rows:
        week_ago = known.get((r["c_qu"], (r["hour"] - timedelta(7)).timestamp()))
        assert r["k_actual"] == pytest.approx(known.get((r["c_qu"], r["hour"].timestamp())))
        if None not in (r["k_actual"], r["k_forecast"], week_ago):
            errors.append((abs(r["k_forecast"] - r["k_actual"]), abs(week_ago - r["k_actual"])))
    assert errors and sum(e for e, _ in errors) <= sum(e for _, e in errors)
    changed = hours.assign(k=hours["k"].where(at["at"] <= newest - 86400, 99.0))
    again = patterns.zone_day_ahead_forecast(spark.createDataFrame(changed)).collect()
    past = [{(r["c_qu"], r["hour"]): r["k_forecast"] for r in rs if r["hour"].timestamp() <= newest} for rs in (rows, again)]
    assert past[0] == pytest.approx(past[1])


def test_critical_occupancy(spark):
    """Two steps carry 30 vehicles on average; the lower one wins. A step with one row can't be critical."""
    rows = [("1", k, q) for k, q in [("9.9", "30"), (" 9 ", "30"), ("20", "20"), ("20.5", "40"), ("50", "900"), ("-1", "5"), ("101", "5"), ("3", "x")]]
    table = spark.createDataFrame(rows, "iu_ac string, k string, q string")
    assert [tuple(r) for r in patterns.sensor_critical_occupancy(table, min_rows=2).collect()] == [("1", 9, 30.0, 5, 0.6, 0)]


def test_period_reaches_the_scan(spark, scratch):
    hours = [f"2022-01-{d:02d}T08:00:00+01:00" for d in range(1, 11)]
    readings_df(spark, [("1", t, "1", None) for t in [*hours, "soon"]]).write.parquet(f"{scratch}/r")
    table = spark.read.parquet(f"{scratch}/r")
    assert sorted(r["t_1h"] for r in readings_between(table).collect()) == hours[-2:]
    chosen = readings_between(table, hours[2], hours[4])
    assert sorted(r["t_1h"] for r in chosen.collect()) == hours[2:5]
    assert "GreaterThanOrEqual(t_1h,2022-01-02)" in chosen._jdf.queryExecution().toString()
    assert readings_between(table.limit(0)).count() == 0
