from pyspark.sql import functions as F

from roadgrid.operators.report import district_hourly, zone_hourly_congestion
from roadgrid.operators.spatial import build_zone_lookup
from roadgrid.operators.summaries import order_report
from tests.fixtures import EXPECTED_REPORT, readings_df, zones_df


def _report(spark, readings=None):
    readings = readings if readings is not None else readings_df(spark)
    zones = zones_df(spark)
    return zone_hourly_congestion(readings, build_zone_lookup(readings, zones), zones)


def test_golden_report(spark):
    rows = _report(spark).select("t_1h", "c_qu", "c_ar", "k", "risk").collect()
    assert sorted(tuple(r) for r in rows) == sorted(EXPECTED_REPORT)


def test_report_keeps_geometry_text(spark):
    rows = _report(spark).where(F.col("c_qu") == "1").select("geom").distinct().collect()
    assert len(rows) == 1 and rows[0][0].startswith('{"type": "Polygon"')


def test_presentation_order_compares_ids_as_text(spark):
    rows = order_report(_report(spark)).orderBy("position").select("t_1h", "c_qu", "position").collect()
    assert [(r["c_qu"], r["position"]) for r in rows][:4] == [("1", 1), ("10", 2), ("2", 3), ("3", 4)]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_moved_sensor_and_repeated_zone_fan_out(spark):
    rows = [("101", "2021-12-14T08:00:00+00:00", "10", "48.86, 2.31"),
            ("101", "2021-12-14T09:00:00+00:00", "30", "48.88, 2.33"),
            ("102", "2021-12-14T08:00:00+00:00", "20", "48.88, 2.33")]
    readings = readings_df(spark, rows)
    zones = zones_df(spark)
    lookup = build_zone_lookup(readings, zones)
    report = {(r["t_1h"][11:13], r["c_qu"]): r["k"] for r in zone_hourly_congestion(readings, lookup, zones).collect()}
    # Sensor 101 has two positions, so each of its readings counts in zones 1 and 2.
    assert report == {("08", "1"): 10.0, ("08", "2"): 15.0, ("09", "1"): 30.0, ("09", "2"): 30.0}
    district = {r["t_1h"][11:13]: (r["k"], r["n_zones"]) for r in district_hourly(readings, lookup, zones).collect()}
    assert district == {"08": (40 / 3, 2), "09": (30.0, 2)}


def test_report_is_independent_of_partitioning(spark):
    base = readings_df(spark)
    a = sorted(tuple(r) for r in _report(spark, base).collect())
    b = sorted(tuple(r) for r in _report(spark, base.repartition(7, "t_1h")).collect())
    c = sorted(tuple(r) for r in _report(spark, base.union(base.limit(0)).coalesce(1)).collect())
    assert a == b == c
