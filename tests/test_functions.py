import pytest
from pyspark.sql import functions as F

from roadgrid.functions import geo, measure, time


def _eval(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_measure_accepts_only_plain_decimals(spark):
    values = ["12", " 14.2 ", "-3.5", "0", "", None, "nan", "NaN", "12,5", "1e400", "abc", "n/d", "5.", ".5",
              "12\n", "+3"]
    got = _eval(spark, values, measure.measure)
    assert got[:4] == [12.0, 14.2, -3.5, 0.0]
    assert all(v is None for v in got[4:])


def test_band_edges_are_half_open(spark):
    values = [0.0, 14.999, 15.0, 29.99, 30.0, 49.99, 50.0, -0.01, None, float("nan")]
    got = _eval(spark, values, measure.risk_band, "v double")
    assert got == [0, 0, 1, 1, 2, 2, 3, 3, 3, 3]


def test_colours(spark):
    assert _eval(spark, [0, 1, 2, 3, None], measure.risk_colour, "v int") == [
        "green", "yellow", "orange", "red", "red"]


def test_exact_mean_hits_band_edge(spark):
    from roadgrid.functions.measure import mean_sums, mean_value, with_measure

    # 0.1 + 0.2 + ... style sums are not exact in binary; the decimal mean is.
    rows = [("a", "14.99"), ("a", "15.01"), ("b", "0.1"), ("b", "0.2"), ("b", "29.7")]
    df = with_measure(spark.createDataFrame(rows, "g string, k string"))
    out = dict(df.groupBy("g").agg(*mean_sums()).select("g", mean_value()).collect())
    assert out["a"] == 15.0
    assert out["b"] == 10.0


def test_parse_point(spark):
    values = ["48.86, 2.31", "48.86,2.31", None, " 48.86, 2.31", "48.86, 2.31, 1", "a, b", "-1.5, 3"]
    got = _eval(spark, values, geo.parse_point)
    assert (got[0]["lat"], got[0]["lon"]) == (48.86, 2.31)
    assert got[1:6] == [None] * 5
    assert (got[6]["lat"], got[6]["lon"]) == (-1.5, 3.0)


@pytest.mark.parametrize("x,y,inside", [
    (0.5, 0.5, True), (1.5, 0.5, True), (0.5, 1.5, True), (1.5, 1.5, False), (2.5, 0.5, False),
    (-0.1, 0.5, False), (0.5, 2.01, False),
])
def test_even_odd_on_concave_ring(spark, x, y, inside):
    ring = [[0.0, 0.0], [2.0, 0.0], [2.0, 1.0], [1.0, 1.0], [1.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    df = spark.createDataFrame([(ring, x, y)], "r array<array<double>>, x double, y double")
    got = df.select(geo.edges_contain(geo.ring_edges("r"), "x", "y")).first()[0]
    assert got is inside


def test_open_ring_is_closed_and_degenerate_rings_contain_nothing(spark):
    rows = [([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]], 0.5, 0.5),
            ([[0.0, 0.0], [1.0, 1.0]], 0.5, 0.5), (None, 0.5, 0.5), ([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]], None, 0.5)]
    df = spark.createDataFrame(rows, "r array<array<double>>, x double, y double")
    assert [r[0] for r in df.select(geo.edges_contain(geo.ring_edges("r"), "x", "y")).collect()] == [
        True, False, False, False]


def test_polygon_ring_rejects_other_geometries(spark):
    values = ['{"type": "Polygon", "coordinates": [[[0,0],[1,0],[1,1],[0,0]]]}',
              '{"type": "MultiPolygon", "coordinates": [[[[0,0],[1,0],[1,1],[0,0]]]]}',
              '{"type": "Polygon", "coordinates": [[[0,0],[1,0]', "oops", None]
    got = _eval(spark, values, geo.polygon_ring)
    assert got[0] == [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    assert got[1:] == [None] * 4


def test_coordinates_text(spark):
    values = ['{"type": "Polygon", "coordinates": [[[2.30,48.85],[2.32, 48.850]]]}', '{"type": "Po', "{}"]
    assert _eval(spark, values, geo.coordinates_text) == ["[[[2.3, 48.85], [2.32, 48.85]]]", None, None]


def test_hour_functions(spark):
    t = "2026-03-29T03:00:00+02:00"
    df = spark.createDataFrame([(t,), ("bad",), ("2026-03-28T23:00:00+01:00",)], "t string")
    rows = df.select(time.hour_instant("t"), time.local_date("t"), time.local_hour("t"),
                     time.hour_title("t"), time.is_valid_hour("t")).collect()
    assert rows[0][0].isoformat() == "2026-03-29T01:00:00"
    assert rows[0][1:] == ("2026-03-29", 3, "Paris : 2026-03-29 03:00:00", True)
    assert rows[1][0] is None and rows[1][4] is False
    assert rows[2][0].isoformat() == "2026-03-28T22:00:00"


def test_week_start_and_partition_parts(spark):
    df = spark.createDataFrame([("2026-03-09",), ("2026-03-15",), ("2026-03-16",), ("2024-02-29",)], "d string")
    weeks = [r[0] for r in df.select(time.week_start("d")).collect()]
    assert weeks == ["2026-03-09", "2026-03-09", "2026-03-16", "2024-02-26"]
    parts = df.select(*[c.alias(n) for n, c in time.partition_parts("d").items()]).collect()
    assert tuple(parts[3]) == ("2024", "02", "29")


def test_day_window_and_trailing_window(spark):
    df = spark.createDataFrame([("2021-12-15 13:45:00",)], "s string").select(F.to_timestamp("s").alias("r"))
    start, end = time.day_window(F.col("r"))
    row = df.select(start, end).first()
    assert (row[0].isoformat(), row[1].isoformat()) == ("2021-12-14T00:00:00", "2021-12-15T00:00:00")
    start, end = time.trailing_window(F.col("r"))
    row = df.select(start, end).first()
    assert (row[0].isoformat(), row[1].isoformat()) == ("2021-12-14T13:45:00", "2021-12-15T13:45:00")


def test_day_window_ignores_session_time_zone(spark):
    from roadgrid.functions.time import midnight, utc_midnight_of

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-12-15T02:30:00+00:00",)], "s string").select(
            time.hour_instant("s").alias("r"))
        row = df.select(F.unix_seconds(midnight("r")), F.unix_seconds(utc_midnight_of(F.lit("2021-12-15")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == row[1] == 1639526400
