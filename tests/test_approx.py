import math

from pyspark.sql import functions as F

from roadgrid.operators import approx
from roadgrid.operators.spatial import build_zone_lookup
from roadgrid.sources.tables import read_table


def _tables(spark, small_dir):
    readings, zones = read_table(spark, small_dir, "readings"), read_table(spark, small_dir, "zones")
    return readings, build_zone_lookup(readings, zones), zones


def test_heavy_sensors_bounds(spark, small_dir):
    readings = read_table(spark, small_dir, "readings")
    n = readings.count()
    exact = {r[0]: r[1] for r in readings.groupBy("iu_ac").count().collect()}
    got = {r["iu_ac"]: (r["n_rows"], r["share"]) for r in approx.approx_heavy_sensors(readings).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(c - exact[k]) <= 0.001 * n and math.isclose(s, c / n)
               for k, (c, s) in got.items())


def test_distinct_sensors_within_bounds(spark, small_dir):
    readings, lookup, zones = _tables(spark, small_dir)
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_sensors_per_zone_day(readings, lookup, zones).collect()}
    exact = {(r[0], r[1]): r[2] for r in approx.placed_measures(readings, lookup, zones)
             .groupBy("c_qu", F.substring("t_1h", 1, 10)).agg(F.countDistinct("iu_ac")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= (1 if v < 20 else 0.05 * v) for k, v in exact.items())


def test_quantiles_are_group_values_near_the_exact_rank(spark, small_dir):
    readings, lookup, zones = _tables(spark, small_dir)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in approx.approx_measure_quantiles(readings, lookup, zones).collect()}
    groups = {}
    for r in approx.placed_measures(readings, lookup, zones).select("t_1h", "c_ar", "m").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n, p50, p90 = got[key]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            rank = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - rank) for r in ranks) <= slack
