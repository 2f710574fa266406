"""Plan shape: the hot paths stay in the JVM and reads prune what they can."""

from roadgrid.operators.report import zone_hourly_congestion
from roadgrid.operators.spatial import build_zone_lookup
from roadgrid.session import materialize
from roadgrid.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_no_python_and_broadcasts_the_small_side(spark, small_dir):
    readings, zones = read_table(spark, small_dir, "readings"), read_table(spark, small_dir, "zones")
    lookup = materialize(build_zone_lookup(readings, zones))
    plan = _plan(zone_hourly_congestion(readings, lookup, zones))
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_report_reads_only_the_columns_it_needs(spark, small_dir):
    readings, zones = read_table(spark, small_dir, "readings"), read_table(spark, small_dir, "zones")
    lookup = materialize(build_zone_lookup(readings, zones))
    plan = _plan(zone_hourly_congestion(readings, lookup, zones))
    scan = [line for line in plan.splitlines() if "readings.parquet" in line][0]
    assert "libelle" not in scan and "fetched_at" not in scan


def _nodes(plan):
    yield plan
    children = plan.children().iterator()
    while children.hasNext():
        yield from _nodes(children.next())
