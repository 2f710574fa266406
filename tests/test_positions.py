from datetime import datetime

from pyspark.sql import functions as F

from roadgrid.operators.spatial import build_zone_lookup, distinct_positions
from roadgrid.plans.context import TrafficData
from roadgrid.sources.positions import PositionStore
from tests.fixtures import readings_df, zones_df


def test_only_new_and_changed_run_dates_are_read(spark, scratch):
    first = readings_df(spark, run_date="2021-12-15", fetched_at="2021-12-15 00:10:00")
    second = readings_df(spark, run_date="2021-12-16", fetched_at="2021-12-16 00:10:00") \
        .withColumn("geo_point_2d", F.when(F.col("iu_ac") == "101", F.lit("48.87, 2.40")).otherwise(F.col("geo_point_2d")))
    undated = first.limit(1).withColumn("run_date", F.lit(None).cast("string")).withColumn("iu_ac", F.lit("undated"))
    store = PositionStore(spark, f"{scratch}/positions")
    assert store.refresh(first.limit(0)) == []
    assert store.refresh(first) == ["2021-12-15"]
    assert store.refresh(first.unionByName(second)) == ["2021-12-16"]
    refetched = first.withColumn("fetched_at", F.lit(datetime(2021, 12, 17)))
    assert store.refresh(refetched.unionByName(second).unionByName(undated)) is not None
    assert store.refresh(refetched.unionByName(second).unionByName(undated)) == []
    everything = refetched.unionByName(second).unionByName(undated)
    assert set(map(tuple, store.positions(everything).collect())) == set(map(tuple, distinct_positions(everything).collect()))


def test_jobs_use_the_kept_positions_that_a_setting_names(spark, scratch, monkeypatch):
    tables = {"readings": readings_df(spark), "zones": zones_df(spark)}
    monkeypatch.setattr(TrafficData, "table", lambda self, name: tables[name])
    whole = set(map(tuple, build_zone_lookup(tables["readings"], tables["zones"]).collect()))
    spark.conf.set("roadgrid.positions.dir", f"{scratch}/kept")
    try:
        assert set(map(tuple, TrafficData(spark, "unused").lookup.collect())) == whole
        assert PositionStore(spark, f"{scratch}/kept").refresh(tables["readings"]) == []
    finally:
        spark.conf.unset("roadgrid.positions.dir")
