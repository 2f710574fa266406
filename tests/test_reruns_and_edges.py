"""Reruns over changed input, and values at the edge of what the jobs accept."""

import json

import pytest
from pyspark.sql import functions as F

from roadgrid.functions import geo, measure
from roadgrid.operators.approx import approx_heavy_sensors
from roadgrid.plans import quality
from roadgrid.sources.payloads import split_fields


@pytest.fixture()
def readings(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/readings.parquet")


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("r")).first()["r"]


def test_a_mean_just_under_an_edge_keeps_its_band(spark):
    df = spark.createDataFrame([("a", "14.9999999999999"), ("b", "15.0"), ("c", "15")], "g string, k string")
    means = measure.with_measure(df).groupBy("g").agg(*measure.mean_sums()).select("g", measure.risk_band(measure.mean_value()).alias("band"))
    assert dict(map(tuple, means.collect())) == {"a": 0, "b": 1, "c": 1}


def test_only_whole_json_is_geometry(spark):
    good = '{"type": "Polygon", "coordinates": [[[2.0, 48.0], [3.0, 48.0], [3.0, 49.0]]]}'
    for text in (good.replace('"', "'"), good + " x", good + ", 1", good[:-1], ""):
        assert one(spark, text, geo.polygon_ring) is None and one(spark, text, geo.coordinates_text) is None
    assert len(one(spark, good, geo.polygon_ring)) == 3
    assert json.loads(one(spark, good, geo.coordinates_text)) == json.loads(good)["coordinates"]


def test_fields_of_odd_lines(spark):
    many = '"' + '""' * 50_000 + '"'
    assert one(spark, f"a;{many};b", split_fields) == ["a", '"' * 50_000, "b"]
    assert one(spark, 'a\x1f;"x;\x1ey";;"say ""no; no"""', split_fields) == ["a\x1f", "x;\x1ey", None, 'say "no; no"']


def test_validation_of_clean_readings_finds_nothing(spark, small_dir, readings, scratch):
    bad = quality.validate_readings(spark, small_dir).select(*readings.columns)
    good = readings.join(bad.select("iu_ac").distinct(), "iu_ac", "left_anti").select(*readings.columns)
    for name, rows in (("readings", good), ("zones", spark.read.parquet(f"{small_dir}/zones.parquet"))):
        rows.write.parquet(f"{scratch}/{name}.parquet")
    assert quality.validate_readings(spark, scratch, f"{scratch}/out").count() == 0


def test_shares_too_small_to_search_are_refused(readings):
    with pytest.raises(ValueError, match="min_share"):
        approx_heavy_sensors(readings, min_share=0.001)
