"""Approximate summaries that stay cheap at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgrid.operators import approx as ops
from roadgrid.plans.context import TrafficData


def approx_distinct_sensors_per_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sensors with a usable measure per zone and local day."""
    data = TrafficData(spark, data_dir)
    return ops.approx_distinct_sensors_per_zone_day(data.readings, data.lookup, data.zones)


def approx_measure_quantiles_by_district_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of occupancy per district and hour."""
    data = TrafficData(spark, data_dir)
    return ops.approx_measure_quantiles(data.readings, data.lookup, data.zones)


def approx_heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors holding at least one percent of the landed rows, with their counts."""
    return ops.approx_heavy_sensors(TrafficData(spark, data_dir).readings)
