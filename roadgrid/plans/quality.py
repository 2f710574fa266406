"""Audit and data-quality jobs over the landed readings and the scheduler log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.operators import quality as ops
from roadgrid.operators.zones import enrich_fanout
from roadgrid.plans.context import TrafficData
from roadgrid.session import session_settings, work_dir
from roadgrid.sources.sinks import UNSORTED_WRITE
from roadgrid.sources.tables import READINGS_COLUMNS


def validate_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine readings whose hour, measure or position cannot be used.

    One pass writes both outcomes: passing rows, unchanged, under
    ``outcome=clean`` and failing rows with their reasons under
    ``outcome=quarantine``; the quarantine is returned as stored."""
    data = TrafficData(spark, data_dir)
    checked = ops.validate_readings(data.readings).withColumn(
        "outcome", F.when(F.size("reasons") > 0, "quarantine").otherwise("clean"))
    out = out_dir or work_dir(spark, "validated")
    with session_settings(spark, UNSORTED_WRITE):
        checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(checked.schema).parquet(out).where("outcome = 'quarantine'")
    return stored.select(*READINGS_COLUMNS, "reasons")


def measure_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, how the occupancy text splits into valid, missing, junk and out-of-range."""
    return ops.measure_value_profile(TrafficData(spark, data_dir).readings)


def sensor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and run date, completeness and cleanliness of its rows."""
    return ops.sensor_daily_quality(TrafficData(spark, data_dir).readings)


def duplicate_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed more than once, identical in every column, with their copy count."""
    return ops.duplicate_readings(TrafficData(spark, data_dir).readings)


def sensor_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, hourly readings missing between its first and last hour."""
    return ops.sensor_missing_hours(TrafficData(spark, data_dir).readings)


def sensor_gap_runs(spark: SparkSession, data_dir: str, min_hours: int = 3) -> DataFrame:
    """Sensor outages of at least ``min_hours`` consecutive hours."""
    return ops.sensor_gap_runs(TrafficData(spark, data_dir).readings, min_hours)


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sensor register derived from the readings."""
    return ops.sensor_catalog(TrafficData(spark, data_dir).readings)


def traffic_state_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported traffic state against the band of the reading's own occupancy."""
    return ops.traffic_state_crosscheck(TrafficData(spark, data_dir).readings)


def top_busy_sensors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The sensors with the most rows, exposing skew before joins and aggregations."""
    return ops.top_busy_sensors(TrafficData(spark, data_dir).readings, n)


def sensor_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, its mean occupancy for each local hour of the day."""
    return ops.sensor_hour_of_day_profile(TrafficData(spark, data_dir).readings)


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: what was landed and whether the enrich task succeeded."""
    data = TrafficData(spark, data_dir)
    return ops.run_coverage(data.readings, data.task_runs)


def task_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduler task: runs, failures, retries and try duration."""
    return ops.task_retry_summary(TrafficData(spark, data_dir).task_runs)


def runs_to_backfill(spark: SparkSession, data_dir: str, first: str | None = None,
                     last: str | None = None) -> DataFrame:
    """Run dates whose daily run is missing or unfinished; the range defaults to
    the run dates the scheduler log spans."""
    data = TrafficData(spark, data_dir)
    if first is None or last is None:
        row = data.task_runs.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).first()
        first, last = first or row["a"], last or row["b"]
    return ops.runs_to_backfill(data.task_runs, first, last)


def refetch_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose measure changed between the first and last fetch of a run date."""
    return ops.refetch_corrections(TrafficData(spark, data_dir).readings)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived only in a later refetch of their run date."""
    return ops.late_rows(TrafficData(spark, data_dir).readings)


def run_overlap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings landed by two consecutive runs and whether the copies agree."""
    return ops.run_overlap_rows(TrafficData(spark, data_dir).readings)


def enrich_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, how enrichment changed the row count."""
    data = TrafficData(spark, data_dir)
    return enrich_fanout(data.readings, data.lookup, data.zones)
