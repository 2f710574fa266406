"""Zone table and sensor placement jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgrid.operators import zones as ops
from roadgrid.plans.context import TrafficData
from roadgrid.session import work_dir
from roadgrid.sources.sinks import write_table


def build_zone_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Place every distinct sensor position in the first zone containing it.

    Stores the lookup and the published zone table under ``out_dir``
    (replacing earlier copies) and returns the lookup as stored. Positions are kept
    there by run date, so the next run reads new run dates only."""
    data = TrafficData(spark, data_dir, positions_dir=f"{out_dir}/positions" if out_dir else None)
    out = out_dir or work_dir(spark, "zone-lookup")
    write_table(data.lookup, f"{out}/lookup")
    write_table(ops.publish_zones(data.zones), f"{out}/zones")
    return spark.read.parquet(f"{out}/lookup")


def publish_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the zone table with bracketed coordinates, replacing the earlier copy."""
    data = TrafficData(spark, data_dir)
    out = out_dir or work_dir(spark, "zones")
    write_table(ops.publish_zones(data.zones), out)
    return spark.read.parquet(out)


def zone_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every zone row's geometry and id before sensors are placed."""
    return ops.zone_geometry_audit(TrafficData(spark, data_dir).zones)


def unplaced_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor positions in no usable zone, with the reason."""
    data = TrafficData(spark, data_dir)
    return ops.unplaced_positions(data.lookup, data.zones)


def zone_sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the sensors and readings it receives."""
    data = TrafficData(spark, data_dir)
    return ops.zone_sensor_counts(data.readings, data.lookup, data.zones)


def moved_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors reported at more than one position, per position with its zone."""
    data = TrafficData(spark, data_dir)
    return ops.moved_sensors(data.readings, data.lookup)


def sensor_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moved sensors' mean occupancy per position and its change after each move."""
    return ops.sensor_drift(TrafficData(spark, data_dir).readings)
