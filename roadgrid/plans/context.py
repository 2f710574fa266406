"""Shared inputs of the jobs: the stored tables and the sensor lookup."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadgrid.operators.spatial import build_zone_lookup, extend_lookup
from roadgrid.session import ensure_checkpoint_dir, materialize
from roadgrid.sources.positions import POSITIONS_CONF, PositionStore
from roadgrid.sources.tables import read_table


class TrafficData:
    """Lazily loaded tables of one data folder.

    The lookup is computed once per job and checkpointed: it is reused by
    several joins and its size decides whether it is broadcast. With a folder for
    positions, given or named by the session setting ``roadgrid.positions.dir``,
    it reads only run dates that the folder doesn't cover."""

    def __init__(self, spark: SparkSession, data_dir: str, positions_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.positions_dir = positions_dir or spark.conf.get(POSITIONS_CONF, None)
        ensure_checkpoint_dir(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @cached_property
    def exports(self) -> DataFrame:
        return self.table("exports")

    @cached_property
    def export_pages(self) -> DataFrame:
        return self.table("export_pages")

    @cached_property
    def task_runs(self) -> DataFrame:
        return self.table("task_runs")

    @cached_property
    def lookup(self) -> DataFrame:
        seen = self.readings
        if self.positions_dir:
            seen = PositionStore(self.spark, self.positions_dir).positions(seen)
        return materialize(build_zone_lookup(seen, self.zones))

    def lookup_for(self, rows: DataFrame, lookup_dir: str | None = None) -> DataFrame:
        """The lookup that ``build_zone_lookup`` stored under ``lookup_dir``, with the
        positions of ``rows`` that it lacks; all other readings stay unread.

        Without a folder it covers all readings. Store it anew when the zones change."""
        known = self.lookup if lookup_dir is None else self.spark.read.parquet(f"{lookup_dir}/lookup")
        return materialize(extend_lookup(known, rows, self.zones))
