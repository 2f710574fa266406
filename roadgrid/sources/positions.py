"""Sensor positions kept by run date, so that placing sensors reads only new readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.sources.sinks import write_partitioned

#: Session setting that names the folder jobs keep their positions in.
POSITIONS_CONF = "roadgrid.positions.dir"
SCHEMA = "iu_ac string, geo_point_2d string, n_readings bigint, latest_fetch timestamp, run_date string"


class PositionStore:
    """The distinct (iu_ac, geo_point_2d) pairs of every run date.

    A run date is read again when its number of readings or its latest fetch
    has changed, which two narrow columns tell. Positions of run dates that are
    no longer among the readings stay."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMA).option("basePath", self.root).parquet(self.root)
        except Exception as exc:  # a missing folder means that nothing is stored yet
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], SCHEMA)
            raise

    def refresh(self, readings: DataFrame) -> list[str | None]:
        """Store the positions of run dates that are new or changed; returns these dates."""
        now = readings.groupBy("run_date").agg(F.count("*").alias("n_readings"), F.max("fetched_at").alias("latest_fetch"))
        known = {tuple(r) for r in self.read().select("run_date", "n_readings", "latest_fetch").distinct().collect()}
        changed = [r for r in now.collect() if tuple(r) not in known]
        if changed:
            dates = [r["run_date"] for r in changed]
            rows = readings.where(F.col("run_date").isin([d for d in dates if d is not None])
                                  | (F.col("run_date").isNull() if None in dates else F.lit(False)))
            marks = F.broadcast(self.spark.createDataFrame(changed, now.schema).withColumnRenamed("run_date", "_date"))
            positions = rows.select("run_date", "iu_ac", "geo_point_2d").distinct() \
                .join(marks, F.col("run_date").eqNullSafe(F.col("_date")))
            write_partitioned(positions.select("iu_ac", "geo_point_2d", "n_readings", "latest_fetch", "run_date"), self.root, ("run_date",))
        return [r["run_date"] for r in changed]

    def positions(self, readings: DataFrame) -> DataFrame:
        """Distinct positions of all run dates, after a refresh from ``readings``."""
        self.refresh(readings)
        return self.read().select("iu_ac", "geo_point_2d").distinct()
