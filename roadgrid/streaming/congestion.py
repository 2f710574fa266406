"""Continuously maintained hourly zone congestion and red-band alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrid.functions.measure import (MEASURE, N_EXACT, N_MEASURES, SUM_DOUBLE, SUM_EXACT, mean_sums, mean_value,
                                        merge_sums, risk_band, with_measure)
from roadgrid.functions.time import hour_instant
from roadgrid.operators.report import zone_groups
from roadgrid.operators.sizing import broadcast_if_small
from roadgrid.streaming.sources import batch_path, latest_per_key, run_to_end

REPORT_KEYS = ["t_1h", "c_qu", "c_ar", "geom"]


def accepted(stream: DataFrame, lateness_hours: int) -> DataFrame:
    """Rows fetched at most ``lateness_hours`` after their hour, with the hour's instant.

    The instant is exploded from an array of one, so that each hour's text is
    read once. Spark would put a plain column's expression into every condition
    on it, and reading the text costs more than all else here."""
    return (stream.select("*", F.explode(F.array(hour_instant("t_1h"))).alias("instant"))
            .where(F.col("fetched_at") <= F.col("instant") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")))


def zone_hourly_updates(stream: DataFrame, lookup: DataFrame, zones: DataFrame,
                        lateness_hours: int = 48) -> DataFrame:
    """Streaming mean accumulators per (t_1h, zone group, event time) over accepted rows.

    The event time is the earlier of the hour and the fetch time. The
    watermark on it, with the lateness as delay, lets Spark drop the state of
    hours no accepted row can reach any more, and it never runs ahead of the
    fetches: a row dated in the future cannot push it forward and make Spark
    drop on-time rows. Such a row forms its own partial group; partial groups
    of one hour and zone are summed when the report is read."""
    groups = zone_groups(zones)
    dim = (lookup.where(F.col("c_qu").isNotNull()).select("iu_ac", "c_qu")
           .join(groups.select("c_qu", "_gid"), "c_qu").select("iu_ac", "_gid"))
    dim, _ = broadcast_if_small(dim)
    rows = with_measure(accepted(stream, lateness_hours).select("iu_ac", "t_1h", "k", "instant", "fetched_at"))
    rows = (rows.where(F.col(MEASURE).isNotNull())
            .withColumn("event", F.least("instant", "fetched_at"))
            .withWatermark("event", f"{int(lateness_hours)} hours"))
    return rows.join(dim, "iu_ac").groupBy("t_1h", "_gid", "event").agg(*mean_sums())


def run_zone_hourly_congestion(stream: DataFrame, lookup: DataFrame, zones: DataFrame, out_dir: str,
                               checkpoint_dir: str, lateness_hours: int = 48,
                               state_partitions: int | None = None) -> DataFrame:
    """Run the stream to the end of the available fetches, keeping a log of
    updated partial sums under ``out_dir``; return the current report."""
    spark = stream.sparkSession
    log_root = f"{out_dir.rstrip('/')}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(log_root, batch_id))

    updates = zone_hourly_updates(stream, lookup, zones, lateness_hours)
    run_to_end(updates.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint_dir, spark,
               state_partitions)
    return zone_report_from_log(spark, log_root, zones)


def zone_report_from_log(spark: SparkSession, log_root: str, zones: DataFrame) -> DataFrame:
    """The report from the update log: the last version of each partial group,
    summed per hour and zone group, then the zone attributes attached."""
    log = spark.read.parquet(log_root)
    latest = latest_per_key(log, ["t_1h", "_gid", "event"])
    sums = latest.groupBy("t_1h", "_gid").agg(*merge_sums())
    groups = zone_groups(zones)
    attrs, _ = broadcast_if_small(groups.where(F.col("zone_ord") == F.col("_gid"))
                                  .select("_gid", "c_qu", "c_ar", "geom"), bound=zones)
    k = mean_value()
    return sums.join(attrs, "_gid").select(*REPORT_KEYS, k.alias("k"), risk_band(k).alias("risk"))


# -- alerts ------------------------------------------------------------------

ALERT_SCHEMA = "t_1h string, c_qu string, alert_at timestamp, k_at_alert double"
_RED = 3


def zone_hour_sums(rows: DataFrame, lookup: DataFrame, zones: DataFrame) -> DataFrame:
    """What each fetch adds to the mean of each (t_1h, c_qu)."""
    dim = (lookup.where(F.col("c_qu").isNotNull()).select("iu_ac", "c_qu")
           .join(zones.select("c_qu"), "c_qu"))
    measured = with_measure(rows.select("iu_ac", "t_1h", "k", "fetched_at")).where(F.col(MEASURE).isNotNull())
    return measured.join(broadcast_if_small(dim)[0], "iu_ac").groupBy("t_1h", "c_qu", "fetched_at").agg(*mean_sums())


def first_red(sums: DataFrame) -> DataFrame:
    """Per (t_1h, c_qu), the first fetch after which the mean of all rows so far is red, and its ``batch_id``.

    Fetches count in the order of their micro-batches, and by time within one."""
    so_far = Window.partitionBy("t_1h", "c_qu").orderBy("batch_id", "fetched_at").rowsBetween(Window.unboundedPreceding, 0)
    means = sums.withColumns({c: F.sum(c).over(so_far) for c in (SUM_EXACT, SUM_DOUBLE, N_MEASURES, N_EXACT)}).withColumn("mean", mean_value())
    return (means.where(risk_band("mean") == _RED).groupBy("t_1h", "c_qu")
            .agg(F.min_by(F.struct("fetched_at", "mean", "batch_id"), F.struct("batch_id", "fetched_at")).alias("_a"))
            .select("t_1h", "c_qu", F.col("_a.fetched_at").alias("alert_at"), F.col("_a.mean").alias("k_at_alert"), "_a.batch_id"))


def run_red_zone_alerts(stream: DataFrame, lookup: DataFrame, zones: DataFrame, out_dir: str,
                        checkpoint_dir: str) -> DataFrame:
    """Run the alert stream to the end of the available fetches.

    Each micro-batch stores its sums by zone hour and fetch, far fewer rows than
    it has readings, and the alerts that they raise. Both are written by batch
    id, so a replayed batch overwrites itself and each alert is written once."""
    base = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        zone_hour_sums(batch, lookup, zones).write.mode("overwrite").parquet(batch_path(f"{base}/sums", batch_id))
        sums = spark.read.parquet(f"{base}/sums").where(F.col("batch_id") <= batch_id)
        raised = first_red(sums).where(F.col("batch_id") == batch_id).drop("batch_id")
        raised.write.mode("overwrite").parquet(batch_path(f"{base}/alerts", batch_id))

    run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint_dir)
    return stream.sparkSession.read.schema(ALERT_SCHEMA + ", batch_id bigint").parquet(f"{base}/alerts").drop("batch_id")
