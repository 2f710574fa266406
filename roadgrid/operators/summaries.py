"""Summaries built on the hourly zone and district reports.

The reports hold one row per hour and zone (or district): their size grows with
time span and zone count, not with the readings. Windows here are partitioned
by zone, district or hour, never global over the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.functions.measure import risk_band
from roadgrid.functions.time import day_kind, hour_instant, local_date, local_hour, week_start
from roadgrid.session import materialize

REPORT_ORDER = ("t_1h", "c_qu", "c_ar", "geom")


def _band_counts(risk: str = "risk") -> list:
    names = ("n_green", "n_yellow", "n_orange", "n_red")
    return [F.count(F.when(F.col(risk) == i, 1)).alias(n) for i, n in enumerate(names)]


def order_report(report: DataFrame) -> DataFrame:
    """The report with a 1-based ``position`` in (t_1h, c_qu, c_ar, geom) text order.

    Rows are numbered within each hour in parallel (the numbered report is
    checkpointed, so it is computed once); each hour's offset is the running
    total of the row counts of earlier hours, a table of one row per hour."""
    hour = Window.partitionBy("t_1h")
    numbered = materialize(report.withColumns({
        "_within": F.row_number().over(hour.orderBy("c_qu", "c_ar", "geom")),
        "_n": F.count(F.lit(1)).over(hour)}))
    counts = numbered.where(F.col("_within") == 1).select("t_1h", "_n")
    running = Window.orderBy("t_1h").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("t_1h", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (numbered
            .join(F.broadcast(offsets), "t_1h")
            .withColumn("position", (F.col("_offset") + F.col("_within")).cast("bigint"))
            .select(*report.columns, "position"))


def report_for_hour(report: DataFrame, hour: str) -> DataFrame:
    """The report rows whose hour text equals ``hour`` exactly."""
    return report.where(F.col("t_1h") == F.lit(hour))


def district_band_shares(report: DataFrame) -> DataFrame:
    """Per (t_1h, c_ar): the number of reported zones in each band."""
    return (report.groupBy("t_1h", "c_ar").agg(F.count(F.lit(1)).alias("n_zones"), *_band_counts())
            .select("t_1h", "c_ar", "n_zones", "n_green", "n_yellow", "n_orange", "n_red"))


def city_hourly_summary(report: DataFrame) -> DataFrame:
    """Per hour: zones reported, zones in the red band, mean and max of zone means."""
    return report.groupBy("t_1h").agg(
        F.count(F.lit(1)).alias("n_zones"), F.count(F.when(F.col("risk") == 3, 1)).alias("n_red"),
        F.avg("k").alias("mean_zone_k"), F.max("k").alias("max_zone_k"))


def band_hours_per_zone_day(report: DataFrame) -> DataFrame:
    """Per (c_qu, local date): report rows in each band."""
    return (report.withColumn("local_date", local_date("t_1h"))
            .groupBy("c_qu", "local_date").agg(F.count(F.lit(1)).alias("n_hours"), *_band_counts())
            .select("c_qu", "local_date", "n_hours", "n_green", "n_yellow", "n_orange", "n_red"))


def zone_instant_bands(report: DataFrame) -> DataFrame:
    """One band per (c_qu, instant): the largest risk among the zone's rows."""
    return (report.withColumn("instant", hour_instant("t_1h"))
            .where(F.col("instant").isNotNull())
            .groupBy("c_qu", "instant").agg(F.max("risk").alias("risk")))


def band_transitions(report: DataFrame) -> DataFrame:
    """Instants at which a zone's band differs from its previous reported instant."""
    w = Window.partitionBy("c_qu").orderBy("instant")
    bands = zone_instant_bands(report).withColumns({
        "prev_risk": F.lag("risk").over(w), "prev_hour": F.lag("instant").over(w)})
    return (bands.where(F.col("prev_risk").isNotNull() & (F.col("prev_risk") != F.col("risk")))
            .select("c_qu", F.col("instant").alias("hour"), "prev_hour",
                    F.col("prev_risk").cast("int").alias("prev_risk"), F.col("risk").cast("int").alias("risk")))


def longest_red_streak(report: DataFrame) -> DataFrame:
    """Per zone, the longest run of red instants one hour apart (earliest on ties)."""
    red = zone_instant_bands(report).where(F.col("risk") == 3)
    w = Window.partitionBy("c_qu").orderBy("instant")
    # Consecutive hours share (seconds - 3600 * rank): the gaps-and-islands key.
    island = F.unix_seconds("instant") - F.row_number().over(w) * 3600
    streaks = (red.withColumn("_island", island).groupBy("c_qu", "_island")
               .agg(F.count(F.lit(1)).alias("n_hours"), F.min("instant").alias("streak_start"),
                    F.max("instant").alias("streak_end")))
    best = F.min_by(F.struct("n_hours", "streak_start", "streak_end"),
                    F.struct(-F.col("n_hours"), F.col("streak_start")))
    return (streaks.groupBy("c_qu").agg(best.alias("_b"))
            .select("c_qu", "_b.n_hours", "_b.streak_start", "_b.streak_end"))


def peak_hour_per_zone_day(report: DataFrame) -> DataFrame:
    """Per (c_qu, local date): the row with the largest k (earliest t_1h on ties)."""
    peak = F.min_by(F.struct("t_1h", "k", "risk"), F.struct(-F.col("k"), F.col("t_1h")))
    return (report.withColumn("local_date", local_date("t_1h"))
            .groupBy("c_qu", "local_date").agg(peak.alias("_p"), F.count(F.lit(1)).alias("n_hours"))
            .select("c_qu", "local_date", F.col("_p.t_1h").alias("peak_t_1h"),
                    F.col("_p.k").alias("peak_k"), F.col("_p.risk").alias("peak_risk"), "n_hours"))


def top_congested_zones_per_hour(report: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest means of each hour, ranked 1..n."""
    w = Window.partitionBy("t_1h").orderBy(F.col("k").desc(), "c_qu", "c_ar", "geom")
    return (report.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("t_1h", F.col("rank").cast("int"), "c_qu", "c_ar", "k", "risk"))


def zone_daily_summary(report: DataFrame) -> DataFrame:
    """Per (c_qu, local date): mean, lowest and highest hourly mean, hours, band of the mean."""
    out = (report.withColumn("local_date", local_date("t_1h")).groupBy("c_qu", "local_date")
           .agg(F.avg("k").alias("mean_k"), F.min("k").alias("min_k"), F.max("k").alias("max_k"),
                F.count(F.lit(1)).alias("n_hours")))
    return out.withColumn("risk", risk_band("mean_k"))


def weekly_zone_trend(report: DataFrame) -> DataFrame:
    """Per (c_qu, week starting Monday): mean k and its change from the week before."""
    weekly = materialize(report.withColumn("week_start", week_start(local_date("t_1h")))
                         .groupBy("c_qu", "week_start").agg(F.avg("k").alias("mean_k")))
    previous = weekly.select("c_qu", F.date_format(F.date_add(F.to_date("week_start"), 7), "yyyy-MM-dd")
                             .alias("week_start"), F.col("mean_k").alias("_prev"))
    return (weekly.join(previous, ["c_qu", "week_start"], "left")
            .select("c_qu", "week_start", "mean_k", (F.col("mean_k") - F.col("_prev")).alias("change")))


def zone_hour_of_day_profile(report: DataFrame) -> DataFrame:
    """Per (c_qu, weekday/weekend, local hour): mean of the hourly means over days."""
    out = (report.withColumns({"day_kind": day_kind(local_date("t_1h")), "hour": local_hour("t_1h")})
           .groupBy("c_qu", "day_kind", "hour")
           .agg(F.avg("k").alias("k"), F.count(F.lit(1)).alias("n_days")))
    return out.withColumn("risk", risk_band("k"))


def district_daily_summary(district: DataFrame) -> DataFrame:
    """Per (c_ar, local date) of the district report: mean, busiest hour, red hours."""
    peak = F.min_by(F.col("t_1h"), F.struct(-F.col("k"), F.col("t_1h")))
    return (district.withColumn("local_date", local_date("t_1h")).groupBy("c_ar", "local_date")
            .agg(F.avg("k").alias("mean_k"), peak.alias("peak_t_1h"),
                 F.count(F.when(F.col("risk") == 3, 1)).alias("n_red"),
                 F.count(F.lit(1)).alias("n_hours")))


def district_hour_of_day_profile(district: DataFrame) -> DataFrame:
    """Per (c_ar, local hour) of the district report: mean over days and its band."""
    out = (district.withColumn("hour", local_hour("t_1h")).groupBy("c_ar", "hour")
           .agg(F.avg("k").alias("k"), F.count(F.lit(1)).alias("n_days")))
    return out.withColumn("risk", risk_band("k"))


def district_zone_coverage(report: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (district, local day): zones listed for the district, zones with at
    least one reported hour that day, and their share."""
    listed = zones.groupBy("c_ar").agg(F.countDistinct("c_qu").alias("n_zones"))
    reported = (report.withColumn("local_date", local_date("t_1h"))
                .groupBy("c_ar", "local_date").agg(F.countDistinct("c_qu").alias("n_reported")))
    return reported.join(listed, "c_ar").select(
        "c_ar", "local_date", "n_zones", "n_reported",
        (F.col("n_reported") / F.col("n_zones")).alias("coverage"))


def zone_hour_band_heatmap(report: DataFrame) -> DataFrame:
    """Per (zone, local hour of day): report rows over all days and the share
    of them in each congestion band."""
    counted = (report.withColumn("hour", local_hour("t_1h")).groupBy("c_qu", "hour")
               .agg(F.count(F.lit(1)).alias("n_rows"), *_band_counts()))
    shares = [(F.col(f"n_{b}") / F.col("n_rows")).alias(f"share_{b}") for b in ("green", "yellow", "orange", "red")]
    return counted.select("c_qu", "hour", "n_rows", *shares)


def zone_rank_stability(report: DataFrame, n: int = 5) -> DataFrame:
    """Per (zone, week starting Monday): hours reported, hours among the ``n``
    most congested zones of their hour, and that share."""
    w = Window.partitionBy("t_1h").orderBy(F.col("k").desc(), "c_qu", "c_ar", "geom")
    ranked = report.withColumns({"_rank": F.row_number().over(w),
                                 "week_start": week_start(local_date("t_1h"))})
    out = ranked.groupBy("c_qu", "week_start").agg(
        F.count(F.lit(1)).alias("n_hours"), F.count(F.when(F.col("_rank") <= n, 1)).alias("n_top"))
    return out.withColumn("top_share", F.col("n_top") / F.col("n_hours"))
