"""What is usual, and what isn't: moving peaks, outstanding hours, forecasts and sensors' capacity.

Local dates and hours are those of the source's wall clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.functions.measure import measure, measure_digits, risk_band
from roadgrid.functions.time import day_kind, hour_instant, local_date, local_hour, week_start
from roadgrid.session import materialize

#: Means closer than this count as equal.
TIE = 1e-9


def _with_calendar(report: DataFrame) -> DataFrame:
    date = local_date("t_1h")
    return report.withColumns({"local_date": date, "hour": local_hour("t_1h"), "day_kind": day_kind(date)})


def _clock_shift(hour: Column, before: Column) -> Column:
    """Hours from ``before`` to ``hour`` the short way round the clock, -11 to 12."""
    return (F.pmod(hour - before + 11, F.lit(24)) - 11).cast("int")


def district_peak_shift(district_hours: DataFrame, min_hours: int = 12) -> DataFrame:
    """Per district, week and kind of day: the busiest hour and how it moved since the week
    before and, at weekends, against the same week's weekdays.

    Dates with fewer than ``min_hours`` reported hours are left out, as they may miss the peak."""
    day = Window.partitionBy("c_ar", "local_date")
    group = ["c_ar", "week_start", "day_kind"]
    rows = (_with_calendar(district_hours).withColumn("_hours", F.size(F.collect_set("hour").over(day)))
            .where((F.col("_hours") >= min_hours) & F.col("hour").isNotNull())
            .withColumn("week_start", week_start("local_date")))
    rows = materialize(rows.select(*group, "local_date", "hour", "k"))
    days = rows.groupBy(*group).agg(F.countDistinct("local_date").alias("n_days"))
    hours = rows.groupBy(*group, "hour").agg(F.avg("k").alias("k"))
    top = F.max("k").over(Window.partitionBy(*group))
    peaks = (hours.withColumn("_top", top).where(F.col("k") >= F.col("_top") - TIE)
             .groupBy(*group).agg(F.min("hour").alias("peak_hour"), F.min_by("k", "hour").alias("peak_k")))
    peaks = materialize(peaks.join(days, group))
    next_week = F.date_format(F.date_add(F.to_date("week_start"), 7), "yyyy-MM-dd")
    before = peaks.select("c_ar", next_week.alias("week_start"), "day_kind", F.col("peak_hour").alias("_before"))
    weekdays = peaks.where("day_kind = 'weekday'").select(
        "c_ar", "week_start", F.lit("weekend").alias("day_kind"), F.col("peak_hour").alias("_weekday"))
    return peaks.join(before, group, "left").join(weekdays, group, "left").select(
        *group, "n_days", "peak_hour", "peak_k", _clock_shift(F.col("peak_hour"), F.col("_before")).alias("week_shift"),
        _clock_shift(F.col("peak_hour"), F.col("_weekday")).alias("weekend_shift"))


def unusual_zone_hours(report: DataFrame, min_days: int = 5, min_score: float = 3.0) -> DataFrame:
    """Report rows far above what the zone has at that hour on all other dates of the same kind.

    ``score`` counts standard deviations of the other dates' values; the row's own
    date never enters. Sums are taken around a typical value of the group, which keeps
    them precise when nearly all values are equal."""
    usual = Window.partitionBy("c_qu", "day_kind", "hour")
    own = Window.partitionBy("c_qu", "day_kind", "hour", "local_date")
    rows = _with_calendar(report).withColumn("_centre", F.percentile_approx("k", 0.5).over(usual)) \
        .withColumn("_d", F.col("k") - F.col("_centre"))

    def others(value: Column) -> Column:
        return F.sum(value).over(usual) - F.sum(value).over(own)

    d = F.col("_d")
    rows = rows.withColumns({"_n": others(F.lit(1)), "_s": others(d), "_ss": others(d * d),
                             "n_days": (F.size(F.collect_set("local_date").over(usual)) - 1).cast("bigint")})
    rows = rows.where((F.col("n_days") >= min_days) & (F.col("_n") > 1))
    variance = (F.col("_ss") - F.col("_s") * F.col("_s") / F.col("_n")) / (F.col("_n") - 1)
    rows = rows.withColumns({"usual_k": F.col("_centre") + F.col("_s") / F.col("_n"),
                             "usual_sd": F.sqrt(F.greatest(variance, F.lit(0.0)))})
    return (rows.where("usual_sd > 1e-6").withColumn("score", (F.col("k") - F.col("usual_k")) / F.col("usual_sd"))
            .where(F.col("score") >= min_score)
            .select("t_1h", "c_qu", "c_ar", "k", "usual_k", "usual_sd", "n_days", "score"))


def sensor_critical_occupancy(readings: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per sensor, the whole percent of occupancy at which most vehicles pass, with its band and
    the share of readings above it. Steps with fewer than ``min_rows`` readings can't be critical."""
    flow = F.when(F.trim("q").rlike(r"^[0-9]+\z"), F.trim("q").try_cast("double"))
    step = F.substring_index(measure_digits("k"), ".", 1).try_cast("int")
    rows = (readings.select("iu_ac", flow.alias("flow"), measure("k").alias("k"), step.alias("step"), measure_digits("k").alias("_text"))
            .where(F.col("flow").isNotNull() & F.col("k").between(0, 100) & ~F.col("_text").startswith("-")))
    steps = rows.groupBy("iu_ac", "step").agg(F.count(F.lit(1)).alias("n"), F.avg("flow").alias("flow"))
    # At most 101 steps for each sensor.
    per_sensor = steps.groupBy("iu_ac").agg(
        F.sum("n").alias("n_rows"), F.collect_list(F.struct("step", "n")).alias("_steps"),
        F.max(F.when(F.col("n") >= min_rows, F.struct("flow", (-F.col("step")).alias("minus_step")))).alias("_best"))
    critical = -F.col("_best.minus_step")
    above = F.aggregate(F.filter("_steps", lambda s: s["step"] > critical), F.lit(0).cast("bigint"), lambda total, s: total + s["n"])
    return per_sensor.where(F.col("_best").isNotNull()).select(
        "iu_ac", critical.cast("int").alias("critical_k"), F.col("_best.flow").alias("max_flow"), "n_rows",
        (above / F.col("n_rows")).alias("share_above"), risk_band(critical).alias("risk"))


def zone_day_ahead_forecast(report: DataFrame) -> DataFrame:
    """Per zone, the 24 hours up to the newest one, forecast from what came before them and
    set against what was measured, and the next 24 hours, forecast from everything.

    The forecast is the zone's mean at the same weekday and local hour, drawn towards its mean at
    that hour on days of the same kind (as if that were two more weeks); without
    either, its mean at that hour or over all hours."""
    newest = report.select(F.max(hour_instant("t_1h")).alias("newest"))
    rows = materialize(_with_calendar(report).withColumn("at", hour_instant("t_1h")).where("at IS NOT NULL")
                       .select("c_qu", "at", "k", "hour", "day_kind", F.dayofweek(F.to_date("local_date")).alias("weekday"),
                               F.substring("t_1h", 20, 6).alias("offset")))
    day = F.expr("INTERVAL 24 HOURS")
    # Two forecasts: one made a day before the newest hour, one at it.
    origins = newest.select(F.explode(F.array(F.col("newest") - day, F.col("newest"))).alias("origin")).where("origin IS NOT NULL")
    known = rows.join(F.broadcast(origins), F.col("at") <= F.col("origin"))
    clocks = known.groupBy("origin").agg(F.max_by("offset", "at").alias("offset"))
    minutes = F.concat(F.substring("offset", 1, 1), F.lit("1")).cast("int") * (
        F.substring("offset", 2, 2).cast("int") * 60 + F.substring("offset", 5, 2).cast("int"))
    hours = (origins.join(clocks, "origin", "left")
             .withColumn("at", F.explode(F.sequence(F.col("origin") + F.expr("INTERVAL 1 HOUR"), F.col("origin") + day, F.expr("INTERVAL 1 HOUR"))))
             .withColumn("_local", F.timestamp_seconds(F.unix_seconds("at") + F.coalesce(minutes, F.lit(0)) * 60)))
    local = F.col("_local")
    hours = hours.select("origin", "at", F.pmod(F.floor(F.unix_seconds(local) / 3600), F.lit(24)).cast("int").alias("hour"),
                         # 1970-01-01 was a Thursday; Sunday is 1.
                         (F.pmod(F.floor(F.unix_seconds(local) / 86400) + 4, F.lit(7)) + 1).cast("int").alias("weekday")) \
        .withColumn("day_kind", F.when(F.col("weekday").isin(1, 7), "weekend").otherwise("weekday"))
    # The 48 hours as one array, added to each zone.
    calendar = F.broadcast(hours.agg(F.collect_list(F.struct(*hours.columns)).alias("_hours")).withColumn("_one", F.lit(1)))
    out = rows.select("c_qu", F.lit(1).alias("_one")).distinct().join(calendar, "_one").select("c_qu", F.inline("_hours"))
    levels = {"_week": ["weekday", "hour"], "_kind": ["day_kind", "hour"], "_hour": ["hour"], "_all": []}
    for name, keys in levels.items():
        keys = ["c_qu", "origin", *keys]
        out = out.join(known.groupBy(*keys).agg(F.avg("k").alias(name), F.count("k").alias(f"{name}_n")), keys, "left")
    blend = (F.col("_week") * F.col("_week_n") + 2 * F.col("_kind")) / (F.col("_week_n") + 2)
    actual = rows.groupBy("c_qu", "at").agg(F.avg("k").alias("k_actual"))
    return out.join(actual, ["c_qu", "at"], "left").select(
        "c_qu", F.col("at").alias("hour"), "k_actual", F.coalesce(blend, "_kind", "_hour", "_all").alias("k_forecast"))
