"""Data-quality checks and audits of the landed readings and the scheduler log.

Counts that need distinct values are taken in levels (distinct keys first,
then totals), so every shuffle carries partially aggregated rows and a sensor
reporting many rows per hour cannot skew a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.functions.geo import POINT_SEPARATOR
from roadgrid.functions.measure import (MEASURE, PLAIN_DECIMAL, is_plain_decimal, mean_sums, mean_value,
                                        measure_text, reading_band, with_measure, N_MEASURES)
from roadgrid.functions.time import HOUR_PATTERN, hour_instant, local_hour
from roadgrid.operators.repeats import repeated_rows
from roadgrid.operators.sizing import broadcast_if_small, join_dimension
from roadgrid.session import materialize
from roadgrid.sources.tables import READINGS_COLUMNS

TASKS = ("clean", "execute_command", "merge")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


# -- measure classes ---------------------------------------------------------

def measure_class(k: str = "k") -> F.Column:
    """One class per value: null, empty, nan, other_text, negative, over_100, valid."""
    t = measure_text(k)
    value = F.when(is_plain_decimal(t), t.try_cast("double"))
    return (F.when(F.col(k).isNull(), "null").when(t == "", "empty")
            .when(F.lower(t) == "nan", "nan").when(~is_plain_decimal(t), "other_text")
            .when(value < 0, "negative").when(value > 100, "over_100").otherwise("valid"))


def measure_value_profile(readings: DataFrame) -> DataFrame:
    """Per run date, how many ``k`` values fall in each class."""
    classes = ("null", "empty", "nan", "other_text", "negative", "over_100", "valid")
    counted = readings.withColumn("_class", measure_class("k")).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_rows"), *[_count_if(F.col("_class") == c).alias(f"n_{c}") for c in classes])
    return counted.select("run_date", "n_rows", *[f"n_{c}" for c in classes])


def _point_ok(text: F.Column) -> F.Column:
    parts = F.split(text, POINT_SEPARATOR)
    lat, lon = F.get(parts, 0), F.get(parts, 1)
    shape = (F.size(parts) == 2) & lat.rlike(PLAIN_DECIMAL) & lon.rlike(PLAIN_DECIMAL)
    lat_v, lon_v = lat.try_cast("double"), lon.try_cast("double")
    return F.coalesce(shape & lat_v.between(-90, 90) & lon_v.between(-180, 180), F.lit(False))


def validation_reasons(df: DataFrame) -> F.Column:
    """Sorted reasons a reading cannot be used: bad_hour, bad_k, bad_point, k_out_of_range."""
    t = measure_text("k")
    value = F.when(is_plain_decimal(t), t.try_cast("double"))
    bad_hour = ~F.coalesce(F.col("t_1h").rlike(HOUR_PATTERN) & hour_instant("t_1h").isNotNull(), F.lit(False))
    bad_k = F.col("k").isNotNull() & (t != "") & ~is_plain_decimal(t)
    out_of_range = F.coalesce((value < 0) | (value > 100), F.lit(False))
    bad_point = ~_point_ok(F.col("geo_point_2d"))
    flags = [(bad_hour, "bad_hour"), (bad_k, "bad_k"), (bad_point, "bad_point"), (out_of_range, "k_out_of_range")]
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in flags]))


def validate_readings(readings: DataFrame) -> DataFrame:
    """Every reading with ``reasons`` (empty for rows passing all checks)."""
    return readings.withColumn("reasons", validation_reasons(readings))


# -- per-sensor quality ---------------------------------------------------------

def sensor_daily_quality(readings: DataFrame) -> DataFrame:
    """Per (iu_ac, run_date): rows, distinct hours, missing/bad/out-of-range
    measures and rows beyond the first copy of identical rows."""
    t = measure_text("k")
    value = F.when(is_plain_decimal(t), t.try_cast("double"))
    flags = {
        "n_missing": F.col("k").isNull() | (t == ""),
        "n_bad": F.col("k").isNotNull() & (t != "") & ~is_plain_decimal(t),
        "n_out_of_range": F.coalesce((value < 0) | (value > 100), F.lit(False)),
    }
    per_hour = readings.groupBy("iu_ac", "run_date", "t_1h").agg(
        F.count(F.lit(1)).alias("n_rows"), *[_count_if(flag).alias(name) for name, flag in flags.items()],
        F.lit(0).cast("bigint").alias("n_repeats"))
    totals = per_hour.groupBy("iu_ac", "run_date").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_hours"), *[F.sum(name).alias(name) for name in flags],
        F.sum("n_repeats").alias("n_repeats"))
    repeats = repeated_rows(readings).select("iu_ac", "run_date", *[F.lit(0).cast("bigint").alias(c) for c in ("n_rows", "n_hours", *flags)],
                                             (F.col("copies") - 1).alias("n_repeats"))
    return totals.unionByName(repeats).groupBy("iu_ac", "run_date").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_hours", *flags, "n_repeats")])


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Rows occurring more than once, identical in every column, with their copy count."""
    return repeated_rows(readings)


def sensor_hours(readings: DataFrame) -> DataFrame:
    """Distinct (iu_ac, instant) of parseable hours."""
    return (readings.select("iu_ac", hour_instant("t_1h").alias("instant"))
            .where(F.col("instant").isNotNull()).distinct())


def sensor_missing_hours(readings: DataFrame) -> DataFrame:
    """Per sensor: first and last hour, hours expected between them, present and missing."""
    per = sensor_hours(readings).groupBy("iu_ac").agg(
        F.min("instant").alias("first_hour"), F.max("instant").alias("last_hour"),
        F.count(F.lit(1)).alias("present"))
    expected = ((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600).cast("bigint") + 1
    return per.select("iu_ac", "first_hour", "last_hour", expected.alias("expected"), "present",
                      (expected - F.col("present")).alias("missing"))


def sensor_gap_runs(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Outages: runs of at least ``min_hours`` hours with no row, between a
    sensor's first and last hour. A window over each sensor's distinct hours."""
    w = Window.partitionBy("iu_ac").orderBy("instant")
    hours = sensor_hours(readings).withColumn("_prev", F.lag("instant").over(w))
    gap = ((F.unix_seconds("instant") - F.unix_seconds("_prev")) / 3600).cast("bigint") - 1
    return (hours.withColumn("n_hours", gap).where(F.col("n_hours") >= min_hours)
            .select("iu_ac", (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("instant") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"), "n_hours"))


def sensor_catalog(readings: DataFrame) -> DataFrame:
    """Per sensor: most frequent label, positions, activity span, rows and run dates."""
    labels = (readings.where(F.col("libelle").isNotNull()).groupBy("iu_ac", "libelle")
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("iu_ac").agg(F.min_by("libelle", F.struct(-F.col("_n"), F.col("libelle"))).alias("libelle")))
    span = readings.groupBy("iu_ac").agg(
        F.countDistinct("geo_point_2d").alias("n_positions"),
        F.min(hour_instant("t_1h")).alias("first_seen"), F.max(hour_instant("t_1h")).alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("run_date").alias("n_run_dates"))
    return span.join(labels, "iu_ac", "left").select(
        "iu_ac", "libelle", "n_positions", "first_seen", "last_seen", "n_rows", "n_run_dates")


def traffic_state_crosscheck(readings: DataFrame) -> DataFrame:
    """Rows per (reported traffic state, band of the reading's own measure)."""
    return readings.groupBy("etat_trafic", reading_band("k").alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def top_busy_sensors(readings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sensors with the most rows (ties by id), with their share of all rows."""
    counts = readings.groupBy("iu_ac").agg(F.count(F.lit(1)).alias("n_rows"))
    total = readings.count()
    order = [F.col("n_rows").desc(), F.col("iu_ac").asc()]
    ranked = counts.orderBy(*order).limit(n)
    return ranked.select("iu_ac", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "n_rows", (F.col("n_rows") / F.lit(float(total))).alias("share"))


def sensor_hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Per (sensor, local hour of day): mean measure over the whole span and its count."""
    measured = with_measure(readings.select("iu_ac", "t_1h", "k")).where(F.col(MEASURE).isNotNull())
    sums = measured.groupBy("iu_ac", local_hour("t_1h").alias("hour")).agg(*mean_sums())
    return sums.select("iu_ac", "hour", mean_value().alias("k"), F.col(N_MEASURES).alias("n"))


# -- runs and fetches -------------------------------------------------------------

def run_coverage(readings: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Per run date in either table: rows, fetches, sensors, hours, and whether
    the enrich (merge) task succeeded."""
    landed = readings.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("fetched_at").alias("n_fetches"),
        F.countDistinct("iu_ac").alias("n_sensors"), F.countDistinct("t_1h").alias("n_hours"))
    merged = task_runs.groupBy("run_date").agg(
        F.max((F.col("task_id") == "merge") & (F.col("state") == "success")).alias("merge_ok"))
    out = landed.join(merged, "run_date", "full")
    return out.select("run_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("n_rows", "n_fetches", "n_sensors", "n_hours")],
                      F.coalesce("merge_ok", F.lit(False)).alias("merge_ok"))


def task_retry_summary(task_runs: DataFrame) -> DataFrame:
    """Per task: run dates, tries, failed tries, dates done, dates retried, mean try length."""
    tries = task_runs.dropDuplicates(["dag_id", "run_date", "task_id", "try_number"])
    seconds = F.unix_seconds("end_ts") - F.unix_seconds("start_ts")
    per_date = tries.groupBy("task_id", "run_date").agg(
        F.countDistinct("try_number").alias("_tries"), _count_if(F.col("state") == "failed").alias("_failed"),
        F.max(F.col("state") == "success").alias("_done"),
        F.sum(F.when(F.col("end_ts").isNotNull(), seconds)).alias("_secs"),
        F.count("end_ts").alias("_ended"))
    out = per_date.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_dates"), F.sum("_tries").alias("n_tries"),
        F.sum("_failed").alias("n_failed"), _count_if(F.col("_done")).alias("n_done"),
        _count_if(F.col("_tries") > 1).alias("n_retried"),
        (F.sum("_secs") / F.sum("_ended")).alias("mean_seconds"))
    return out.select("task_id", *[F.col(c).cast("bigint") for c in
                                   ("n_dates", "n_tries", "n_failed", "n_done", "n_retried")],
                      F.col("mean_seconds").cast("double"))


def runs_to_backfill(task_runs: DataFrame, first: str, last: str) -> DataFrame:
    """Run dates in [first, last] with a task (of clean, execute_command, merge)
    that never succeeded: 'not_run' when the date has no log row, else 'incomplete'."""
    spark = task_runs.sparkSession
    dates = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
                                  .alias("_d")).select(F.date_format("_d", "yyyy-MM-dd").alias("run_date"))
    done = task_runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("_logged"),
        F.collect_set(F.when(F.col("state") == "success", F.col("task_id"))).alias("_done"))
    tasks = F.array(*[F.lit(t) for t in TASKS])
    out = dates.join(done, "run_date", "left").withColumn(
        "missing_tasks", F.array_sort(F.array_except(tasks, F.coalesce("_done", F.array().cast("array<string>")))))
    return (out.where(F.size("missing_tasks") > 0)
            .select("run_date", F.when(F.col("_logged").isNull(), "not_run").otherwise("incomplete").alias("status"),
                    "missing_tasks"))


def _fetch_bounds(readings: DataFrame) -> DataFrame:
    """Run dates fetched more than once, with their first and last fetch time."""
    return (readings.groupBy("run_date").agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
            .where(F.col("_first") < F.col("_last")))


def refetch_corrections(readings: DataFrame) -> DataFrame:
    """Readings whose single ``k`` changed between the first and last fetch of a run date.

    Two shuffles: distinct (key, fetch role, k) values, then one row per key
    with the number of k values seen in each role."""
    bounds, _ = broadcast_if_small(materialize(_fetch_bounds(readings)))
    role = (F.when(F.col("fetched_at") == F.col("_first"), "first")
            .when(F.col("fetched_at") == F.col("_last"), "last"))
    values = (readings.join(bounds, "run_date").withColumn("_role", role).where(F.col("_role").isNotNull())
              .select("run_date", "iu_ac", "t_1h", "_role", "k", "_first", "_last").distinct())
    first, last = F.col("_role") == "first", F.col("_role") == "last"
    per_key = values.groupBy("run_date", "iu_ac", "t_1h").agg(
        _count_if(first).alias("_n_first"), _count_if(last).alias("_n_last"),
        F.max(F.when(first, F.struct("k"))).alias("_k_first"), F.max(F.when(last, F.struct("k"))).alias("_k_last"),
        F.max("_first").alias("fetched_first"), F.max("_last").alias("fetched_last"))
    return (per_key.where((F.col("_n_first") == 1) & (F.col("_n_last") == 1)
                          & ~F.col("_k_first.k").eqNullSafe(F.col("_k_last.k")))
            .select("run_date", "iu_ac", "t_1h", F.col("_k_first.k").alias("k_first"),
                    F.col("_k_last.k").alias("k_last"), "fetched_first", "fetched_last"))


def late_rows(readings: DataFrame) -> DataFrame:
    """Rows of a run date's last fetch whose (iu_ac, t_1h, geo_point_2d) is absent
    from its first fetch.

    The keys of the first fetches are reduced to distinct ones, then removed from
    the rows of the last fetches by an anti join that splits frequent keys."""
    bounds, _ = broadcast_if_small(materialize(_fetch_bounds(readings)))
    tagged = readings.join(bounds, "run_date").where(F.col("_first") != F.col("_last"))
    key = ["run_date", "iu_ac", "t_1h", "geo_point_2d"]
    first = materialize(tagged.where(F.col("fetched_at") == F.col("_first")).select(*key).distinct())
    last = tagged.where(F.col("fetched_at") == F.col("_last")).select(*READINGS_COLUMNS)
    return join_dimension(last, first, key, "left_anti", null_safe=("geo_point_2d",)).distinct()


def _next_day(run_date: str = "run_date") -> F.Column:
    return F.date_format(F.date_add(F.to_date(run_date), 1), "yyyy-MM-dd")


def _in_shared_hours(readings: DataFrame) -> DataFrame:
    """Readings whose hour was landed by the run before or after theirs too."""
    hours = materialize(readings.select("run_date", "t_1h").distinct())
    both = hours.join(hours.select(_next_day().alias("run_date"), "t_1h"), ["run_date", "t_1h"])
    before = F.date_format(F.date_sub(F.to_date("run_date"), 1), "yyyy-MM-dd")
    shared = materialize(both.unionByName(both.select(before.alias("run_date"), "t_1h")).distinct())
    return join_dimension(readings, shared, ["run_date", "t_1h"], "left_semi")


def run_overlap_rows(readings: DataFrame) -> DataFrame:
    """Per consecutive run dates (D-1, D): (iu_ac, t_1h) pairs landed by both, and
    how many disagree on their set of distinct (k, geo_point_2d) values.

    Readings of hours that only one of two consecutive runs landed go first. The
    keys landed by both are then found on distinct keys, and the
    readings cut down to those keys (a semi join) before the
    sets are compared. Sets are compared by counting: equal when both sides and
    their intersection have the same size, so no group is ever collected."""
    key = ["run_date", "iu_ac", "t_1h"]
    run_dates = readings.select("run_date").distinct()
    readings = _in_shared_hours(readings)
    keys = readings.select(*key).distinct()
    shifted = keys.select(_next_day().alias("run_date"), "iu_ac", "t_1h")
    shared = materialize(keys.join(shifted, key))
    shared_b, _ = broadcast_if_small(shared)
    values = ["k", "geo_point_2d"]
    current = readings.select(*key, *values).join(shared_b, key, "left_semi").distinct()
    previous = (readings.select(_next_day().alias("run_date"), "iu_ac", "t_1h", *values)
                .join(shared_b, key, "left_semi").distinct())
    n_cur = current.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    n_prev = previous.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_prev"))
    prev_renamed = previous.select(*[F.col(c).alias(f"_p_{c}") for c in key + values])
    cond = F.lit(True)
    for c in key:
        cond = cond & (F.col(c) == F.col(f"_p_{c}"))
    for c in values:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    n_both = current.join(prev_renamed, cond).groupBy(*key).agg(F.count(F.lit(1)).alias("_n_both"))
    compared = (shared.join(n_cur, key).join(n_prev, key).join(n_both, key, "left")
                .withColumn("_same", (F.col("_n") == F.col("_n_prev"))
                            & (F.col("_n") == F.coalesce("_n_both", F.lit(0)))))
    counts = compared.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_pairs"),
                                              _count_if(~F.col("_same")).alias("n_disagree"))
    consecutive = run_dates.join(run_dates.select(_next_day().alias("run_date")), "run_date")
    return consecutive.join(counts, "run_date", "left").select(
        "run_date", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce("n_disagree", F.lit(0)).cast("bigint").alias("n_disagree"))
