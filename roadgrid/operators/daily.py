"""The daily job's data steps: select a run date, stamp partitions, keep the
latest fetch, and select readings by time window.

Run date D fetches hours from D-1 00:00 UTC to D 00:00 UTC inclusive, so each
midnight reading is landed by two runs; partitions carry the run date.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.functions.time import day_window, hour_instant, partition_parts, trailing_window
from roadgrid.operators.repeats import distinct_rows
from roadgrid.operators.sizing import join_dimension
from roadgrid.session import materialize
from roadgrid.sources.tables import READINGS_COLUMNS


def stamp_partitions(df: DataFrame, run_date: str | Column = "run_date") -> DataFrame:
    """Add zero-padded ``year``, ``month``, ``day`` of the run date."""
    return df.withColumns(partition_parts(run_date))


def clean_rows(readings: DataFrame, first: str, last: str | None = None) -> DataFrame:
    """Readings of run dates ``first``..``last`` (inclusive), unchanged, with partition columns."""
    last = last or first
    rows = readings.where(F.col("run_date").between(F.lit(first), F.lit(last)))
    return stamp_partitions(rows)


def latest_fetch(readings: DataFrame) -> DataFrame:
    """Keep, per (iu_ac, t_1h), the rows of its latest fetch; exact repeats once.

    Rows of an hour's newest fetch stay without any comparison. Of hours fetched more
    than once, only the keys are compared, to find the few pairs that the newest fetch
    lacks. A pair with several rows in its latest fetch keeps all of them."""
    key = ["iu_ac", "t_1h"]
    at = F.col("fetched_at")
    fetched = readings.where(at.isNotNull())
    hours = materialize(fetched.groupBy("t_1h").agg(F.min("fetched_at").alias("_oldest"), F.max("fetched_at").alias("_newest")))
    timed = join_dimension(fetched, hours, ["t_1h"], "inner", null_safe=("t_1h",))
    newest = distinct_rows(timed.where(at == F.col("_newest")).select(*readings.columns))
    lacking = materialize(timed.where(F.col("_oldest") < F.col("_newest")).groupBy(*key)
                          .agg(F.max("fetched_at").alias("_latest"), F.max("_newest").alias("_newest"))
                          .where(F.col("_latest") < F.col("_newest")).drop("_newest"))
    earlier = timed.where(at < F.col("_newest")).select(*readings.columns)
    return newest.unionByName(join_dimension(earlier, lacking, key, "left_semi", null_safe=tuple(key), also=at == F.col("_latest")).distinct())


def in_window(df: DataFrame, start: Column, end: Column, closed: str = "both") -> DataFrame:
    """Rows whose hour instant lies in [start, end] (``closed='left'``: [start, end))."""
    instant = hour_instant("t_1h")
    upper = instant <= end if closed == "both" else instant < end
    if closed not in ("both", "left"):
        raise ValueError("closed must be 'both' or 'left'")
    return df.where(instant.isNotNull() & (instant >= start) & upper)


def readings_between(readings: DataFrame, start=None, end=None) -> DataFrame:
    """Readings from ``start`` to ``end``, both included; by default the 24 hours up to the newest one.

    The hours' text is compared with dates a day outside the period too, which
    lets the Parquet scan skip what lies further away."""
    instant = hour_instant("t_1h")
    if end is None:
        until = readings.agg(F.unix_micros(F.max(instant))).first()[0]
    else:
        until = readings.sparkSession.range(1).select(F.unix_micros(_instant(end))).first()[0]
    if until is None:
        return readings.where(F.lit(False))
    since = until - 86_400_000_000 if start is None else \
        readings.sparkSession.range(1).select(F.unix_micros(_instant(start))).first()[0]
    epoch = datetime(1970, 1, 1)
    first_date, after = ((epoch + timedelta(microseconds=t, days=d)).date().isoformat() for t, d in ((since, -1), (until, 2)))
    near = readings.where((F.col("t_1h") >= first_date) & (F.col("t_1h") < after))
    return in_window(near, F.timestamp_micros(F.lit(since)), F.timestamp_micros(F.lit(until)))


def _instant(value) -> Column:
    """A timestamp column from a Column, a datetime or ISO-8601 text (an offset,
    when given, is honoured)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value)


def fetch_day_window(readings: DataFrame, run_ts, closed: str = "both") -> DataFrame:
    """Readings of a run's day window: [midnight - 1 day, midnight] of ``run_ts`` (UTC)."""
    start, end = day_window(_instant(run_ts))
    return in_window(readings, start, end, closed)


def trailing_window_readings(readings: DataFrame, now) -> DataFrame:
    """Readings of the 24 hours before ``now`` (floored to the second), both ends included."""
    start, end = trailing_window(_instant(now))
    return in_window(readings, start, end, "both")


def latest_readings(readings: DataFrame, n: int = 10_000) -> DataFrame:
    """The ``n`` newest readings by hour instant, ties broken by ``iu_ac`` then the
    other columns ascending (NULLs first), ranked 1..n.

    A top-k: each partition keeps its best ``n`` and only those are merged."""
    others = [c for c in readings.columns if c != "iu_ac"]
    order = [F.col("_instant").desc(), F.col("iu_ac").asc()] + [F.col(c).asc_nulls_first() for c in others]
    top = (readings.withColumn("_instant", hour_instant("t_1h")).where(F.col("_instant").isNotNull())
           .orderBy(*order).limit(n))
    rank = F.row_number().over(Window.orderBy(*order))
    return top.withColumn("rank", rank.cast("int")).select(*READINGS_COLUMNS, "rank")
