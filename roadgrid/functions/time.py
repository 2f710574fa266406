"""Hours, day windows and date keys.

``t_1h`` is ISO-8601 text with an offset (``2026-03-20T08:00:00+01:00``). It is
kept as text for grouping and display (the wall clock of the source), and read
as an instant only for ordering, ranges and gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
# A well-formed hour: date, 'T', time, then a +HH:MM or -HH:MM offset.
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
TITLE_PREFIX = "Paris : "


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_instant(t_1h: str | Column = "t_1h") -> Column:
    """The instant of an hour text, honouring its offset; NULL when unparseable."""
    return F.try_to_timestamp(_c(t_1h), F.lit(HOUR_FORMAT))


def is_valid_hour(t_1h: str | Column = "t_1h") -> Column:
    return _c(t_1h).rlike(HOUR_PATTERN) & hour_instant(t_1h).isNotNull()


def local_date(t_1h: str | Column = "t_1h") -> Column:
    """``YYYY-MM-DD`` of the source's wall clock (no zone conversion)."""
    return F.substring(_c(t_1h), 1, 10)


def local_hour(t_1h: str | Column = "t_1h") -> Column:
    """Hour of day 0-23 of the source's wall clock."""
    return F.substring(_c(t_1h), 12, 2).try_cast("int")


def day_kind(date_text: str | Column) -> Column:
    """``weekend`` for a Saturday or Sunday, else ``weekday``."""
    return F.when(F.dayofweek(F.to_date(_c(date_text))).isin(1, 7), "weekend").otherwise("weekday")


def hour_title(t_1h: str | Column = "t_1h", prefix: str = TITLE_PREFIX) -> Column:
    """Map title: prefix, then the hour with 'T' as a space, cut before '+'."""
    return F.concat(F.lit(prefix), F.substring_index(F.regexp_replace(_c(t_1h), "T", " "), "+", 1))


def midnight(ts: str | Column) -> Column:
    """Floor an instant to midnight UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 86400) * 86400)


def utc_midnight_of(date_text: str | Column) -> Column:
    """The instant of 00:00 UTC on a ``YYYY-MM-DD`` date."""
    return F.to_timestamp(F.concat(_c(date_text), F.lit("T00:00:00+00:00")), HOUR_FORMAT)


def day_window(run_ts: str | Column) -> tuple[Column, Column]:
    """The daily fetch window of a run: (midnight - 1 day, midnight)."""
    m = midnight(run_ts)
    return m - F.expr("INTERVAL 1 DAY"), m


def trailing_window(now: str | Column) -> tuple[Column, Column]:
    """The last 24 hours before ``now``, floored to the whole second."""
    end = F.date_trunc("second", _c(now))
    return end - F.expr("INTERVAL 24 HOURS"), end


def date_key(ts: str | Column) -> Column:
    return F.date_format(_c(ts), "yyyy-MM-dd")


def partition_parts(run_date: str | Column = "run_date") -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day`` text of a run date."""
    d = F.to_date(_c(run_date), "yyyy-MM-dd")
    return {"year": F.date_format(d, "yyyy"), "month": F.date_format(d, "MM"),
            "day": F.date_format(d, "dd")}


def week_start(date_text: str | Column) -> Column:
    """The Monday on or before a ``YYYY-MM-DD`` date, as text."""
    d = F.to_date(_c(date_text), "yyyy-MM-dd")
    return F.date_format(F.date_sub(F.next_day(d, "Mon"), 7), "yyyy-MM-dd")
