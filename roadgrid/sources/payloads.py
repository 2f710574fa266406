"""Raw portal responses: choose the good copies and parse their CSV bodies.

A body is a header line then ``;``-separated lines, fields with ``;`` or ``"``
double-quoted with ``""`` escapes. Bodies are parsed with native expressions:
lines come from ``posexplode`` over the body split at LF, fields from a split
at the semicolons outside quotes, and values are mapped to columns by header
name, so columns may come in any order and extra ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_FIELDS = ("iu_ac", "libelle", "t_1h", "q", "k", "etat_trafic", "etat_barre", "geo_point_2d")
REQUIRED_FIELDS = ("iu_ac", "t_1h", "k", "geo_point_2d")
FETCH = ("fetch_id", "run_date")
PARSED_COLUMNS = (*FETCH, "line_no", *READING_FIELDS)
MALFORMED_COLUMNS = (*FETCH, "line_no", "line", "n_fields", "n_header_fields")

# Stand for a separator and for an escape while a line is split.
_SEPARATOR, _ESCAPE = "\x1f", "\x1e"
_BOM = "﻿"


def is_good_fetch() -> Column:
    """HTTP 200 with a non-empty body."""
    return (F.col("http_status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0)


def latest_good_copies(exports: DataFrame) -> DataFrame:
    """One row per distinct (run_date, body) among good fetches, carrying the
    fetch_id and requested_at of its latest fetch (ties: larger fetch_id)."""
    latest = F.max_by(F.struct("fetch_id", "requested_at"), F.struct("requested_at", "fetch_id"))
    return (exports.where(is_good_fetch()).groupBy("run_date", "body").agg(latest.alias("_l"))
            .select("run_date", F.col("_l.fetch_id").alias("fetch_id"),
                    F.col("_l.requested_at").alias("requested_at"), "body"))


def line_count(body: str | Column = "body") -> Column:
    """Lines split at LF, counting a final line without LF, not an empty one after it."""
    b = F.col(body) if isinstance(body, str) else body
    return (F.size(F.split(b, "\n")) - F.when(b.endswith("\n"), 1).otherwise(0)).cast("bigint")


def split_fields(line: str | Column) -> Column:
    """Fields of one CSV line: split at unquoted ';', quotes removed and ``""``
    unescaped; an empty unquoted field is NULL. Most lines have no quotes and are just split."""
    line = F.col(line) if isinstance(line, str) else line
    # Between quotes lie every other part; only semicolons in the rest separate fields.
    safe = F.replace(F.replace(line, F.lit(_ESCAPE), F.lit(_ESCAPE + "0")), F.lit(_SEPARATOR), F.lit(_ESCAPE + "1"))
    parts = F.transform(F.split(safe, '"'), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(";"), F.lit(_SEPARATOR))).otherwise(part))
    raw = F.transform(F.split(F.array_join(parts, '"'), _SEPARATOR), lambda f: F.replace(
        F.replace(f, F.lit(_ESCAPE + "1"), F.lit(_SEPARATOR)), F.lit(_ESCAPE + "0"), F.lit(_ESCAPE)))

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(f == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(f)

    plain = F.transform(F.split(line, ";"), lambda f: F.nullif(f, F.lit("")))
    return F.when(line.contains('"'), F.transform(raw, unquote)).otherwise(plain)


def header_names() -> Column:
    """Column names in the first line of ``body``."""
    body = F.regexp_replace("body", "^" + _BOM, "")
    return F.split(F.regexp_replace(F.substring_index(body, "\n", 1), "\r$", ""), ";")


def missing_names() -> Column:
    """Required columns that the first line of ``body`` doesn't name."""
    return F.array_except(F.array(*[F.lit(c) for c in REQUIRED_FIELDS]), header_names())


def without_cr(line: Column) -> Column:
    """``line`` without a trailing CR; the pattern is slow, so only lines with a CR are matched."""
    return F.when(line.contains("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)


def body_lines(copies: DataFrame, keep: tuple[str, ...] = FETCH) -> DataFrame:
    """One row per line of each body: the columns ``keep``, line_no (1 = header),
    the line without BOM or trailing CR, and the body's header names.

    Each line brings its header line along; were the names taken from ``body``,
    Spark would keep a copy of the whole body with every line."""
    def with_header(lines: Column) -> Column:
        return F.transform(lines, lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("line"), F.get(lines, 0).alias("header")))

    body = F.regexp_replace("body", "^" + _BOM, "")
    lines = copies.select(*keep, F.explode(F.get(F.transform(F.array(F.split(body, "\n")), with_header), 0)).alias("_l"))
    return lines.select(*keep, "_l.line_no", without_cr(F.col("_l.line")).alias("line"),
                        F.split(without_cr(F.col("_l.header")), ";").alias("header"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after the header, non-empty) with their fields and whether
    the field count matches the header's."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    fields = split_fields(F.col("line"))
    return data.withColumn("fields", fields).withColumn(
        "well_formed", F.size("fields") == F.size("header"))


def map_fields(classified: DataFrame, fields=READING_FIELDS, keep: tuple[str, ...] = FETCH) -> DataFrame:
    """Well-formed lines as text rows, values picked by header name."""
    def pick(name):
        idx = F.array_position(F.col("header"), name)
        return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int"))).alias(name)

    return (classified.where("well_formed")
            .select(*keep, "line_no", *[pick(n) for n in fields]))


def parsed_lines(copies: DataFrame, keep: tuple[str, ...] = FETCH) -> DataFrame:
    """Every data line once: its values by name if it is well formed, else the line and its field count."""
    lines = classify_lines(body_lines(copies, keep))
    good, names = F.col("well_formed"), F.col("header")
    values = [F.when(good, F.try_element_at(F.col("fields"), F.nullif(F.array_position(names, n), F.lit(0)).cast("int"))).alias(n)
              for n in READING_FIELDS]
    return lines.select(*keep, "line_no", "well_formed", *values, F.when(~good, F.col("line")).alias("line"),
                        F.size("fields").alias("n_fields"), F.size("header").alias("n_header_fields"))


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("well_formed").select(*PARSED_COLUMNS)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("well_formed")).select(*MALFORMED_COLUMNS)


def parse_payloads(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of the latest good copy of every distinct body.

    ``quarantine`` holds malformed lines: fetch_id, run_date, line_no, the line,
    and its field count against the header's."""
    parsed = parsed_lines(latest_good_copies(exports))
    return good_lines(parsed), malformed_lines(parsed)


def export_fetch_audit(exports: DataFrame) -> DataFrame:
    """Per run date: fetches, failed, empty, distinct good bodies, their data
    lines and malformed lines."""
    fetches = exports.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("n_failed"),
        F.count(F.when((F.col("http_status") == 200) & (F.coalesce(F.length("body"), F.lit(0)) == 0), 1))
        .alias("n_empty"))
    copies = exports.where(is_good_fetch()).select("run_date", "body").distinct() \
        .withColumn("fetch_id", F.lit(None).cast("bigint"))
    lines = classify_lines(body_lines(copies)).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(~F.col("well_formed"), 1)).alias("n_malformed"))
    bodies = copies.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_bodies"))
    out = fetches.join(bodies, "run_date", "left").join(lines, "run_date", "left")
    return out.select("run_date", "n_fetches", "n_failed", "n_empty",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_bodies", "n_lines", "n_malformed")])
