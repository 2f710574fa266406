"""Portal answers that come in numbered pages: put days together and find gaps.

The portal cuts an answer off after a page's worth of lines without saying so.
A query is finished only when its last page isn't full, so a missing, failed or
cut-off page shows, and its run date can wait until the page has been fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.operators.sizing import broadcast_if_small
from roadgrid.sources import payloads

QUERY = ("run_date", "query_id")
PAGE = (*QUERY, "page_no")
ROW_ORIGIN = ("fetch_id", *PAGE, "fetched_at")
PAGED_COLUMNS = ("fetch_id", *PAGE, "line_no", *payloads.READING_FIELDS, "fetched_at")


def current_pages(pages: DataFrame) -> DataFrame:
    """For each page, its latest usable fetch: fetch_id, fetched_at, n_lines and whether it is full.

    Usable are answers with status 200, all required columns and no malformed line.
    Bodies are read once and not shuffled."""
    answers = pages.where(payloads.is_good_fetch() & (F.col("page_no") >= 0)).where(F.size(payloads.missing_names()) == 0)
    lines = payloads.classify_lines(payloads.body_lines(answers, ("fetch_id",))).groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(~F.col("well_formed"), 1)).alias("n_malformed"))
    usable = (answers.select("fetch_id", *PAGE, "page_size", F.col("requested_at").alias("fetched_at"))
              .join(lines, "fetch_id", "left").where(F.coalesce("n_malformed", F.lit(0)) == 0))
    n_lines = F.coalesce("n_lines", F.lit(0))
    latest = F.max_by(F.struct("fetch_id", "fetched_at", n_lines.alias("n_lines"), (n_lines >= F.col("page_size")).alias("is_full")),
                      F.struct("fetched_at", "fetch_id"))
    return usable.groupBy(*PAGE).agg(latest.alias("_l")).select(*PAGE, "_l.*")


def pages_to_refetch(pages: DataFrame, current: DataFrame) -> DataFrame:
    """Pages that keep a query from being complete, with the reason and how often each was fetched.

    ``missing``: no usable fetch, although a later page has lines or the page
    before it is full. ``short``: not full, although a later page has lines."""
    last = current.where("n_lines > 0").groupBy(*QUERY).agg(F.max_by(F.struct("page_no", "is_full"), "page_no").alias("_last"))
    last_no = F.coalesce("_last.page_no", F.lit(-1))
    up_to = last_no + F.when(F.coalesce("_last.is_full", F.lit(True)), 1).otherwise(0)
    expected = (pages.select(*QUERY).distinct().join(last, [*QUERY], "left")
                .select(*QUERY, last_no.alias("_last_no"), F.explode(F.sequence(F.lit(0), up_to)).alias("page_no")))
    fetches = pages.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("n_fetches"))
    reason = F.when(F.col("is_full").isNull(), "missing").when(~F.col("is_full") & (F.col("page_no") < F.col("_last_no")), "short")
    return (expected.join(current.select(*PAGE, "is_full"), [*PAGE], "left").join(fetches, [*PAGE], "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*PAGE, "reason", F.coalesce("n_fetches", F.lit(0)).cast("bigint").alias("n_fetches")))


def complete_day_rows(pages: DataFrame, current: DataFrame, gaps: DataFrame) -> DataFrame:
    """All lines of the run dates without any of the ``gaps``, from each page's current fetch."""
    ready = current.join(gaps.select("run_date").distinct(), "run_date", "left_anti").select(*ROW_ORIGIN)
    ready, _ = broadcast_if_small(ready)
    bodies = pages.select("fetch_id", "body").join(ready, "fetch_id")
    lines = payloads.classify_lines(payloads.body_lines(bodies, ROW_ORIGIN))
    return payloads.map_fields(lines, keep=ROW_ORIGIN).select(*PAGED_COLUMNS)
