"""Jobs on the portal's paged answers, from the raw pages to enriched exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.functions.time import utc_midnight_of
from roadgrid.operators import pages as ops
from roadgrid.operators.daily import stamp_partitions
from roadgrid.operators.enrich import enrich_readings
from roadgrid.plans.context import TrafficData
from roadgrid.session import materialize, work_dir
from roadgrid.sources import payloads, stores
from roadgrid.sources.sinks import replace_partitions, write_partitioned
from roadgrid.sources.tables import PARTITION_COLUMNS, READINGS_COLUMNS
from roadgrid.streaming.lookup import LookupStore

log = logging.getLogger(__name__)


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that are missing, failed or cut short, to be fetched again."""
    pages = TrafficData(spark, data_dir).export_pages
    return ops.pages_to_refetch(pages, materialize(ops.current_pages(pages)))


def complete_day_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings of every run date whose pages have all arrived."""
    pages = TrafficData(spark, data_dir).export_pages
    current = materialize(ops.current_pages(pages))
    return ops.complete_day_rows(pages, current, materialize(ops.pages_to_refetch(pages, current)))


def portal_daily_runs(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Land the pages of the run dates ``first`` to ``last`` (default: all), then clean,
    enrich and export each run date whose pages have all arrived.

    Run dates with gaps are logged and stored with their pages under ``held_back``;
    what an earlier run wrote for them stays. The sensor lookup under ``out_dir`` is
    built from ``readings`` once; later runs place only positions it lacks. A reading
    meets only positions seen up to its own run date, so one run over many dates
    gives what a run for each date gives."""
    data = TrafficData(spark, data_dir)
    base = out_dir or work_dir(spark, "portal-days")
    pages = data.export_pages
    if first:
        pages = pages.where(F.col("run_date") >= first)
    if last:
        pages = pages.where(F.col("run_date") <= last)
    write_partitioned(pages, f"{base}/raw", ("run_date",))
    current = materialize(ops.current_pages(pages))
    gaps = materialize(ops.pages_to_refetch(pages, current))
    dates = {r["run_date"] for r in pages.select("run_date").distinct().collect()}
    held_back = {r["run_date"] for r in gaps.select("run_date").distinct().collect()}
    if held_back:
        log.warning("run dates held back until pages are fetched again: %s", ", ".join(sorted(held_back)))
    replace_partitions(gaps, f"{base}/held_back", sorted(dates))

    ready = sorted(dates - held_back)
    rows = ops.complete_day_rows(pages, current, gaps).select(*READINGS_COLUMNS)
    stores.write_clean(stamp_partitions(rows), f"{base}/clean", ready)
    clean = stores.read_clean(spark, f"{base}/clean", ready)

    run_time = utc_midnight_of("run_date")
    lookup = LookupStore(spark, f"{base}/lookup")
    if lookup.is_empty():
        lookup.refresh(data.readings.withColumn("fetched_at", F.timestamp_seconds(F.lit(0))), data.zones)
    lookup.refresh(clean.withColumn("fetched_at", run_time), data.zones)
    enriched = enrich_readings(clean, lookup.current(), data.zones, known=F.col("first_fetch") <= run_time)
    return stores.write_enriched(enriched, work_dir(spark, "enriched"), f"{base}/export", ready)


def load_raw_files(spark: SparkSession, raw_root: str, clean_root: str, quarantine_root: str,
                   run_dates: list[str] | None = None) -> DataFrame:
    """Load the raw CSV files under ``raw_root/run_date=YYYY-MM-DD/`` into the clean store.

    Each file is one portal answer with its own header, so columns may come in
    another order in each; a file is read as a whole by one task. Malformed lines go to
    ``quarantine_root``. Loading a run date again replaces only that date; a file's
    modification time stands for the time of its fetch."""
    files = spark.read.schema("body string, run_date string").option("basePath", raw_root).text(raw_root, wholetext=True) \
        .select("body", "run_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("fetched_at"))
    if run_dates is not None:
        files = files.where(F.col("run_date").isin(run_dates))
    dates = run_dates or sorted(r["run_date"] for r in files.select("run_date").distinct().collect())
    origin = ("file", "run_date", "fetched_at")
    lines = payloads.classify_lines(payloads.body_lines(files, origin))
    malformed = lines.where(~F.col("well_formed")).select("run_date", "file", "line_no", "line")
    replace_partitions(malformed, quarantine_root, dates)
    rows = payloads.map_fields(lines, keep=origin).select(*READINGS_COLUMNS)
    stores.write_clean(stamp_partitions(rows), clean_root, dates)
    return stores.read_clean(spark, clean_root, dates) \
        .select(*payloads.READING_FIELDS, "run_date", *PARTITION_COLUMNS)
