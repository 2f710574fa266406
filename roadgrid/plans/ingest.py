"""Landing and parsing of raw portal responses, and the scheduled daily run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadgrid.operators.daily import stamp_partitions
from roadgrid.operators.enrich import enrich_readings
from roadgrid.plans.context import TrafficData
from roadgrid.session import work_dir
from roadgrid.sources import payloads, stores
from roadgrid.sources.sinks import replace_partitions
from roadgrid.sources.tables import READINGS_COLUMNS

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A response body's header lacks a column the readings need."""


class NoGoodFetchError(RuntimeError):
    """A run date has no response with status 200 and a non-empty body."""


def no_good_fetch(exports: DataFrame) -> DataFrame:
    """Run dates with no response of status 200 and a non-empty body, with
    their fetch count and the statuses seen."""
    return (exports.groupBy("run_date")
            .agg(F.max(payloads.is_good_fetch()).alias("_ok"), F.count(F.lit(1)).alias("n_fetches"),
                 F.array_sort(F.collect_set("http_status")).alias("statuses"))
            .where(~F.col("_ok")).drop("_ok"))


def land_raw(exports: DataFrame, root: str) -> tuple[DataFrame, list[str]]:
    """Store the latest good copy of every distinct body, unparsed, as a text file
    under its run date; rerunning replaces only the run dates landed.

    Returns the landed rows as stored and the run dates without a good fetch."""
    stores.write_raw(payloads.latest_good_copies(exports), root)
    landed = stores.read_raw(exports.sparkSession, root)
    bad = no_good_fetch(exports).select("run_date").collect()
    return landed, sorted(r["run_date"] for r in bad)


def land_raw_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land each run date's raw responses unparsed, replacing earlier copies,
    and report run dates that have no good fetch (logged, and stored under
    ``no_good_fetch`` next to the landed bodies)."""
    data = TrafficData(spark, data_dir)
    base = out_dir or work_dir(spark, "raw")
    landed, no_good = land_raw(data.exports, f"{base}/bodies")
    if no_good:
        log.warning("run dates without a good fetch: %s", ", ".join(no_good))
    no_good_fetch(data.exports).write.mode("overwrite").parquet(f"{base}/no_good_fetch")
    return landed.select("run_date", "fetch_id", "requested_at", "body", "n_lines")


def parse_checked(exports: DataFrame, quarantine_root: str) -> DataFrame:
    """Parse the good bodies; fail on a header lacking required columns and
    write malformed lines to ``quarantine_root``.

    Bodies are read and split once: their lines are stored before good and
    malformed ones part, and headers are checked on the way."""
    headers = Observation()
    lacking = F.when(F.size(payloads.missing_names()) > 0, F.struct("fetch_id", payloads.missing_names().alias("missing")))
    copies = payloads.latest_good_copies(exports).observe(headers, F.collect_set(lacking).alias("lacking"),
                                                          F.collect_set("run_date").alias("run_dates"))
    path = work_dir(exports.sparkSession, "lines")
    payloads.parsed_lines(copies).write.parquet(path)
    if missing := headers.get.get("lacking"):
        raise MissingColumnsError("; ".join(f"fetch {r['fetch_id']} lacks {', '.join(r['missing'])}" for r in missing))
    lines = exports.sparkSession.read.parquet(path)
    replace_partitions(payloads.malformed_lines(lines), quarantine_root, headers.get.get("run_dates") or [])
    return payloads.good_lines(lines)


def parse_export_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every distinct good response body once into text reading rows,
    quarantining malformed lines."""
    data = TrafficData(spark, data_dir)
    out = out_dir or work_dir(spark, "parsed")
    return parse_checked(data.exports, f"{out}/quarantine").select(*payloads.PARSED_COLUMNS)


def export_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, the health of the raw responses."""
    return payloads.export_fetch_audit(TrafficData(spark, data_dir).exports)


def _latest_good_run_date(exports: DataFrame) -> str | None:
    row = exports.where(payloads.is_good_fetch()).agg(F.max("run_date").alias("d")).first()
    return row["d"] if row else None


def daily_ingest_run(spark: SparkSession, data_dir: str, run_date: str | None = None,
                     out_dir: str | None = None, lookup_dir: str | None = None) -> DataFrame:
    """The scheduled run for one run date: land its responses, parse them
    (quarantining malformed lines), store the clean day, then enrich and export
    it. Fails, writing nothing, when the date has no good fetch.

    The lookup (stored under ``lookup_dir``, or else built from the readings) is
    extended by the new rows, so sensors first seen today are placed. Each output is replaced only for this run date."""
    data = TrafficData(spark, data_dir)
    run_date = run_date or _latest_good_run_date(data.exports)
    day = data.exports.where(F.col("run_date") == F.lit(run_date))
    if run_date is None or day.where(payloads.is_good_fetch()).limit(1).count() == 0:
        raise NoGoodFetchError(f"no good fetch for run date {run_date}")
    base = out_dir or work_dir(spark, "daily")
    land_raw(day, f"{base}/raw")
    parsed = parse_checked(day, f"{base}/quarantine")
    fetched = day.select("fetch_id", F.col("requested_at").alias("fetched_at"))
    rows = parsed.join(F.broadcast(fetched), "fetch_id").select(*READINGS_COLUMNS)
    stores.write_clean(stamp_partitions(rows), f"{base}/clean", [run_date])
    clean = stores.read_clean(spark, f"{base}/clean", [run_date])
    return stores.write_enriched(enrich_readings(clean, data.lookup_for(clean, lookup_dir), data.zones), work_dir(spark, "enriched"),
                                 f"{base}/export", [run_date])
