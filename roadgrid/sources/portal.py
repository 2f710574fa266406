"""Fetching CSV exports from an open-data portal with a Python data source.

Readings are fetched one run date per input partition, so days download in
parallel on the executors; the zone export is a single partition. Each row is
one HTTP response (run date, URL, request time, status, body), ready to be
landed unparsed and parsed with :mod:`roadgrid.sources.payloads`.

A portal cuts a long export off without a word. With ``row_limit`` set to the
portal's limit, a response that reaches it is thrown away and its time window
fetched in two halves, down to single hours. A response that still reaches the
limit, or that fails after ``attempts`` tries, fails the job: no day is stored
in part. Where the portal gives a day out in pages instead, the URL has
``{page}``, and a day's pages are fetched up to the first one without rows.

URLs are templates: ``{run_date}``, ``{start}`` and ``{end}`` are replaced by
the run date and its day window (D-1 00:00 to D 00:00 UTC, ISO-8601).
``file://`` URLs read local or mounted files, which is how the fetch is
exercised without a network.
"""

from __future__ import annotations

import itertools
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.sources import payloads

RESPONSE_SCHEMA = "fetch_id bigint, run_date string, url string, requested_at timestamp, http_status int, body string"
SOURCE_NAME = "roadgrid_portal"
ZONE_FIELDS = ("c_qu", "l_qu", "c_ar", "geom_x_y", "geom")


def portal_source():
    """The data source class. Built in a factory so Spark ships it to the
    executors by value."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class Request(InputPartition):
        def __init__(self, run_date=None):
            self.run_date = run_date

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def partitions(self):
            first, last = self.options.get("start"), self.options.get("end")
            if not first:
                return [Request()]
            d0, d1 = date.fromisoformat(first), date.fromisoformat(last or first)
            return [Request((d0 + timedelta(days=i)).isoformat()) for i in range((d1 - d0).days + 1)]

        def read(self, partition):
            if partition.run_date is None:
                yield (0, None, *self.fetch(self.options["url"]))
                return
            end = datetime.combine(date.fromisoformat(partition.run_date), datetime.min.time(), tzinfo=timezone.utc)
            if "{page}" in self.options["url"]:
                yield from self.fetch_pages(partition.run_date, end - timedelta(days=1), end)
            else:
                yield from self.fetch_window(partition.run_date, end - timedelta(days=1), 24)

        def fetch_pages(self, run_date, start, end):
            """The responses for the pages 0, 1, 2 and so on, up to and including the first one without rows."""
            for page in itertools.count():
                url = self.options["url"].format(run_date=run_date, start=start.isoformat(), end=end.isoformat(), page=page)
                response = self.fetch(url)
                yield (int(run_date.replace("-", "")) * 1_000_000 + page, run_date, *response)
                if "\n" not in response[-1].rstrip("\r\n"):
                    return

        def fetch_window(self, run_date, start, hours):
            """The responses that together hold ``hours`` hours from ``start``, in order."""
            template, limit = self.options["url"], int(self.options.get("row_limit", "0"))
            url = template.format(run_date=run_date, start=start.isoformat(), end=(start + timedelta(hours=hours)).isoformat())
            response = self.fetch(url)
            n_rows = response[-1].rstrip("\r\n").count("\n")  # the header line has no row
            if not limit or n_rows < limit:
                yield (int(run_date.replace("-", "")) * 100 + start.hour, run_date, *response)
            elif hours == 1 or "{start}" not in template or "{end}" not in template:
                raise ValueError(f"{url} reaches the limit of {limit} rows and its time window can't be split")
            else:
                yield from self.fetch_window(run_date, start, hours // 2)
                yield from self.fetch_window(run_date, start + timedelta(hours=hours // 2), hours - hours // 2)

        def fetch(self, url):
            """(url, requested_at, status, body) of a successful response."""
            import time
            import urllib.request

            attempts = int(self.options.get("attempts", "3"))
            for attempt in range(1, attempts + 1):
                requested_at = datetime.now(timezone.utc)
                try:
                    with urllib.request.urlopen(url, timeout=float(self.options.get("timeout", "60"))) as response:
                        status = getattr(response, "status", None) or 200
                        if status != 200:
                            raise OSError(f"{url} answered with status {status}")
                        return url, requested_at, status, response.read().decode("utf-8")
                except OSError:  # covers URL, HTTP and connection errors
                    if attempt == attempts or url.startswith("file:"):
                        raise
                    time.sleep(2 ** attempt)

    class PortalExport(DataSource):
        @classmethod
        def name(cls):
            return SOURCE_NAME

        def schema(self):
            return RESPONSE_SCHEMA

        def reader(self, schema):
            return Reader(self.options)

    return PortalExport


def _register(spark: SparkSession) -> None:
    spark.dataSource.register(portal_source())


def readings_source(spark: SparkSession, url: str, start: str, end: str | None = None,
                    row_limit: int | None = None) -> DataFrame:
    """Responses for the run dates from ``start`` to ``end`` (inclusive), fetched
    in parallel, one input partition per day.

    A day is one response, or several if it reaches ``row_limit``, the number of
    rows at which the portal cuts an export off. For that, ``url`` has to select
    rows from ``{start}`` up to, but not including, ``{end}``. With ``{page}`` in
    ``url``, a day is one response for each of its pages."""
    _register(spark)
    return (spark.read.format(SOURCE_NAME).option("url", url).option("start", start)
            .option("end", end or start).option("row_limit", row_limit or 0).load())


def zones_source(spark: SparkSession, url: str) -> DataFrame:
    """The whole zone export, one response."""
    _register(spark)
    return spark.read.format(SOURCE_NAME).option("url", url).load()


def responses_as_exports(responses: DataFrame) -> DataFrame:
    """Responses in the shape of the stored raw exports table."""
    return responses.select("fetch_id", "run_date", "requested_at", "http_status", "body")


def parse_zone_export(response: DataFrame) -> DataFrame:
    """Zone rows of a fetched zone export, in line order: ``zone_ord`` is the
    0-based position of the data line."""
    copies = response.where(payloads.is_good_fetch()).select("fetch_id", "run_date", "body")
    classified = payloads.classify_lines(payloads.body_lines(copies))
    rows = payloads.map_fields(classified, ZONE_FIELDS)
    return rows.select((F.col("line_no") - 2).cast("bigint").alias("zone_ord"), *ZONE_FIELDS)
