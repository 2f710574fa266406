"""Fetching any period of readings from the portal's row interface.

The portal answers a request for the rows between two instants, both included,
in pages of a fixed size. A period is divided into slices of a few hours that
don't overlap; each is fetched by a task of its own, page by page up to the first
one that isn't full. So no row is lost to the page size, and a day comes in over
several requests at once. A filter on ``hour`` shortens the period before any
request is sent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

FIELDS = ("iu_ac", "libelle", "t_1h", "q", "k", "etat_trafic", "etat_barre", "geo_point_2d")
SOURCE_NAME = "roadgrid_portal_rows"
PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"
_MOMENT = timedelta(microseconds=1)


def read_url(url: str) -> bytes:
    import urllib.request

    with urllib.request.urlopen(url, timeout=60) as response:
        return response.read()


def rows_source(get: Callable[[str], bytes]):
    """The data source class, with ``get`` to answer its requests. Built here so that Spark ships it by value."""
    import itertools
    import json

    import pyarrow as pa
    from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual, InputPartition,
                                        LessThan, LessThanOrEqual)

    fields, moment = FIELDS, _MOMENT
    instant = pa.timestamp("us", tz="UTC")
    texts = pa.struct([(f, pa.string()) for f in fields])
    names = [*fields, "hour", "req_start", "req_end", "page_no"]

    class Slice(InputPartition):
        def __init__(self, start, end):
            self.start, self.end = start, end

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.url, self.page_size = options["url"], int(options["page_size"])
            self.hours = int(options["slice_hours"])
            self.start, self.end = (datetime.fromisoformat(options[k]) for k in ("start", "end"))

        def pushFilters(self, filters):
            """Shorten the period; Spark applies every filter to the rows as well."""
            for f in filters:
                if getattr(f, "attribute", None) == ("hour",) and isinstance(getattr(f, "value", None), datetime):
                    value = f.value.astimezone(timezone.utc)
                    if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                        self.start = max(self.start, value + moment * isinstance(f, GreaterThan))
                    if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                        self.end = min(self.end, value - moment * isinstance(f, LessThan))
                yield f

        def partitions(self):
            slices, start = [], self.start
            while start <= self.end:
                after = start + timedelta(hours=self.hours)
                slices.append(Slice(start, min(after - moment, self.end)))
                start = after
            return slices or [Slice(self.start, None)]

        def read(self, part):
            if part.end is None:  # nothing is left of the period
                return
            for page in itertools.count():
                rows = json.loads(self.answer(self.url.format(start=part.start.isoformat(), end=part.end.isoformat(), page=page,
                                                              page_size=self.page_size)))
                if len(rows) > self.page_size:
                    raise ValueError(f"a page holds {len(rows)} rows instead of {self.page_size} at most")
                n, columns = len(rows), pa.array(rows, texts).flatten()
                # Rows share a few hours, so each hour's text is read once.
                shared = columns[fields.index("t_1h")].dictionary_encode()
                hours = [datetime.fromisoformat(t) for t in shared.dictionary.to_pylist()]
                if shared.null_count or any(not part.start <= h <= part.end for h in hours):
                    raise ValueError("the portal answered with rows of other hours")
                request = [pa.repeat(pa.scalar(v, t), n) for v, t in ((part.start, instant), (part.end, instant), (page, pa.int32()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(hours, instant).take(shared.indices), *request], names=names)
                if n < self.page_size:
                    return

        def answer(self, url):
            """A request that fails is sent once more; if that fails too, so does the job."""
            try:
                return get(url)
            except OSError:
                return get(url)

    class PortalRows(DataSource):
        @classmethod
        def name(cls):
            return SOURCE_NAME

        def schema(self):
            return ", ".join(f"{f} string" for f in fields) + ", hour timestamp, req_start timestamp, req_end timestamp, page_no int"

        def reader(self, schema):
            return Reader(self.options)

    return PortalRows


def readings_of_period(spark: SparkSession, url: str, start: datetime, end: datetime, page_size: int = 10_000, slice_hours: int = 6,
                       get: Callable[[str], bytes] = read_url) -> DataFrame:
    """Every row that the portal has from ``start`` to ``end``, both included and with a time zone, values unchanged.

    ``url`` has the places ``{start}``, ``{end}``, ``{page}`` and ``{page_size}``; the answer is a JSON array of rows,
    newest first. Each row carries its instant (``hour``) and the request it came with. The job fails if any
    request does, so a period is never returned in part. ``slice_hours`` may be 24 at most."""
    if not 1 <= slice_hours <= 24:
        raise ValueError("a request may span 1 to 24 hours")
    spark.conf.set(PUSHDOWN_CONF, "true")
    spark.dataSource.register(rows_source(get))
    period = {k: v.astimezone(timezone.utc).isoformat() for k, v in (("start", start), ("end", end))}
    return spark.read.format(SOURCE_NAME).options(url=url, page_size=page_size, slice_hours=slice_hours, **period).load()
