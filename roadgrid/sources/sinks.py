"""Writers for the stores the daily job keeps.

Partitioned writes use dynamic partition overwrite, so rewriting a day
replaces only that day's partition and a rerun leaves the same rows. Each task
keeps the files of several partitions open instead of sorting its rows by
partition first, as such a sort spills whole tables to disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadgrid.session import session_settings
from roadgrid.sources.tables import PARTITION_COLUMNS

# Headed CSV with quotes escaped by doubling; NULL is an empty field, the empty
# string is "" and outer spaces are kept. Files are compressed, as each enriched row
# repeats its zone's polygon.
CSV_EXPORT = {"header": True, "escape": '"', "quote": '"', "emptyValue": '""',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "compression": "gzip"}
# Rows of further partitions in a task are sorted.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def write_partitioned(df: DataFrame, root: str, columns=PARTITION_COLUMNS, fmt: str = "parquet") -> None:
    """Write ``df`` under ``root`` partitioned by ``columns``, replacing only the
    partitions present in ``df``."""
    with session_settings(df.sparkSession, UNSORTED_WRITE):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*columns).format(fmt).save(root))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` as a whole."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(sep=";", header=True, escape='"', quote='"', emptyValue='""',
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.save(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed, comma-separated CSV; quotes are escaped by doubling, so GeoJSON
    fields stay valid JSON. ``single_file`` funnels the write through one task
    and is meant for small exports only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_EXPORT).csv(path)


def export_csv_partitioned(df: DataFrame, root: str, columns=("run_date",)) -> None:
    """One CSV folder per value of ``columns``, replacing only those folders."""
    with session_settings(df.sparkSession, UNSORTED_WRITE):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*columns).options(**CSV_EXPORT).csv(root))


def replace_partitions(df: DataFrame, root: str, wanted: list[str], value: str = "run_date", columns=("run_date",),
                       folder: Callable[[str], str] = "run_date={}".format, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``columns``; leave an empty partition for each ``wanted`` value of ``value`` without rows.

    A dynamic overwrite replaces only partitions that get rows, so those of an
    earlier run would stay. Which values have rows is observed while they are
    written, so ``df`` is computed once. ``folder`` names a value's partition
    under ``root``."""
    written = Observation()
    write_partitioned(df.observe(written, F.collect_set(value).alias("values")), root, columns, fmt)
    empty = df.drop(*columns).limit(0)
    for missing in sorted(set(wanted) - set(written.get.get("values") or ())):
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).save(f"{root}/{folder(missing)}")
