"""The stored tables the jobs read, with the columns each job relies on.

Tables are Parquet files named after the table under one data folder. Reads
select the known columns by name, so extra columns in a newer export are
ignored and a missing one fails early with a clear message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_COLUMNS = ("iu_ac", "libelle", "t_1h", "q", "k", "etat_trafic", "etat_barre",
                    "geo_point_2d", "run_date", "fetched_at")
ZONES_COLUMNS = ("zone_ord", "c_qu", "l_qu", "c_ar", "geom_x_y", "geom")
EXPORTS_COLUMNS = ("fetch_id", "run_date", "requested_at", "http_status", "body")
EXPORT_PAGES_COLUMNS = ("fetch_id", "query_id", "run_date", "page_no", "page_size", "requested_at", "http_status", "body")
TASK_RUNS_COLUMNS = ("dag_id", "task_id", "run_date", "try_number", "state", "start_ts",
                     "end_ts", "hostname")
PARTITION_COLUMNS = ("year", "month", "day")

TABLE_COLUMNS = {
    "readings": READINGS_COLUMNS,
    "zones": ZONES_COLUMNS,
    "exports": EXPORTS_COLUMNS,
    "export_pages": EXPORT_PAGES_COLUMNS,
    "task_runs": TASK_RUNS_COLUMNS,
}


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, keeping its known columns in their usual order."""
    df = spark.read.parquet(table_path(data_dir, name))
    columns = TABLE_COLUMNS.get(name)
    if columns is None:
        return df
    require_columns(df, columns, name)
    return df.select(*columns)


def scan_csv(spark: SparkSession, path: str, sep: str = ";", columns=None) -> DataFrame:
    """Read a headed CSV export with every column as text.

    Quotes are escaped by doubling (as spreadsheet tools and pandas write
    them), so GeoJSON fields stay valid JSON; outer spaces are kept.
    ``columns`` checks and keeps the named columns."""
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the reader's null marker is set to a character no export contains.
    df = (spark.read.options(header=True, sep=sep, quote='"', escape='"', multiLine=False,
                             nullValue="\u0000", emptyValue="",
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                             inferSchema=False, encoding="UTF-8")
          .csv(path))
    if columns is not None:
        require_columns(df, columns, path)
        df = df.select(*columns)
    return df
