"""How the operators run Python in Spark tasks and where they keep intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from roadgrid.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the folder that all executors share; return what was written.

    Cuts the lineage: a lost executor makes Spark read the files again instead
    of repeating the work, and a table used several times is computed once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def importable(spark: SparkSession) -> None:
    """Let Python functions in tasks import this package from where the driver has it.

    That path is enough in local mode and on a shared file system; elsewhere
    ``--py-files`` brings the package to the executors."""
    package_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if package_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([package_root, *paths])


def map_batches(df: DataFrame, rows: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """``mapInPandas`` whose tasks can import this package."""
    importable(df.sparkSession)
    return df.mapInPandas(rows, schema)


def column(df: DataFrame, name: str) -> str:
    """SQL type of a column, for the schema of a Python function's rows."""
    return df.schema[name].dataType.simpleString()
