"""Dimension joins: broadcast only behind a size check, a shuffle that splits hot keys beyond it.

A side is broadcast below both a row limit and a limit on its estimated bytes,
the session settings ``roadgrid.broadcast.maxRows`` (default 2,000,000) and
``roadgrid.broadcast.maxBytes`` (default 256 MB), so a cluster can tune them and
tests can force the shuffle path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20
# For tables of a single 64-bit number.
MAX_BROADCAST_HASHES = 4_000_000
MAX_ROWS_CONF = "roadgrid.broadcast.maxRows"
MAX_BYTES_CONF = "roadgrid.broadcast.maxBytes"
# A key is hot when it has more rows than a task's even share, with this many tasks at least.
LEAST_TASKS = 64
# Groups of keys counted to find hot ones, for each task.
GROUPS_PER_TASK = 16


def max_broadcast_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_ROWS_CONF, str(MAX_BROADCAST_ROWS)))


def _value_bytes(name: str, kind: DataType) -> Column:
    """Estimated bytes of a value: text by its length, nested values by their JSON text, others eight."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0)).cast("bigint") + 8
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0)).cast("bigint")
    return F.lit(8).cast("bigint")


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` is within the row limit and the byte limit (one aggregate, combined in each task)."""
    limit = max_broadcast_rows(df) if max_rows is None else max_rows
    max_bytes = int(df.sparkSession.conf.get(MAX_BYTES_CONF, str(MAX_BROADCAST_BYTES)))
    width = sum((_value_bytes(f.name, f.dataType) for f in df.schema), F.lit(0).cast("bigint"))
    size = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("bytes")).first()
    return size["n"] <= limit and (size["bytes"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       bound: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` is proven small, else ``(df, False)``.

    ``bound`` is a table known to have at least as many rows as ``df`` (the
    zone table for anything derived from it by filters, aggregation or
    windows); counting it proves the bound without computing ``df``.
    Otherwise call this on materialised or cheap dimensions only: the check
    runs a job over ``df``."""
    if is_small(df if bound is None else bound, max_rows):
        return F.broadcast(df), True
    return df, False


def hot_keys(fact: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, parts): keys with more rows than a task's even share, and the number of such shares.

    There are fewer of them than tasks. Groups of keys are counted first, in a
    few bytes each, and single keys only within groups that are large enough to
    hold a hot one; NULL counts as a key."""
    tasks = max(int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")), LEAST_TASKS)
    group = F.pmod(F.xxhash64(*keys), F.lit(tasks * GROUPS_PER_TASK))
    sizes = {r["g"]: r["count"] for r in fact.groupBy(group.alias("g")).count().collect()}
    share = max(1, -(-sum(sizes.values()) // tasks))
    crowded = [g for g, n in sizes.items() if n > share]
    found = []
    if crowded:
        counted = fact.where(group.isin(crowded)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > share)
        found = [(*r[:-1], -(-r["_n"] // share)) for r in counted.collect()]
    schema = ", ".join(f"`{k}` {fact.schema[k].dataType.simpleString()}" for k in keys)
    return fact.sparkSession.createDataFrame(found, f"{schema}, parts int")


def _with_parts(df: DataFrame, keys: list[str], hot: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with ``_parts``, the number of tasks that its key is split over: 1 unless it is hot."""
    hot = F.broadcast(hot.toDF(*[f"_h_{k}" for k in keys], "_parts"))
    same = F.lit(True)
    for key, name in zip(keys, names):
        same = same & F.col(name).eqNullSafe(F.col(f"_h_{key}"))
    return df.join(hot, same, "left").drop(*[f"_h_{k}" for k in keys]).withColumn("_parts", F.coalesce("_parts", F.lit(1)))


def join_dimension(fact: DataFrame, dim: DataFrame, condition_on: list[str] | None = None,
                   how: str = "left", null_safe: tuple[str, ...] = (), also: Column | None = None) -> DataFrame:
    """Join a large fact table to a dimension on the columns ``condition_on``.

    A dimension proven small is broadcast: no shuffle at all. Otherwise both
    sides are shuffled on the key. The few keys that hold more facts than a task
    should get (see :func:`hot_keys`) are split over several tasks, each of which
    gets a copy of their dimension rows; all other dimension rows are shuffled
    once. ``null_safe`` keys match NULL to NULL; ``also`` is a further condition on
    the columns of both sides. The result holds the fact columns followed by the
    dimension's other columns (a semi or anti join: the fact columns only)."""
    keys = list(condition_on or [])
    other = [c for c in dim.columns if c not in keys]
    renamed = dim.select(*[F.col(k).alias(f"_d_{k}") for k in keys], *other)

    def condition() -> Column:
        cond = F.lit(True) if also is None else also
        for k in keys:
            left, right = F.col(k), F.col(f"_d_{k}")
            cond = cond & (left.eqNullSafe(right) if k in null_safe else left == right)
        return cond

    small, is_bcast = broadcast_if_small(renamed)
    if is_bcast:
        joined = fact.join(small, condition(), how)
    else:
        hot = hot_keys(fact, keys)
        part = F.pmod(F.xxhash64(*fact.columns), F.col("_parts")).cast("int")
        split_fact = _with_parts(fact, keys, hot, keys).withColumn("_part", part).drop("_parts")
        split_dim = _with_parts(renamed, keys, hot, [f"_d_{k}" for k in keys]) \
            .withColumn("_d_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
        joined = split_fact.join(split_dim, condition() & (F.col("_part") == F.col("_d_part")), how) \
            .drop("_part", "_d_part")
    return joined.drop(*[f"_d_{k}" for k in keys])
