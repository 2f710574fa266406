"""Running sums over large ordered groups, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def running_offsets(rows: DataFrame, group: str | None, block: str, order: list[str], length: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``length`` over all earlier rows of the group, in order of (block, order).

    Only the blocks' totals are summed up across blocks; rows are summed up
    within their block, so no task needs more than one block of rows."""
    keys = [group] if group else []
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, block).agg(F.sum(length).alias("_total"))
    totals = totals.select(*keys, block, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", F.coalesce(F.sum(length).over(inside), F.lit(0))).join(totals, [*keys, block]) \
        .withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")
