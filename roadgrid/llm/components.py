"""Connected components of a large graph, by rewiring edges to ever smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): for each node of ``edges`` (a, b), the smallest node it is connected to.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. Edges
    never outnumber those given, and the number of rounds grows with the
    logarithm of a component's size. Minima are combined before the shuffle, and
    each round is stored, so neither a hub nor a lost executor holds it up.
    Nothing but a count and a checksum reaches the driver. Repeated edges and
    loops do no harm; nodes without edges have no row."""
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        # Each node's larger neighbours go to the smallest of all.
        up = links.join(smallest, links["b"] == smallest["node"]).select("a", F.col("least").alias("b")).distinct()
        # Then its smaller neighbours, and the node itself, go to the smallest of them.
        lower = up.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        moved = up.join(lower, up["a"] == lower["node"]).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(moved.union(lower.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select("b", "b").distinct())
