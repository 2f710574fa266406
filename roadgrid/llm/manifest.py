"""A hash tree over the rows of a table, to prove that a row belongs to a dataset and is unchanged.

Rows are leaves, in order of their id, of one tree for each group; the groups'
roots are the leaves of one more tree. A parent hashes up to 16 children one
after another and keeps a copy of the hash's state before each of them. When a
child changes, the parent's new hash resumes that state with the new child and
those to its right; what stands left of it is never hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.offsets import running_offsets
from roadgrid.llm.storage import column, map_batches, stored

CHILDREN = 16
#: Parents whose states a task keeps, some 3 kB each; neighbouring rows share most of theirs.
KEPT_PARENTS = 1000
_STEPS = "array<struct<slot:int,children:array<string>>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row, as lowercase hex: each value as its UTF-8 byte count, ``:`` and the value, or ``-`` if missing.

    The counts keep values apart, so no two rows of other values are joined to the same bytes."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


class Parent:
    """A node over child digests, with the hash state before each child."""

    def __init__(self, children: tuple[str, ...]):
        self.children = [c.encode() for c in children]
        self.states = []
        state = hashlib.sha256()
        for child in self.children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The node's digest with another child in ``slot``."""
        state = self.states[slot].copy()
        state.update(b"".join([child.encode(), *self.children[slot + 1:]]))
        return state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1:])


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``pos``, from 0 in each tree, in order of the columns.

    Ranges of rows are written first, so that their numbers hold when a task is repeated;
    a large tree spreads over many ranges."""
    ranges = stored(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "ranges")
    return running_offsets(ranges.withColumn("one", F.lit(1)), "tree", "range", order, "one", "pos").drop("range", "one")


def _parent(position: str) -> Column:
    return F.floor(F.col(position) / CHILDREN)


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Levels of parents (tree, pos, n, children) over ``nodes`` (tree, pos, n, digest), and each tree's root (tree, digest).

    ``n`` is the number of a tree's nodes on the same level. Each level is stored and a 16th of the one below."""
    levels, roots = [], []
    while True:
        roots.append(nodes.where("n = 1").select("tree", "digest"))
        grown = nodes.where("n > 1")
        if grown.isEmpty():
            return levels, reduce(DataFrame.union, roots)
        children = F.transform(F.sort_array(F.collect_list(F.struct("pos", "digest"))), lambda c: c["digest"])
        parents = stored(grown.groupBy("tree", _parent("pos").alias("parent"), F.ceil(F.col("n") / CHILDREN).alias("n"))
                         .agg(children.alias("children")).withColumnRenamed("parent", "pos"), "parents")
        levels.append(parents)
        nodes = parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256))


def _with_steps(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes`` with ``steps``: the slot taken and all children of each parent on the way to the root."""
    if not levels:
        return nodes.withColumn("steps", F.array().cast(_STEPS))
    above = _with_steps(levels[0], levels[1:]).select("tree", F.col("pos").alias("parent"),
                                                           F.col("children").alias("siblings"), F.col("steps").alias("further"))
    step = F.struct(F.pmod("pos", F.lit(CHILDREN)).cast("int").alias("slot"), F.col("siblings").alias("children"))
    return nodes.withColumn("parent", _parent("pos")).join(above, ["tree", "parent"], "left") \
        .withColumn("steps", F.when(F.col("further").isNull(), F.array().cast(_STEPS)).otherwise(F.concat(F.array(step), "further"))) \
        .drop("parent", "siblings", "further")


def verify_rows(rows: DataFrame, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf",
                received_col: str = "received") -> DataFrame:
    """Build the tree over ``leaf_col`` and fold every row's received digest up to the root.

    Takes a row's digest when the dataset was published and that of the row as
    it arrived. Returns for each row (id, leaf, subroot, root, proof_sha256,
    folded_root, verified): its group's root and the root of all; a checksum of
    the proof, which is the siblings on the way up, from left to right; the root
    that the received digest leads to; and whether that is the root.

    Groups rank by their bytes, a missing one first; rows of a group by id, a
    missing one first, and equal ids by digest, so repeated rows are leaves of
    their own. A single row is its group's root. No rows give no rows. Other
    columns are not read. No task needs more than 16 children and their parents."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("leaf"),
                                   F.col(received_col).alias("received")), ["id", "leaf", "received"])
    runs = leaves.groupBy("tree", _parent("pos").alias("run")) \
        .agg(F.sort_array(F.collect_list(F.struct("pos", "id", "leaf", "received"))).alias("leaves")).withColumnRenamed("run", "pos")
    runs = stored(runs.withColumn("size", F.size("leaves")), "runs")
    sizes = runs.groupBy("tree").agg(F.sum("size").alias("rows"), F.count("*").alias("n"))
    digests = F.transform("leaves", lambda leaf: leaf["leaf"])
    nodes = runs.select("tree", "pos", digests.alias("digests")).join(sizes, "tree") \
        .select("tree", "pos", "n", F.when(F.col("rows") == 1, F.get("digests", F.lit(0)))
                .otherwise(F.sha2(F.array_join("digests", ""), 256)).alias("digest"))
    levels, subroots = _grow(nodes)

    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("digest")), ["group"])
    groups = stored(groups.crossJoin(F.broadcast(groups.agg(F.count("*").alias("n")))), "groups")
    group_levels, top = _grow(groups)
    to_root = _with_steps(groups, group_levels).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("last"))
    paths = _with_steps(runs, levels).join(to_root, "tree").crossJoin(F.broadcast(top.select(F.col("digest").alias("root")))) \
        .join(sizes.select("tree", (F.col("rows") == 1).alias("single")), "tree") \
        .select("leaves", "subroot", "root", F.concat("steps", "last").alias("steps"), "single")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent = lru_cache(KEPT_PARENTS)(Parent)
        for batch in batches:
            out = []
            for leaves, subroot, root, steps, single in batch.itertuples(index=False, name=None):
                upper = [(parent(tuple(s["children"])), s["slot"]) for s in steps]
                rest = b"".join(p.siblings(slot) for p, slot in upper)
                own = None if single else Parent(tuple(leaf["leaf"] for leaf in leaves))
                for slot, leaf in enumerate(leaves):
                    folded = leaf["received"] if single else own.fold(slot, leaf["received"])
                    for p, at in upper:
                        folded = p.fold(at, folded)
                    proof = hashlib.sha256((b"" if single else own.siblings(slot)) + rest).hexdigest()
                    out.append((leaf["id"], leaf["leaf"], subroot, root, proof, folded, folded == root))
            yield pd.DataFrame(out, columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return map_batches(paths, fold, f"id {column(rows, id_col)}, leaf string, subroot string, root string, proof_sha256 string, "
                                    "folded_root string, verified boolean").withColumnRenamed("id", id_col)
