"""Sharding by a k-d tree: shards of nearly equal size that hold documents alike in their metadata.

The documents are split at the weighted median of the dimension in which they
are spread widest, then each part again, until the parts have the target size.
Medians come from histograms that Spark sums up; the driver sees a few numbers
for each part. Everything here is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadgrid.llm.offsets import running_offsets
from roadgrid.llm.storage import stored

#: A split may miss its median by this share of a shard's size.
TOLERANCE = 0.0005
#: And by this share where a nearer cut would part copies of a text.
COPIES_TOLERANCE = 0.005
#: Bins of a histogram; a bin that is too heavy gets a histogram of its own.
BINS = 512
#: Rows whose slots are numbered in one task.
SLOT_ROWS = 50_000
# A position holds the coordinate, then a hash of the text, then one of the id: copies are neighbours.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 24, 26, 12
TEXT_WIDTH = 1 << ID_BITS


def text_coordinate(value: Column) -> Column:
    """A number for a short text, such as a language code, in the order of its first four bytes."""
    return F.conv(F.substring(F.concat(F.hex(F.coalesce(value, F.lit(""))), F.lit("00000000")), 1, 8), 16, 10).cast("double")


def _positions(rows: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Scale every dimension to the same range and make positions that order all rows."""
    raw = stored(rows.select("*", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"at_{d}") for d, c in dimensions.items()]), "metadata")
    # Copies of a text whose metadata differ take the largest value, so that they stay neighbours.
    uneven = raw.groupBy("size", "text_crc32").agg(*[f(f"at_{d}").alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]) \
        .where(" or ".join(f"low_{d} < high_{d}" for d in dimensions)).drop(*[f"low_{d}" for d in dimensions])
    raw = raw.join(stored(uneven, "uneven"), ["size", "text_crc32"], "left") \
        .select("id", "size", "text_crc32", *[F.coalesce(f"high_{d}", f"at_{d}").alias(f"at_{d}") for d in dimensions])
    ends = raw.agg(*[f(f"at_{d}").alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]).first()
    top = (1 << COORDINATE_BITS) - 1
    ties = F.shiftleft(F.pmod(F.xxhash64("text_crc32", "size"), F.lit(1 << TEXT_BITS)), ID_BITS) + F.pmod(F.xxhash64("id"), F.lit(1 << ID_BITS))

    def position(d: str) -> Column:
        low, high = ends[f"low_{d}"] or 0.0, ends[f"high_{d}"] or 0.0
        scaled = F.floor((F.col(f"at_{d}") - low) / (high - low) * top) if high > low else F.lit(0)
        return F.shiftleft(scaled.cast("long"), TEXT_BITS + ID_BITS) + ties

    return raw.select("id", "size", "text_crc32", F.lit(0).alias("shard"), *[position(d).alias(d) for d in dimensions])


def _bin_width(low: int, high: int) -> int:
    """Width of at most BINS bins; they don't part copies unless the range is a single text's."""
    width = max(1, -(-(high - low) // BINS))
    return width if high - low <= TEXT_WIDTH else -(-width // TEXT_WIDTH) * TEXT_WIDTH


def _find_cuts(parts: DataFrame, wanted: dict[int, float], shard_bytes: float, spread: DataFrame) -> list[tuple[int, str, int]]:
    """For each part, the dimension to split and the position at which the rows before it weigh ``wanted``."""
    spark = parts.sparkSession
    ranges = {r["shard"]: (r["dimension"], r["low"] - r["low"] % TEXT_WIDTH, r["high"] + 1, 0) for r in spread.toLocalIterator() if r["shard"] in wanted}
    cuts = []
    while ranges:
        rows = [(s, d, low, _bin_width(low, high), high, before, float(wanted[s])) for s, (d, low, high, before) in ranges.items()]
        now = spark.createDataFrame(rows, "shard int, dimension string, low long, width long, high long, before long, wanted double")
        names = [c for c in parts.columns if c not in ("id", "size", "text_crc32", "shard")]
        at = F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in names])
        bins = parts.join(F.broadcast(now), "shard").where((at >= F.col("low")) & (at < F.col("high"))) \
            .groupBy("shard", "low", "width", "before", "wanted", F.floor((at - F.col("low")) / F.col("width")).alias("bin")) \
            .agg(F.sum("size").alias("weight"))
        upto = F.col("before") + F.sum("weight").over(Window.partitionBy("shard").orderBy("bin"))
        # The bin in which the wanted weight is reached; its nearer edge is the cut, if that is near enough.
        reached = bins.withColumn("upto", upto).where("upto >= wanted") \
            .groupBy("shard", "low", "width", "wanted").agg(F.min(F.struct("bin", "weight", "upto")).alias("b")).collect()
        following = {}
        for r in reached:
            dimension = ranges[r["shard"]][0]
            start = r["low"] + r["b"]["bin"] * r["width"]
            short, over = r["wanted"] - (r["b"]["upto"] - r["b"]["weight"]), r["b"]["upto"] - r["wanted"]
            slack = shard_bytes * (COPIES_TOLERANCE if r["width"] == TEXT_WIDTH else TOLERANCE)
            if min(short, over) > slack and r["width"] > 1:
                following[r["shard"]] = (dimension, start, start + r["width"], r["b"]["upto"] - r["b"]["weight"])
            else:
                cuts.append((r["shard"], dimension, start if short <= over else start + r["width"]))
        ranges = following
    return cuts


def kd_tree_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None, target_bytes: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every document, in ``shards`` shards or as many as ``target_bytes`` asks for.

    A document's size is its text's UTF-8 bytes plus 1; a missing text counts
    as an empty one. ``dimensions`` names numeric columns to split by, missing
    values counting as 0. Sizes of shards are equal but for the tolerances and single
    large documents. Copies of a text stay together, also where their metadata
    differ, unless they are too many to fit beside a median.
    Slots number a shard's rows from 0 without a gap. Every row is placed,
    repeated ones too; an empty table gives no rows."""
    dimensions = {f"dimension_{i}": c for i, c in enumerate(dimensions.values())}
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        *[c.alias(f"_{d}") for d, c in dimensions.items()])
    parts = stored(_positions(named, {d: F.col(f"_{d}") for d in dimensions}), "positions")
    total, n_rows = parts.agg(F.sum("size"), F.count("*")).first()
    shards = shards or max(1, -(-(total or 0) // target_bytes))
    leaves = {0: shards}  # of each part, by its first shard
    while any(n > 1 for n in leaves.values()):
        widths = [F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(-i).alias("order"), F.lit(d).alias("dimension"),
                           F.min(d).alias("low"), F.max(d).alias("high")) for i, d in enumerate(dimensions)]
        spread = parts.groupBy("shard").agg(F.sum("size").alias("weight"), F.sort_array(F.array(*widths), False)[0].alias("w")) \
            .select("shard", "weight", "w.dimension", "w.low", "w.high")
        spread = stored(spread, "spread")
        weights = {r["shard"]: r["weight"] for r in spread.select("shard", "weight").toLocalIterator()}
        wanted = {s: weights[s] * (n // 2) / n for s, n in leaves.items() if n > 1 and s in weights}
        cuts = _find_cuts(parts, wanted, (total or 0) / shards, spread)
        if cuts:
            table = parts.sparkSession.createDataFrame([(s, d, at, s + leaves[s] // 2) for s, d, at in cuts],
                                                       "shard int, dimension string, cut long, right int")
            at = F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in dimensions])
            parts = stored(parts.join(F.broadcast(table), "shard", "left")
                           .withColumn("shard", F.when(at >= F.col("cut"), F.col("right")).otherwise(F.col("shard")))
                           .drop("dimension", "cut", "right"), "positions")
        leaves = {first: n for s, m in leaves.items() for first, n in ((s, m - m // 2 if m == 1 else m // 2), (s + m // 2, m - m // 2)) if n}
    blocks = max(1, n_rows // SLOT_ROWS)
    rows = parts.select("id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(1).alias("one"))
    return running_offsets(rows, "shard", "block", ["id"], "one", "slot") \
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
