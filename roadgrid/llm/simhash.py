"""Near-duplicates by SimHash: documents whose fingerprints differ in a few bits.

Pairs are found at anchor points. The anchors are a covering code of the 64-bit
space, made of perfect codes side by side, so that every point has exactly one
anchor within the codes' radius. Two fingerprints at most ``2 * t`` bits apart
have a point between them at most t bits from either; that point's anchor lies
within radius plus t of both. Each fingerprint therefore goes to all anchors
within radius plus half the threshold, counted code by code, and close pairs
are sure to meet at one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadgrid.llm.components import connected_components
from roadgrid.llm.storage import column, map_batches, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Fingerprints that are compared pair by pair at one anchor; more of them meet at the points between them.
CROWD = 1_000
#: Perfect cyclic codes that fill 64 bits: (length, radius, generator polynomial). Golay, Golay, Hamming, repetition.
CODES = ((23, 3, 0b101011100011), (23, 3, 0b101011100011), (15, 1, 0b10011), (3, 1, 0b111))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is 1 if over half of their hashes have it.

    Words are runs without ASCII white space, A-Z in lower case. Fewer words
    than a shingle make one shingle; no words give 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):  # bounds the memory for very long texts
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


@dataclass(frozen=True)
class _Code:
    """Error patterns of one perfect code by syndrome and by how far they lie beyond its radius."""

    shift: int
    length: int
    syndromes: np.ndarray  # of each single bit
    patterns: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]  # by excess: first, count, patterns

    def syndrome(self, points: np.ndarray) -> np.ndarray:
        out = np.zeros(len(points), np.int64)
        for i, s in enumerate(self.syndromes.tolist()):
            out ^= np.where((points >> np.uint64(self.shift + i)) & np.uint64(1), s, 0)
        return out


@lru_cache(4)
def _codes(slack: int) -> tuple[_Code, ...]:
    codes, shift = [], 0
    for length, radius, generator in CODES:
        degree = generator.bit_length() - 1
        single, s = [], 1
        for _ in range(length):  # x**i modulo the generator
            single.append(s)
            s <<= 1
            if s >> degree:
                s ^= generator
        by_excess = []
        for excess in range(slack + 1):
            weights = range(radius + 1) if excess == 0 else [radius + excess]
            rows = [(int(np.bitwise_xor.reduce([single[i] for i in bits] or [0])), sum(1 << i for i in bits) << shift)
                    for w in weights if w <= length for bits in combinations(range(length), w)]
            rows.sort()
            keys = np.array([r[0] for r in rows], np.int64)
            first = np.searchsorted(keys, np.arange(1 << degree))
            count = np.searchsorted(keys, np.arange(1 << degree), "right") - first
            by_excess.append((first, count, np.array([r[1] for r in rows], np.uint64)))
        codes.append(_Code(shift, length, np.array(single), tuple(by_excess)))
        shift += length
    return tuple(codes)


def anchors(points: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within the codes' radius plus ``slack`` of each point: (index of the point, anchor)."""
    index, found, left = np.arange(len(points)), points.copy(), np.full(len(points), slack)
    for code in _codes(slack):
        syndromes = code.syndrome(points)
        parts = []
        for excess, (first, count, patterns) in enumerate(code.patterns):
            can = np.flatnonzero(left >= excess)
            s = syndromes[index[can]]
            times = count[s]
            rows = np.repeat(can, times)
            offset = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
            parts.append((index[rows], found[rows] ^ patterns[np.repeat(first[s], times) + offset], left[rows] - excess))
        index, found, left = (np.concatenate(p) for p in zip(*parts))
    return index, found


def close_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct fingerprints (``fp`` long), enough to connect all within ``max_distance`` bits.

    Where over ``crowd`` fingerprints meet at an anchor, comparing all pairs
    would grow with their square. They meet at every point within half the
    threshold of them instead, which few can share, and all link to the
    smallest there. For an odd threshold such links are checked pair by pair."""
    slack = -(-max_distance // 2)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for part in range(0, len(points), 20_000):
                index, found = anchors(points[part:part + 20_000], slack)
                yield pd.DataFrame({"anchor": found.view(np.int64), "fp": points[part + index].view(np.int64)})

    def near(a: str, b: str):
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance

    met = map_batches(fingerprints.select("fp"), spread, "anchor long, fp long")
    met = stored(met.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1"), "anchors")
    few = met.where(F.col("n") <= crowd)
    pairs = few.select("anchor", F.col("fp").alias("a")).join(few.select("anchor", F.col("fp").alias("b")), "anchor") \
        .where((F.col("a") < F.col("b")) & near("a", "b")).select("a", "b").distinct()

    flips = [0] + [sum(1 << i for i in bits) for w in range(1, slack + 1) for bits in combinations(range(64), w)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips])
    between = met.where(F.col("n") > crowd).select("fp").distinct() \
        .select("fp", F.explode(masks).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"))
    if max_distance % 2 == 0:
        least = between.withColumn("b", F.min("fp").over(Window.partitionBy("point")))
        crowded = least.where("fp != b").select(F.col("fp").alias("a"), "b")
    else:
        crowded = between.select("point", F.col("fp").alias("a")).join(
            between.select("point", F.col("fp").alias("b")), "point").where((F.col("a") < F.col("b")) & near("a", "b")).select("a", "b")
    return pairs.union(crowded.distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) of every whole document.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_distance`` bits, the document's own included. A missing
    text and one without words have fingerprint zero, linked like any other.
    One row per input row, repeated ones included; other columns are not read.

    Documents with equal fingerprints are one node from the start, so a large
    group of copies costs one row for each task and is never paired up."""
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"id": batch["id"].array, "fp": found})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = stored(map_batches(texts, prints, f"id {column(texts, 'id')}, fp long"), "fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min("id").alias("node")), "nodes")
    links = close_pairs(nodes, max_distance)
    by_node = links.join(nodes.select(F.col("fp").alias("a"), F.col("node").alias("node_a")), "a") \
        .join(nodes.select(F.col("fp").alias("b"), F.col("node").alias("node_b")), "b") \
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    labels = nodes.join(connected_components(by_node), "node", "left") \
        .select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(labels, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
