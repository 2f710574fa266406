"""Exact removal of long substrings that occur anywhere else in a corpus.

Every string of the minimum length has a smallest hash among the short grams in
it. Neighbouring starts with the same smallest hash form a run; equal strings
fall into runs with the same hash, wherever they stand. Runs that are equal
altogether are found by counting. Only runs that share the hash but differ, at
the edges of a repeated passage, and those that repeat within themselves have their text compared: a bucket of them
becomes one Burrows-Wheeler transform, whose intervals are extended backwards
breadth first, so that common prefixes appear by increasing length, up to the
minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm import rolling
from roadgrid.llm.storage import column, map_batches, stored

MIN_BYTES = 400
GRAM_BYTES = 40
#: Text in one transform, and text under one hash from which on its strings are counted one by one instead.
BUCKET_BYTES, CROWD_BYTES = 3_000_000, 8_000_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onwards[:n - width + 1], upto[width - 1:n])


def runs_of(data: np.ndarray, min_bytes: int = MIN_BYTES, gram: int = GRAM_BYTES) -> tuple[np.ndarray, ...]:
    """(smallest gram hash, hash of the run's text, first start, number of starts, whether the gram recurs in it)."""
    if len(data) < min_bytes:
        return *(np.zeros(0, np.int64),) * 4, np.zeros(0, bool)
    sums = rolling.prefixes(rolling.BYTE_VALUES[data])
    grams = rolling.window_hashes(sums, gram)
    least = _sliding_min(grams, min_bytes - gram + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(first, len(least)))
    text = rolling.span_hashes(sums, first, first + count + min_bytes - 1)
    spans = zip(first.tolist(), (first + count + min_bytes - gram).tolist(), least[first])
    inner = np.array([np.count_nonzero(grams[a:b] == value) > 1 for a, b, value in spans])
    return least[first].view(np.int64), text.view(np.int64), first, count, inner


def _suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of at least their first ``depth`` symbols (of up to 9 bits)."""
    n = len(symbols)
    packed = np.zeros(n, np.int64)
    for k in range(7):
        packed <<= 9
        packed[:max(0, n - k)] |= symbols[k:]
    order = np.argsort(packed)
    packed = packed[order]
    where, known = np.arange(n), 7
    first = np.concatenate([[True], packed[1:] != packed[:-1]])
    rank = np.full(n + 1, -1, np.int64)
    while True:
        group = np.maximum.accumulate(np.where(first, where, 0))
        rank[order[where]] = group
        alone = first & np.append(first[1:], True)
        where = where[~alone]
        if known >= depth or not len(where):
            return order
        starts = order[where]
        key = rank[starts] * (n + 1) + rank[np.minimum(starts + known, n)] + 1
        by_key = np.argsort(key)
        order[where], key = starts[by_key], key[by_key]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        known *= 2


def _shares_prefix(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it has ``length`` symbols in common with the one before it."""
    n = len(symbols)
    bwt = symbols[order - 1]
    by_symbol = np.argsort(bwt, kind="stable")
    back = np.empty(n, np.int64)  # where the suffix one symbol longer stands
    back[by_symbol] = np.arange(n)
    same = bwt[by_symbol][1:] == bwt[by_symbol][:-1]
    following, preceding = np.full(n, n), np.full(n, -1)  # rows with the same symbol
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]
    open_ = np.ones(n + 1, bool)
    left, right = np.zeros(1, np.int64), np.full(1, n)
    for _ in range(length):  # the intervals' suffixes share as many symbols as there were rounds
        sizes = right - left
        rows = np.arange(sizes.sum()) + np.repeat(left - np.cumsum(sizes) + sizes, sizes)
        starts = np.sort(back[rows[preceding[rows] < np.repeat(left, sizes)]])
        ends = np.sort(back[rows[following[rows] >= np.repeat(right, sizes)]]) + 1
        new = open_[ends]
        left, right = starts[new], ends[new]
        if not len(left):
            break
        open_[right] = False
    open_[0] = False
    return open_[:n]


def repeated_starts(pieces: list[bytes], min_bytes: int = MIN_BYTES) -> list[np.ndarray]:
    """For each piece of text, the starts of strings of ``min_bytes`` that also start anywhere else in the pieces."""
    lengths = np.array([len(p) + 1 for p in pieces])
    # 0 ends the whole text and 1 each piece; bytes follow.
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int64) + 2
    edges = np.cumsum(lengths)
    symbols[edges - 1], symbols[-1] = 1, 0
    order = _suffix_order(symbols, min_bytes)
    shares = _shares_prefix(symbols, order, min_bytes)
    again = np.zeros(len(symbols), bool)
    again[order[shares]] = True
    again[order[np.flatnonzero(shares) - 1]] = True
    return [np.flatnonzero(again[a:a + max(0, n - min_bytes)]) for a, n in zip(edges - lengths, lengths)]


def _differing_runs(runs: DataFrame, texts: DataFrame, min_bytes: int) -> DataFrame:
    """(least, content, first, count): repeated starts in runs that share a hash with other ones, or have it twice."""
    variants = runs.groupBy("least").agg(F.count("*").alias("variants"), F.sum(F.col("count") + min_bytes - 1).alias("bytes"),
                                           F.max("inner").alias("inner")).where("variants > 1 OR inner").drop("inner")
    wanted = stored(runs.join(variants, "least").select("least", "content", "key", "start", "count", "bytes"), "contested")
    crowd = F.col("bytes") > CROWD_BYTES
    total = wanted.where(~crowd).agg(F.sum(F.col("count") + min_bytes - 1)).first()[0] or 0
    piece = F.substring(F.encode("text", "UTF-8"), F.col("start") + 1, F.col("count") + min_bytes - 1)
    pieces = stored(texts.join(wanted, "key").groupBy("least", "content")
                    .agg(F.any_value(piece).alias("piece"), F.any_value(crowd).alias("crowd")), "pieces")

    def transform(group: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(list(map(bytes, group["piece"])), min_bytes)
        rows = []
        for least, content, starts in zip(group["least"], group["content"], found):
            if len(starts):
                edge = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
                rows += [(least, content, int(starts[a]), int(n)) for a, n in zip(edge, np.diff(np.append(edge, len(starts))))]
        return pd.DataFrame(rows, columns=["least", "content", "first", "count"])

    bucket = F.pmod(F.xxhash64("least"), F.lit(-(-total // BUCKET_BYTES) or 1))
    few = pieces.where("NOT crowd").withColumn("bucket", bucket).groupBy("bucket") \
        .applyInPandas(transform, "least long, content long, first int, count int")
    strings = pieces.where("crowd").select("least", "content", "piece", F.explode(
        F.sequence(F.lit(0), F.octet_length("piece") - min_bytes)).alias("first")) \
        .select("least", "content", "first", F.xxhash64(F.expr(f"substring(piece, first + 1, {min_bytes})")).alias("digest"))
    twice = strings.groupBy("digest").count().where("count > 1").select("digest")
    return few.union(strings.join(twice, "digest").select("least", "content", "first", F.lit(1).alias("count")))


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               min_bytes: int = MIN_BYTES) -> DataFrame:
    """(id, n_bytes, spans, kept) of every document: byte spans to remove, and the UTF-8 bytes that remain.

    A byte goes if it lies in a string of ``min_bytes`` bytes that also starts
    anywhere else, in the same or another document; strings are judged on the
    input and never cross documents. A missing text is an empty one. One row per
    input row; repeated rows count as documents that repeat each other. Other
    columns are not read.

    Copies of a text are judged once. What is shuffled besides the texts are
    hashes, one for each 180 bytes or so, and the text around a repeated
    passage's edges, in buckets of BUCKET_BYTES. Where more than CROWD_BYTES of
    it share one hash, Spark counts that text's strings by their hashes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    texts = docs.select(F.col(id_col).alias("id"), key.alias("key"), text.alias("text"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs_of(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), min_bytes) for t in batch["text"]]
            sizes = [len(f[0]) for f in found]
            columns = {n: np.concatenate(c) for n, c in zip(("least", "content", "start", "count", "inner"), zip(*found))} if found else {}
            yield pd.DataFrame({"a": np.repeat(batch["a"].to_numpy(), sizes), "b": np.repeat(batch["b"].to_numpy(), sizes)} | columns,
                               columns=["a", "b", "least", "content", "start", "count", "inner"])

    long = texts.where(F.octet_length("text") >= min_bytes)
    runs = stored(map_batches(long.select("key.a", "key.b", "text"), split,
                              "a long, b long, least long, content long, start int, count int, inner boolean")
                  .select(F.struct("a", "b").alias("key"), "least", "content", "start", "count", "inner"), "runs")
    contents = stored(runs.groupBy("least", "content").agg(F.count("*").alias("times"), F.min(F.struct("key", "start", "count", "inner")).alias("one"))
                      .select("least", "content", "times", "one.*"), "contents")
    whole = contents.where("times > 1").select("least", "content", F.lit(0).alias("first"), "count")
    repeated = stored(whole.union(_differing_runs(contents, long, min_bytes)), "repeated")
    spans = runs.drop("count", "inner").join(repeated, ["least", "content"]).select("key", (F.col("start") + F.col("first")).alias("start"), "count") \
        .groupBy("key").agg(F.collect_set(F.struct("start", "count")).alias("runs"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, t, runs in zip(batch["id"].array, batch["text"], batch["runs"]):
                data = np.frombuffer(t.encode("utf-8", "replace"), np.uint8)
                steps = np.zeros(len(data) + 1, np.int32)
                for r in runs if runs is not None else ():
                    steps[r["start"]] += 1
                    steps[r["start"] + r["count"] + min_bytes - 1] -= 1
                gone = np.cumsum(steps) > 0  # one more than the text has, never gone
                edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
                rows.append((key, len(data), edges.tolist(), data[~gone[:-1]].tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "spans", "kept"])

    return map_batches(texts.join(spans, "key", "left").select("id", "text", "runs"), remove,
                       f"id {column(texts, 'id')}, n_bytes long, spans array<array<long>>, kept binary").withColumnRenamed("id", id_col)
