"""Mixture-controlled packing: fill training windows from source queues by deficit round-robin.

Each source is a queue of token segments. A source earns its target share of
every token packed; what it has earned and not yet been given is its deficit,
carried from window to window, and a segment is served as soon as the deficit
covers it. So the segment that ends at token e of a source with share s is due
when e / s tokens are packed. That point follows from the queue alone: sorting
by it gives the round-robin's order in parallel, over all partitions at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.offsets import running_offsets
from roadgrid.llm.storage import column, map_batches, stored
from roadgrid.llm.tokens import word_tokenizer

WINDOW_TOKENS = 2048
#: Most tokens that a source is served at once; longer documents are cut.
SEGMENT_TOKENS = 512
END_OF_TEXT = 1
#: Rows numbered in one task, and packed tokens ordered in one.
QUEUE_ROWS = 50_000
BLOCK_TOKENS = 16_000_000


def tokenized(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(row, id, source, n, ids): the ids of each text and the end-of-text id, as bytes of the tokenizer's width."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer_path)
        end = np.array([END_OF_TEXT], words.width).tobytes()
        for batch in batches:
            ids = [i + end for i in words.encode_all(batch["text"])]
            n = [len(i) // len(end) for i in ids]
            yield batch.drop(columns="text").assign(n=n, ids=ids)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.col(text_col).alias("text"))
    return stored(map_batches(texts, encode, f"row long, id {column(texts, 'id')}, source string, n long, ids binary"), "tokens")


def schedule(queues: DataFrame, shares: dict[str, float] | None = None, window: int = WINDOW_TOKENS,
             segment: int = SEGMENT_TOKENS) -> DataFrame:
    """Where the tokens of each row (row, source, n) go: (row, start, length, sequence_id, offset)."""
    totals = {r["source"]: (r["tokens"], r["rows"]) for r in
              queues.groupBy("source").agg(F.sum("n").alias("tokens"), F.count("*").alias("rows")).toLocalIterator()}
    tokens = {s: t for s, (t, _) in totals.items()}
    if shares and (missing := sorted(s for s in tokens if shares.get(s, 0) <= 0)):
        raise ValueError(f"no target share for {missing}")
    wanted = {s: (shares or tokens)[s] for s in tokens}
    whole = sum(wanted.values())
    share = queues.sparkSession.createDataFrame([(s, w / whole) for s, w in wanted.items()], "source string, share double")
    blocks = max(1, max((n for _, n in totals.values()), default=0) // QUEUE_ROWS)

    queued = running_offsets(queues.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))),
                             "source", "block", ["row"], "n", "first")
    starts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(segment).cast("long"))
    served = queued.join(share, "source").select("row", "source", "n", "share", "first", F.explode(starts).alias("start")) \
        .withColumn("length", F.least(F.lit(segment), F.col("n") - F.col("start"))) \
        .withColumn("due", (F.col("first") + F.col("start") + F.col("length")) / F.col("share")) \
        .withColumn("block", F.floor(F.col("due") / BLOCK_TOKENS))
    packed = running_offsets(served.select("row", "start", "length", "due", "block"), None, "block",
                             ["due", "row", "start"], "length", "at")
    return _cut(packed, window)


def _cut(packed: DataFrame, window: int) -> DataFrame:
    """Cut segments where a window ends."""
    def number(c: Column) -> Column:
        return F.floor(c / window).cast("long")

    last = F.col("at") + F.col("length") - 1
    parts = packed.withColumn("sequence_id", F.explode(F.sequence(number(F.col("at")), number(last))))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * window)
    end = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return parts.select("row", (F.col("start") + begin - F.col("at")).alias("start"), (end - begin).alias("length"),
                        "sequence_id", (begin - F.col("sequence_id") * window).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, shares: dict[str, float] | None = None,
                   window: int = WINDOW_TOKENS, segment: int = SEGMENT_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack all documents into windows of ``window`` tokens whose sources keep to target shares.

    Returns a row for each piece of a document: (id, doc_tokens, start, length,
    sequence_id, offset, ids), the ids as little-endian unsigned 32-bit bytes.
    Each document ends in id 1. ``shares`` gives each source's share of the
    tokens; by default it is the source's share of the corpus, so that the
    mixture is even from the first window to the last. At any point a source is
    less than one segment away from its share. With other shares, sources run
    out at different times and the others share what follows.

    Every window but the last is full. Missing and empty texts are the end id
    alone; a missing source counts as an empty one; repeated rows are packed as
    often as they occur; other columns are not read. No documents give no rows.
    One long document or one large source is cut into segments and blocks."""
    tokens = tokenized(docs, tokenizer_path, id_col, text_col, source_col)
    places = schedule(tokens.select("row", "source", "n"), shares, window, segment)
    by_row = places.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))
    rows = tokens.select("row", "id", "n", "ids").join(by_row, "row").select("id", "n", "ids", "pieces")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, n, ids, pieces in zip(batch["id"].array, batch["n"], batch["ids"], batch["pieces"]):
                values = np.frombuffer(ids, np.dtype(f"<u{len(ids) // n}")).astype("<u4")
                out += [(key, n, p["start"], p["length"], p["sequence_id"], p["offset"],
                         values[p["start"]:p["start"] + p["length"]].tobytes()) for p in pieces]
            yield pd.DataFrame(out, columns=["id", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])

    return map_batches(rows, cut, f"id {column(rows, 'id')}, doc_tokens long, start long, length long, "
                                  "sequence_id long, offset long, ids binary").withColumnRenamed("id", id_col)
