"""Ranked lexical search over a corpus, with a small sketch of each document to skip most texts.

A term's impact in a document grows with its count there, so a sketch keeps, for
each of its coordinates, the largest count among the terms hashed to it. Looked
up at a query's terms, those maxima give a score that the document cannot
exceed. Documents are then scored exactly in descending order of that bound,
until no bound reaches the scores already found.

Counts and not impacts are stored, as impacts depend on the corpus's average
length: an index stays right when documents are added.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadgrid.llm.storage import column, map_batches, stored
from roadgrid.session import session_settings

#: Coordinates for each distinct term, and the fewest and most of a sketch, all powers of two.
SPARE = 8
NARROWEST, WIDEST = 64, 1 << 14
#: The largest count that a sketch holds; it stands for all larger ones.
MOST = 255
#: Terms counted in a task before their counts are handed on.
COUNTED_TERMS = 300_000
#: Terms times items searched for at once, and sketches looked up at once.
BLOCK_CELLS = 4_000_000
LOOKED_UP = 512
#: Texts and their sketches are wide rows, so tasks get fewer at once than by default.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}

#: Digits, small letters and all non-ASCII bytes stay, capitals become small, anything else separates terms.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8: runs of letters and digits, with A-Z in lower case."""
    return text.encode().translate(_FOLD).split() if text else []


def impacts(counts: np.ndarray, norm: np.ndarray | int) -> np.ndarray:
    """What a term adds for each unit of its weight, by its count and its document's length norm."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


def sketch(counts: Counter) -> bytes:
    """Largest count at each coordinate; a term's coordinate is its checksum modulo the sketch's length."""
    width = min(WIDEST, max(NARROWEST, 1 << (SPARE * len(counts)).bit_length()))
    places = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) & (width - 1)
    out = np.zeros(width, np.uint8)
    np.maximum.at(out, places, np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), MOST).astype(np.uint8))
    return out.tobytes()


class Index(NamedTuple):
    """A searchable corpus: (row, id, text, n_terms, sketch) for each document, (term, df) and two totals."""

    documents: DataFrame
    frequencies: DataFrame
    n_documents: int
    n_terms: int


def read_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document with its number of terms and its sketch, and besides them, terms with their document counts.

    Only one document's terms are held at a time, and some hundred thousand distinct ones of a task."""
    found = Counter()

    def frequencies() -> pd.DataFrame:
        out = pd.DataFrame({"row": None, "id": None, "text": None, "n_terms": None, "sketch": None,
                            "term": list(found), "df": list(found.values())})
        found.clear()
        return out

    for batch in batches:
        n_terms, sketches = [], []
        for text in batch["text"]:
            counts = Counter(terms(text))
            n_terms.append(counts.total())
            sketches.append(sketch(counts))
            found.update(counts.keys())
            if len(found) > COUNTED_TERMS:
                yield frequencies()
        yield batch.astype(object).assign(n_terms=n_terms, sketch=sketches, term=None, df=None)
    yield frequencies()


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Read all texts once and store what searches need. Texts without a term are left out."""
    texts = docs.where(F.length(text_col) > 0) \
        .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = map_batches(texts, read_texts, f"row long, id {column(texts, 'id')}, text string, n_terms long, sketch binary, "
                                          "term binary, df long")
    with session_settings(docs.sparkSession, SMALL_BATCHES):
        rows = stored(read, "search_index")
    documents = rows.where("n_terms > 0").drop("term", "df")
    totals = documents.agg(F.count("*").alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    return Index(documents, rows.where("term IS NOT NULL").select("term", "df"), totals["n"], totals["terms"])


class Queries:
    """Search items as vectors of term weights, ready to be compared with many documents at once."""

    def __init__(self, items: list[Counter], document_frequency: dict[bytes, int], n_documents: int, n_terms: int):
        self.n_documents, self.n_terms = n_documents, n_terms
        self.place = {t: i for i, t in enumerate(sorted(document_frequency))}
        self.weights = np.zeros((len(self.place), len(items)))
        for q, item in enumerate(items):
            for term in item.keys() & self.place.keys():
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * document_frequency[term] + 1)))
                self.weights[self.place[term], q] = item[term] * weight
        self.checksums = np.fromiter(map(zlib.crc32, self.place), np.int64, len(self.place))
        self.folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def norms(self, n_terms: Iterable[int]) -> np.ndarray:
        """Length norm of documents: 100 for one of average length."""
        return np.array([75 + 25 * int(n) * self.n_documents // self.n_terms for n in n_terms], np.int64)

    def _at(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The coordinates of a sketch that the items look up, and the items' weights there."""
        if width not in self.folded:
            places, back = np.unique(self.checksums & (width - 1), return_inverse=True)
            weights = np.zeros((len(places), self.weights.shape[1]))
            np.add.at(weights, back, self.weights)
            self.folded[width] = places, weights
        return self.folded[width]

    def bounds(self, sketches: pd.Series, norms: np.ndarray) -> np.ndarray:
        """A score for each document and item that the document's own score cannot exceed.

        Whole numbers below 2^53 throughout, so doubles hold them exactly."""
        out = np.zeros((len(norms), self.weights.shape[1]))
        widths = sketches.map(len).to_numpy()
        for width in np.unique(widths):
            places, weights = self._at(int(width))
            rows = np.flatnonzero(widths == width)
            for part in np.array_split(rows, -(-len(rows) // LOOKED_UP)):
                counts = np.frombuffer(b"".join(sketches.iloc[part]), np.uint8).reshape(len(part), width)[:, places].astype(np.int64)
                most = np.where(counts == MOST, 1_000_000, impacts(counts, norms[part, None]))
                out[part] = most @ weights
        return out

    def scores(self, text: str, norm: int, wanted: np.ndarray) -> np.ndarray:
        """The exact score of one document for the wanted items, and 0 for others."""
        counts, out = Counter(terms(text)), np.zeros(self.weights.shape[1])
        shared = np.array([(self.place[t], n) for t, n in counts.items() if t in self.place], np.int64).reshape(-1, 2)
        out[wanted] = impacts(shared[:, 1], norm) @ self.weights[np.ix_(shared[:, 0], wanted)]
        return out


def _order(hit: tuple) -> tuple:
    """Highest score first, then the smallest id; a missing id comes last."""
    score, key = hit
    return -score, key is None, 0 if key is None else key


def highest_bounds(index: Index, queries: Queries, k: int) -> DataFrame:
    """(row): the documents with the ``k`` highest bounds of each item."""
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"item": np.zeros(0, np.int64), "row": np.zeros(0, np.int64), "bound": np.zeros(0)})
        for batch in batches:
            bounds = queries.bounds(batch["sketch"], queries.norms(batch["n_terms"]))
            top = np.argsort(-bounds, axis=0, kind="stable")[:k]
            item = np.broadcast_to(np.arange(bounds.shape[1]), top.shape)
            here = pd.DataFrame({"item": item.ravel(), "row": batch["row"].to_numpy()[top.ravel()], "bound": bounds[top, item].ravel()})
            best = pd.concat([best, here]).sort_values("bound", ascending=False, kind="stable").groupby("item").head(k)
        yield best[best["bound"] > 0]

    found = map_batches(index.documents.select("row", "n_terms", "sketch"), look_up, "item long, row long, bound double")
    by_bound = Window.partitionBy("item").orderBy(F.desc("bound"), "row")
    return found.withColumn("n", F.row_number().over(by_bound)).where(F.col("n") <= k).select("row").distinct()


def rescore(documents: DataFrame, queries: Queries, k: int, least: np.ndarray) -> DataFrame:
    """(item, id, score, rank): exact top ``k`` of each item among ``documents`` that score at least ``least`` and above 0.

    Each task takes documents in descending order of their bound and stops where
    bounds fall below the item's k-th best score so far, so few texts are read."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.maximum(least, 1)
        best: list[list[tuple]] = [[] for _ in floor]
        for batch in batches:
            norms = queries.norms(batch["n_terms"])
            bounds = queries.bounds(batch["sketch"], norms)
            texts, ids, exact = batch["text"].array, batch["id"].astype(object).array, {}
            for q in np.flatnonzero((bounds >= floor).any(axis=0)):
                reach = np.flatnonzero(bounds[:, q] >= floor[q])
                reach = reach[np.argsort(-bounds[reach, q], kind="stable")]
                while len(reach) and bounds[reach[0], q] >= floor[q]:
                    head, reach = reach[:k], reach[k:]
                    for d in head:
                        if d not in exact:
                            exact[d] = queries.scores(texts[d], norms[d], np.flatnonzero(bounds[d] >= floor))
                    hits = [(int(exact[d][q]), ids[d]) for d in head if exact[d][q] >= floor[q]]
                    best[q] = heapq.nsmallest(k, best[q] + hits, key=_order)
                    if len(best[q]) == k:
                        floor[q] = best[q][-1][0]
        yield pd.DataFrame([(q, key, score) for q, hits in enumerate(best) for score, key in hits], columns=["item", "id", "score"])

    hits = map_batches(documents, search, f"item long, id {column(documents, 'id')}, score long")
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def _blocks(items: Iterable[Row]) -> Iterator[list[tuple[object, Counter]]]:
    """Items with a term, in blocks whose matrix of weights stays small."""
    block, vocabulary = [], set()
    for key, text in items:
        counts = Counter(terms(text))
        if block and len(vocabulary | counts.keys()) * (len(block) + 1) > BLOCK_CELLS:
            yield block
            block, vocabulary = [], set()
        if counts:
            block.append((key, counts))
            vocabulary |= counts.keys()
    if block:
        yield block


def search(index: Index, items: DataFrame, k: int = 20, item_col: str = "item_id", item_text_col: str = "text",
           id_col: str = "doc_id") -> DataFrame:
    """(item, rank, document, score): the ``k`` highest-scoring documents of each item, under the given column names.

    A rare term that is frequent in a short document scores high. Equal scores
    rank by ascending id, missing ids last; documents that score 0 are left out,
    so items without a term, or an index without documents, give no rows. Equal
    rows of either table are told apart and rank, or are searched for, one by
    one. Results are exact whatever the sketches' size.

    Items are read in blocks of some thousands of terms; each block looks up all
    sketches twice. The first pass finds the documents with the highest bounds,
    whose exact scores set the score that others must reach in the second."""
    key_type, id_type = column(items, item_col), column(index.documents, "id")
    spark, parts = items.sparkSession, []
    for block in _blocks(items.select(item_col, item_text_col).toLocalIterator()) if index.n_documents else ():
        wanted = spark.createDataFrame([(t,) for t in set().union(*(c for _, c in block))], "term binary")
        frequency = index.frequencies.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("df").alias("df"))
        queries = Queries([c for _, c in block], {bytes(r["term"]): r["df"] for r in frequency.collect()},
                          index.n_documents, index.n_terms)
        keys = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], f"item long, key {key_type}")
        first = index.documents.join(F.broadcast(highest_bounds(index, queries, k)), "row", "left_semi")
        least = np.zeros(len(block))
        with session_settings(spark, SMALL_BATCHES):
            for r in rescore(first, queries, k, least).where(F.col("rank") == k).select("item", "score").collect():
                least[r["item"]] = r["score"]
            parts.append(stored(rescore(index.documents, queries, k, least).join(F.broadcast(keys), "item")
                                .select("key", "rank", "id", "score"), "hits"))
    none = spark.createDataFrame([], f"key {key_type}, rank int, id {id_type}, score long")
    return reduce(DataFrame.union, parts, none).toDF(item_col, "rank", id_col, "score")
