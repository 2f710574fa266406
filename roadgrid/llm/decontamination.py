"""Benchmark decontamination: find test items' passages in documents with one Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.storage import column, map_batches

WINDOW = 10
#: Bytes of normalised windows in one automaton (some 40 bytes of memory for each); a larger
#: benchmark is searched in several passes.
AUTOMATON_BYTES = 4_000_000

# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
_NORMAL = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or c >= 0x61 and c <= 0x7A or c >= 0x80 else 0x20
                for c in range(256))
SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def item_windows(text: str | None, window: int = WINDOW) -> set[str]:
    """All runs of ``window`` words of an item, or all its words if there are fewer; each as
    space-bounded text, one character a byte."""
    words = normal_words(text)
    runs = (words[i:i + window] for i in range(max(1, len(words) - window + 1)))
    return {f" {b' '.join(run).decode('latin-1')} " for run in runs if run}


@lru_cache(2)
def _automaton(windows: tuple[tuple[str, tuple[str, ...]], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for run, items in windows:
        found.add_word(run, (run.count(" ") - 1, items))
    found.make_automaton()
    return found


def search(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, which of them lie in a test item's window, and the ids of these items."""
    words = normal_words(text)
    if not words:
        return 0, np.zeros(0, bool), set()
    joined = f" {b' '.join(words).decode('latin-1')} "
    steps, items = None, set()
    for end, (length, ids) in automaton.iter(joined):
        if steps is None:
            steps = np.zeros(len(words) + 1, np.int64)
            spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 0x20)
        after = int(np.searchsorted(spaces, end))  # the window's last space is the one before this word
        steps[after - length] += 1
        steps[after] -= 1
        items.update(ids)
    hit = np.zeros(len(words), bool) if steps is None else np.cumsum(steps[:-1]) > 0
    return len(words), hit, items


def original_spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character spans of the original text, each from the first to the last of adjoining hit words."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = np.frombuffer(data.tobytes().translate(_NORMAL), np.uint8) != 0x20
    starts, ends = np.flatnonzero(~word[:-1] & word[1:]), np.flatnonzero(word[:-1] & ~word[1:])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    return list(zip(chars[starts[first]].tolist(), chars[ends[last]].tolist()))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Words, hit words, items and original character spans of test passages in every whole document.

    A word is hit if it lies in any occurrence of ``window`` consecutive words
    of an item (of all its words if it has fewer). One row per input row,
    repeated ones included; a missing or empty text has no words; other columns
    are not read. Items without words match nothing; rows that share an item id
    are one item; a missing item id is reported as an empty one.

    Windows of the benchmark are split off in Spark; the driver gets them in
    blocks of at most AUTOMATON_BYTES, and each block is one pass over the
    documents. Test sets of usual size are one block: one pass, no shuffle."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(run, item) for item, text in zip(batch["item"], batch["text"])
                                for run in item_windows(text, window)], columns=["run", "item"])

    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).alias("text"))
    runs = map_batches(items, split, "run string, item string").groupBy("run") \
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    blocks: list[list[tuple[str, tuple[str, ...]]]] = [[]]
    size = 0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast("binary").alias("hit"),
                        F.array().cast("array<string>").alias("items"))
    schema = f"id {column(texts, 'id')}, text string, hit binary, items array<string>"
    for run, ids in runs.toLocalIterator():
        if size + len(run) > AUTOMATON_BYTES:
            texts, size = map_batches(texts, _pass(docs, blocks.pop(), last=False), schema), 0
            blocks.append([])
        blocks[-1].append((run, tuple(ids)))
        size += len(run)
    return map_batches(texts, _pass(docs, blocks[-1], last=True), f"id {column(texts, 'id')}, {SCHEMA}") \
        .withColumnRenamed("id", id_col)


def _pass(docs: DataFrame, windows: list, last: bool):
    """Search one block of windows, adding to what earlier passes found; the last one sums up."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(windows)))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(shared.value) if shared.value else None
        for batch in batches:
            out = []
            for key, text, before, items in zip(batch["id"].array, batch["text"], batch["hit"], batch["items"]):
                if automaton is None:
                    n = len(normal_words(text))
                    hit, found = np.zeros(n, bool), set()
                else:
                    n, hit, found = search(text, automaton)
                if before is not None:
                    hit = hit | np.unpackbits(np.frombuffer(before, np.uint8), count=n).astype(bool)
                found = sorted(found.union(items))
                if last:
                    out.append((key, n, int(hit.sum()), found, original_spans(text, hit) if hit.any() else []))
                else:
                    out.append((key, text, np.packbits(hit).tobytes() if hit.any() else None, found))
            yield pd.DataFrame(out, columns=["id", "n_words", "n_hit", "items", "spans"] if last
                               else ["id", "text", "hit", "items"])

    return rows
