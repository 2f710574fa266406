"""Fingerprints of texts by their Lempel-Ziv phrases, for a likeness close to that of joint compression.

A compressor cuts a text into phrases, each the longest one it knows and one
more character. Two texts that compress well together have many phrases in
common. The smallest hashes of a text's phrases stand for the whole set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from roadgrid.llm.rolling import prefixes, span_hashes
from roadgrid.llm.storage import importable

#: Hashes in a fingerprint; the standard error of a likeness is at most 0.045.
KEPT = 128


def _common_beginning(a: str, b: str) -> int:
    """How many characters two texts have in common before they part."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def phrase_ends(text: str, like: str = "", like_ends: np.ndarray = np.zeros(0, np.int64)) -> np.ndarray:
    """Where the phrases of a text end. No phrase occurs twice; a known rest at the end makes none.

    A phrase's beginnings are phrases too, so its length is found by going up or
    down from that of the phrase before. Phrases depend only on what comes before
    them: those of another text, ``like``, are taken over up to where the two part."""
    ends = like_ends[:np.searchsorted(like_ends, _common_beginning(text, like), "right")].tolist()
    phrases = {"", *(text[a:b] for a, b in zip([0, *ends], ends))}
    start = ends[-1] if ends else 0
    end = start + 1
    while start < len(text):
        if text[start:end] in phrases:
            end += 1
            while end <= len(text) and text[start:end] in phrases:
                end += 1
            if end > len(text):
                break
        else:
            while text[start:end - 1] not in phrases:
                end -= 1
        phrases.add(text[start:end])
        ends.append(end)
        start, end = end, end + end - start
    return np.array(ends, np.int64)


def phrase_hashes(text: str, ends: np.ndarray) -> np.ndarray:
    """The ``KEPT`` smallest 31-bit hashes of a text's phrases, ascending."""
    if not len(ends):
        return np.zeros(0, np.int32)
    sums = prefixes(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    hashes = span_hashes(sums, np.concatenate([[0], ends[:-1]]), ends) >> np.uint64(33)
    return np.unique(hashes)[:KEPT].astype(np.int32)


def phrase_fingerprints(*texts: Column | str) -> Column:
    """array<array<int>>: a fingerprint of each whole text; that of a missing or empty text is empty.

    Depends on the text alone, so equal texts have equal fingerprints. Versions of
    one text are best given together, as a common beginning is then parsed once."""
    importable(SparkSession.active())

    @F.pandas_udf("array<array<int>>")
    def fingerprints(rows: pd.Series) -> pd.Series:
        def of(versions) -> list[np.ndarray]:
            before, ends, out = "", np.zeros(0, np.int64), []
            for text in versions:
                ends = phrase_ends(text, before, ends)
                out.append(phrase_hashes(text, ends))
                before = text
            return out

        return rows.map(of)

    return fingerprints(F.array(*[F.coalesce(t, F.lit("")) for t in texts]))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of phrases that two texts have in common, 0 to 1, from their fingerprints.

    Of the smallest hashes of both texts together, those found in both count.
    Exact for texts with few phrases. Two texts without any phrase are alike."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    return F.when(F.size(smallest) == 0, 1.0) \
        .otherwise(F.size(F.array_intersect(F.array_intersect(smallest, a), b)) / F.size(smallest))
