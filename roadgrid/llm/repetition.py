"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm import rolling
from roadgrid.llm.storage import column, map_batches

#: Lengths, in words, of the n-grams measured.
NGRAMS = (5, 6, 7, 8, 9, 10)
#: Largest share of a text's word characters inside repeated n-grams of one length, or in repeated lines.
CHARS_LIMIT = 0.30
MIN_WORDS = 20
BASE_NGRAM, BASE_PERCENT = 8, 30

SYMBOLS = b"#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, repeated_share double, dup_line_chars long")


def measure(text: str | None) -> tuple:
    """The values of COLUMNS for one text; a missing text has no words."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    n_words = len(starts)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = points[ends] - points[starts]
    word_chars = int(chars.sum())
    n_symbols = int(np.count_nonzero(_SYMBOL[data]))
    dup_lines, dup_chars = _repeated_lines(text or "")

    repeat_words, share = 0, 0.0
    if n_words > NGRAMS[0]:
        words = rolling.span_hashes(rolling.prefixes(rolling.BYTE_VALUES[data]), starts, ends)
        sums = rolling.prefixes(words)
        for n in NGRAMS:
            again = np.flatnonzero(rolling.repeated(rolling.window_hashes(sums, n)))
            if not len(again):
                break  # a longer repeated n-gram would hold a shorter one
            inside = rolling.covered(again, n, n_words)
            share = max(share, float(chars[inside].sum() / word_chars))
            if n == BASE_NGRAM:
                repeat_words = int(np.count_nonzero(inside))
    failed = n_words < MIN_WORDS or 100 * repeat_words > BASE_PERCENT * n_words
    kept = not failed and share <= CHARS_LIMIT and dup_chars <= CHARS_LIMIT * word_chars
    return n_words, word_chars, n_symbols, dup_lines, repeat_words, failed, kept, share, dup_chars


def _repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    seen: set[str] = set()
    again = chars = 0
    for line in text.split("\n"):
        if line.strip(" \t\n\r\v\f"):
            if line in seen:
                again += 1
                chars += sum(map(len, _WORD.findall(line)))
            else:
                seen.add(line)
    return again, chars


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure repetition in every whole text and say which documents to keep.

    Words are runs without ASCII white space. A document fails the base rule
    with under 20 words, or with over 30 % of its words in 8-word windows found
    at least twice; of the rest, those go with over 30 % of their characters inside
    repeated n-grams of one length from 5 to 10 words, or in repeated lines.

    One row per input row, repeated rows and ids included; a missing or empty
    text has no words and fails; columns besides the id and the text are not
    read. No shuffle, and one text at a time in memory."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        for batch in batches:
            found = pd.DataFrame([measure(t) for t in batch["text"]], columns=names)
            found.insert(0, "id", batch["id"].array)
            yield found

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(texts, rows, f"id {column(texts, 'id')}, {COLUMNS}").withColumnRenamed("id", id_col)
