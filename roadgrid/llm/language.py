"""Language identification with bit-sliced Bloom filters over character n-grams.

One table serves all languages: each slot holds one bit per language, and an
n-gram's slots, and-ed, name every language that has it. A text gets the
language with the most n-grams, after taking off what false positives add.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.rolling import mix
from roadgrid.llm.storage import column, map_batches

UNKNOWN = "und"
#: Lengths of the n-grams in characters; a word's edges count as characters.
LENGTHS = (2, 3, 4)
#: A language has an n-gram that makes up at least this share of its n-grams of that length,
#: which bounds what a filter holds at 1 / MIN_SHARE n-grams for each language and length.
MIN_SHARE = 1 / 5_000
#: Texts to learn from, at most about so many for each language.
TEXTS_PER_LANGUAGE = 2_000
PROBES = 3
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_hashes(text: str) -> list[np.ndarray]:
    """For each of LENGTHS, a hash for each n-gram; other characters than letters separate words.
    Empty if there is no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return []
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one separator after each word
    words = np.where(letter, codes, 0)[keep].astype(np.uint64)
    padded = np.concatenate([np.zeros(1, np.uint64), words, np.zeros(int(letter[-1]), np.uint64)])
    if not letter[0] and len(words) and words[0] == 0:
        padded = padded[1:]
    out, rolled = [], padded
    for n in range(2, max(LENGTHS) + 1):
        rolled = rolled[:-1] * _MULTIPLIER + padded[n - 1:]
        if n in LENGTHS:
            out.append(mix(rolled + np.uint64(n)))
    return out


@dataclass(frozen=True)
class LanguageFilters:
    """slots: for each slot, a bit for each language. false_rates: how often a language's bit is up by chance."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rates: np.ndarray

    def _found(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of all languages that contain it."""
        mask = np.uint64(len(self.slots) - 1)
        bits = self.slots[hashes & mask]
        for k in range(1, PROBES):
            bits = bits & self.slots[(hashes >> np.uint64(20 * k)) & mask]
        return bits

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share, from 0 to 1, of all languages' n-grams."""
        hashes = ngram_hashes(text or "")
        if not hashes or not self.languages:
            return UNKNOWN, 0.0
        hashes = np.concatenate(hashes)
        bits = self._found(hashes)
        up = np.array([np.count_nonzero((bits[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1))
                       for i in range(len(self.languages))])
        real = np.maximum((up - len(hashes) * self.false_rates) / (1 - self.false_rates), 0)
        best = int(np.argmax(real))
        # How far the best stands out from the runner-up: 1 if no other language has any.
        second = float(np.partition(real, -2)[-2]) if len(real) > 1 else 0.0
        return self.languages[best], float((real[best] - second) / real[best]) if real[best] else 0.0


def build_filters(grams: pd.DataFrame) -> LanguageFilters:
    """Filters from rows (lang, hash): the n-grams that each language has."""
    languages = tuple(sorted(grams["lang"].unique()))
    size = 1 << 14
    while size < 8 * len(grams) and size < 1 << 20:
        size *= 2
    slots = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
    rates = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        hashes = grams.loc[grams["lang"] == lang, "hash"].to_numpy(np.int64).view(np.uint64)
        bit = np.uint64(1 << (i % 64))
        for k in range(PROBES):
            slots[(hashes >> np.uint64(20 * k)) & np.uint64(size - 1), i // 64] |= bit
        rates[i] = (np.count_nonzero(slots[:, i // 64] & bit) / size) ** PROBES
    return LanguageFilters(languages, slots, rates)


def learn_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn the n-grams of each language from labelled texts.

    Reads at most about TEXTS_PER_LANGUAGE texts of each language, chosen by a
    hash of the text; n-grams are counted in Spark, and the driver gets the
    frequent ones only, of which there are at most 1 / MIN_SHARE for each
    language and length."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = rows.groupBy("lang").count().select("lang", (F.lit(TEXTS_PER_LANGUAGE) / F.col("count")).alias("part"))
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("part") * 1_000_000
    sample = rows.join(F.broadcast(sizes), "lang").where(pick).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                by_text = [h for h in map(ngram_hashes, texts) if h]
                for n, hashes in zip(LENGTHS, zip(*by_text)):
                    found, counts = np.unique(np.concatenate(hashes), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "n": n, "hash": found.view(np.int64), "times": counts})

    times = map_batches(sample, count, "lang string, n int, hash long, times long") \
        .groupBy("lang", "n", "hash").agg(F.sum("times").alias("times"))
    totals = times.groupBy("lang", "n").agg(F.sum("times").alias("total"))
    frequent = times.join(F.broadcast(totals), ["lang", "n"]).where(F.col("times") >= F.col("total") * MIN_SHARE)
    return build_filters(frequent.select("lang", "hash").toPandas())


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: (id, lang_pred, score).

    ``und`` with score 0 if the text is missing or has no letter, or nothing
    was learned; ties go to the first language by name. One row per input row,
    repeated ones included; other columns are not read. No shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.predict(t) for t in batch["text"]], columns=["lang_pred", "score"])
            found.insert(0, "id", batch["id"].array)
            yield found

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(texts, rows, f"id {column(texts, 'id')}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)
