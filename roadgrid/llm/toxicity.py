"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.storage import column, map_batches, stored

#: Labelled texts to learn from, at most about so many, chosen by a hash of the text.
TRAINING_ROWS = 12_000
TREES, DEPTH = 20, 3
#: A term enters the lexicon if so many toxic texts and that share of them have it, it is so many times as
#: frequent in them as in clean ones, and chance explains that badly (log-likelihood ratio). The share keeps
#: out what only one group of copies says.
MIN_TEXTS, MIN_SHARE, MIN_RATIO, MIN_EVIDENCE = 5, 0.02, 8, 30
STEMS = (4, 5, 6)

SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch eure "
    "ti tus usted ustedes vosotros").split())
#: Words between an insult and a second person for the two to count as near.
NEAR = 5
#: Characters that stand in for letters inside a word.
DISGUISES = str.maketrans("0134578@$!", "oieastbasi")

FEATURES = ("lexicon", "lexicon_distinct", "disguised", "near_you", "you", "capitals", "shouted", "exclaiming",
            "punctuation", "odd_words", "words")
# Digits and the stand-ins stay, since they may be part of a word.
_SPACES = bytes(0x20 if c < 0x80 and not (chr(c).isalnum() or chr(c) in "@$!") else c for c in range(256))


def words_of(text: str) -> list[bytes]:
    return [w.rstrip(b"!$@") for w in text.lower().encode("utf-8", "replace").translate(_SPACES).split()]


def terms(word: bytes) -> list[bytes]:
    """A word and its beginnings, which catch inflected forms; beginnings end in a star."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)]


def features(text: str | None, lexicon: frozenset[bytes]) -> list[float]:
    """The values of FEATURES for a text, as rates for each word or character; zeros without words."""
    text = text or ""
    words = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    bad = {w for w in counts if any(t in lexicon for t in terms(w))}
    odd = {w for w in counts if w.isascii() and not w.isalpha() and not w.isdigit()}
    plain = {w: w.decode().translate(DISGUISES).encode() for w in odd}
    hidden = {w for w, p in plain.items() if w not in bad and any(t in lexicon for t in terms(p))}
    you = counts.keys() & SECOND_PERSON
    near = 0
    if (bad or hidden) and you:
        at = np.flatnonzero([w in you for w in words])
        for i in [i for i, w in enumerate(words) if w in bad or w in hidden]:
            k = int(np.searchsorted(at, i - NEAR))
            near += k < len(at) and at[k] <= i + NEAR
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    upper = int(np.count_nonzero((data >= 65) & (data <= 90)))
    lower = int(np.count_nonzero((data >= 97) & (data <= 122)))
    marks = int(np.count_nonzero((data > 32) & (data < 48) | (data > 57) & (data < 65)))
    n = len(words)

    def rate(found) -> float:
        return sum(counts[w] for w in found) / n

    return [rate(bad), float(len(bad) + len(hidden)), rate(hidden), near / n, rate(you), upper / max(1, upper + lower),
            float(upper > 4 * lower), text.count("!") / n, marks / n, rate(odd), math.log(n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Without both kinds of labelled texts there are no trees, and every text gets the toxic share of the labels."""

    lexicon: frozenset[bytes]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def _learn_lexicon(sample: DataFrame, toxic: int, clean: int) -> frozenset[bytes]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                found[int(label)].update({t for w in set(words_of(text)) if len(w) > 2 for t in terms(w)})
            for label, counts in found.items():
                yield pd.DataFrame({"term": list(counts), "label": label, "texts": list(counts.values())})

    a, b = F.col("a"), F.col("b")
    counted = map_batches(sample, count, "term binary, label int, texts long").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("texts")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("label") == 0, F.col("texts")).otherwise(0)).alias("b"))
    share = F.lit(toxic / (toxic + clean))
    evidence = 2 * (a * F.log(a / (share * (a + b))) + F.when(b > 0, b * F.log(b / ((1 - share) * (a + b)))).otherwise(0))
    rows = counted.where((a >= max(MIN_TEXTS, MIN_SHARE * toxic)) & (a / toxic >= MIN_RATIO * b / clean) & (evidence >= MIN_EVIDENCE))
    return frozenset(bytes(r["term"]) for r in rows.select("term").toLocalIterator())


def _with_features(texts: DataFrame, lexicon: frozenset[bytes]) -> DataFrame:
    """Replace ``text`` by the vector ``features``."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    others = [c for c in texts.columns if c != "text"]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[others].assign(features=[features(t, shared.value) for t in batch["text"]])

    schema = ", ".join([*(f"{c} {column(texts, c)}" for c in others), "features array<double>"])
    return map_batches(texts, rows, schema).withColumn("features", array_to_vector("features"))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0; rows without a label are left out.

    The lexicon holds the words and word beginnings that mark toxic texts. Three
    quarters of the sample train the trees, the rest calibrates their scores."""
    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")) \
        .where("label IN (0, 1)")
    known = rows.count()
    digest = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = stored(rows.where(digest < TRAINING_ROWS / max(known, 1) * 1_000_000), "labelled")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    prior = toxic / max(1, toxic + clean)
    if not toxic or not clean:
        return ToxicityModel(frozenset(), None, None, prior)
    lexicon = _learn_lexicon(sample, toxic, clean)
    ready = stored(_with_features(sample.withColumn("fold", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4))), lexicon), "features")
    training, held = ready.where("fold != 0"), ready.where("fold = 0")
    if training.agg(F.countDistinct("label")).first()[0] < 2 or held.agg(F.countDistinct("label")).first()[0] < 2:
        training = held = ready
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(training.coalesce(4))
    scored = trees.transform(held).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored.select("raw", "label"))
    return ToxicityModel(lexicon, trees, calibration, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every whole document, from 0 to 1.

    A missing or empty text is scored as one without any sign of toxicity. One
    row per input row, repeated ones included; other columns are not read. No
    shuffle."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model.trees is None:
        return texts.select(F.col("id").alias(id_col), F.lit(model.prior).alias("score"))
    raw = model.trees.transform(_with_features(texts, model.lexicon)).select("id", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select(F.col("id").alias(id_col), F.col("prediction").alias("score"))
