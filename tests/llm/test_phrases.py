"""Phrase fingerprints against a plain parse and full phrase sets, on small invented texts."""

import random

import pytest

from roadgrid.llm.phrases import KEPT, likeness, phrase_ends, phrase_fingerprints

SCHEMA = "doc_id long, text string, fingerprint int"


def plain_phrases(text):
    phrases, current = set(), ""
    for character in text or "":
        current += character
        if current not in phrases:
            phrases.add(current)
            current = ""
    return phrases


@pytest.fixture(scope="module")
def texts():
    """Invented prose, copies, odd characters, missing and empty texts and long repetitions."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 8))) for _ in range(900)]
    prose = [" ".join(rng.choices(words, k=n)) for n in (5, 80, 300, 300, 2000)]
    return [*prose, prose[2], prose[2][:1200] + prose[3][:400], None, "", " ", "a", "\0\0\0", "\0\0", "a" * 5000, "é𝄞" * 40, "\n"]


def test_phrases_equal_a_plain_parse(texts):
    for text in texts:
        ends = phrase_ends(text or "").tolist()
        found = [(text or "")[a:b] for a, b in zip([0, *ends], ends)]
        assert len(found) == len(set(found)) and set(found) == plain_phrases(text)


def test_versions_of_a_text_share_the_parse_of_their_beginning(spark, texts):
    for text in filter(None, texts):
        for other in (text[:len(text) * 3 // 4] + "xyz" * 30, text + "!", text[1:], "", text):
            assert phrase_ends(other, text, phrase_ends(text)).tolist() == phrase_ends(other).tolist()
    pairs = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
    for r in pairs.select(phrase_fingerprints("a", "b").alias("both"), phrase_fingerprints("a")[0].alias("a"),
                          phrase_fingerprints("b")[0].alias("b")).collect():
        assert r["both"] == [r["a"], r["b"]]


def test_likeness_is_close_to_the_share_of_common_phrases(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA).withColumn("hashes", phrase_fingerprints("text")[0])
    prints = {r["doc_id"]: r["hashes"] for r in docs.collect()}
    assert prints[2] == prints[5] and prints[7] == prints[8] == [] and prints[11] != prints[12]
    assert all(h == sorted(set(h)) and len(h) == min(KEPT, len(plain_phrases(t))) for h, t in zip(prints.values(), texts))
    a, b = docs.select("doc_id", "hashes"), docs.selectExpr("doc_id AS other", "hashes AS theirs")
    for r in a.join(b, a["doc_id"] <= b["other"]).select("doc_id", "other", likeness("hashes", "theirs").alias("near")).collect():
        one, two = plain_phrases(texts[r["doc_id"]]), plain_phrases(texts[r["other"]])
        exact = len(one & two) / len(one | two) if one | two else 1.0
        assert abs(r["near"] - exact) < (0.2 if len(one | two) > KEPT else 1e-9)
