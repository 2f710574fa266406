"""Ranked search against scoring every document, on small invented texts with odd rows."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from roadgrid.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, item_id string, rank int"


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in plain_terms(text) if c[t])
            scores.append((-score, i is None, i or 0))
        out += [(item, r + 1, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts from a few common and many rare words, many copies of one text, missing and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=rng.randint(1, 200))) for _ in range(300)]
    texts += ["W7 w8, w9!"] * 40 + [None, "", " .,\n", "É é w1", "w3 " * 700, "ß²٣ x_y", " ".join(words * 20)]
    rows = [(i * 7 % 1009, t, "clash", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], rows[2], (None, "w7 w8", "clash", 1)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def items(spark):
    rows = [("a", "w7 W8 w9 w9"), ("b", "w399 w398 w1 w1 w1"), ("c", "nowhere"), ("d", None), ("e", ""), (None, "é ß²٣"), ("f", "w1"),
            ("f", "x Y w250"), ("g", " ".join(f"w{i}" for i in range(0, 400, 9)))]
    return spark.createDataFrame(rows, "item_id string, text string")


@pytest.mark.parametrize("k,widest,cells", [(20, 1 << 14, 4_000_000), (3, 64, 4_000_000), (400, 256, 50)])
def test_ranks_equal_scoring_every_document(docs, items, monkeypatch, k, widest, cells):
    monkeypatch.setattr(ranked_search, "WIDEST", widest)
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", cells)
    got = ranked_search.search(ranked_search.index_documents(docs), items, k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    expected = plain_ranking([(r["doc_id"], r["text"]) for r in docs.collect()], [tuple(r) for r in items.collect()], k)
    assert sorted(map(tuple, got.collect()), key=repr) == expected


def test_no_documents_or_no_items(docs, items):
    index = ranked_search.index_documents(docs)
    assert ranked_search.search(index, items.limit(0)).collect() == []
    assert ranked_search.search(ranked_search.index_documents(docs.limit(0)), items).collect() == []


def test_bounds_are_never_exceeded_and_skip_most_texts():
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(20)]
    texts = [" ".join(rng.choices([f"t{i}" for i in range(5000)], k=150) + (passage if d % 20 == 0 else [])) for d in range(200)]
    counts = [Counter(ranked_search.terms(t)) for t in texts]
    df = Counter(t for c in counts for t in c)
    item = Counter(ranked_search.terms(" ".join(passage + ["t1", "t2", "t3"])))
    queries = ranked_search.Queries([item], df, len(texts), sum(c.total() for c in counts))
    norms = queries.norms([c.total() for c in counts])
    bounds = queries.bounds(pd.Series([ranked_search.sketch(c) for c in counts]), norms)[:, 0]
    scores = [queries.scores(t, m, np.array([0]))[0] for t, m in zip(texts, norms)]
    assert all(b >= s for b, s in zip(bounds, scores))
    assert sum(bounds >= sorted(scores)[-5]) < 20


def test_indexing_holds_the_terms_of_one_document_at_a_time():
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(words[d:d + 500]) for d in range(2000)]
    tracemalloc.start()
    try:
        rows = pd.concat(ranked_search.read_texts(iter([pd.DataFrame({"row": range(2000), "id": range(2000), "text": texts})])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows["n_terms"].sum() == rows["df"].sum() == 2000 * 500
    # The sketches take 16 MB; the counts of all documents would take more than 60 MB.
    assert peak < 40e6


def test_tasks_get_few_texts_at_once(spark, docs, items, monkeypatch):
    key, seen, store = "spark.sql.execution.arrow.maxRecordsPerBatch", [], ranked_search.stored
    before = spark.conf.get(key)
    monkeypatch.setattr(ranked_search, "stored", lambda df, name: (seen.append(int(spark.conf.get(key))), store(df, name))[1])
    ranked_search.search(ranked_search.index_documents(docs), items, 3)
    assert len(seen) == 2 and max(seen) <= 1000
    assert spark.conf.get(key) == before
