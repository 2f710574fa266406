"""Each operator against a plain version of what it computes, on small invented texts with odd rows."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadgrid.llm import (decontamination, html_text, kd_shards, language, line_chunks, packing, queries, repetition, simhash,
                          substrings, toxicity)
from roadgrid.llm.components import connected_components
from roadgrid.llm.tokens import WordTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, id long, n int"


def prose(seed, words, syllables="ba ce di fo gu ha je ki lo mu".split()):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, shared passages, repeated rows, missing, empty and very long ones."""
    shared = prose(1, 120)
    texts = [prose(i, 40 + i) for i in range(10, 30)]
    texts += [f"{prose(31, 30)} {shared} {prose(32, 30)}", f"{shared}", f"{prose(33, 9)}\n{shared}", texts[0], texts[0], None, "", "  \n\t ", "Yo",
              "na " * 700, "é…ß " * 300, prose(40, 9000), prose(41, 300), prose(41, 299) + " end"]
    rows = [(i, t, "xx", f"s{i % 3}" if i % 7 else None, -i, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_repetition_counts(docs, nothing):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {k for i in range(len(words) - 7) if times[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    got = repetition.repetition_rules(docs).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted((i, *plain(t)) for i, t in texts_of(docs))
    assert all(r["kept"] <= (not r["base_failed"]) for r in got)
    assert repetition.repetition_rules(nothing).collect() == []


def test_removed_substrings(docs, nothing, monkeypatch):
    def plain(data, times, m):
        gone = {k for i in range(len(data) - m + 1) if times[data[i:i + m]] > 1 for k in range(i, i + m)}
        return bytes(b for i, b in enumerate(data) if i not in gone)

    m = 400
    all_texts = [(i, t.encode()) for i, t in texts_of(docs)]
    times = Counter(d[i:i + m] for _, d in all_texts for i in range(len(d) - m + 1))
    expected = sorted((i, len(d), plain(d, times, m)) for i, d in all_texts)
    for crowd in (substrings.CROWD_BYTES, 500):
        monkeypatch.setattr(substrings, "CROWD_BYTES", crowd)
        got = substrings.remove_repeated_substrings(docs).collect()
        assert sorted((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got) == expected
        assert all(sum(b - a for a, b in r["spans"]) == r["n_bytes"] - len(r["kept"]) for r in got)
    assert substrings.remove_repeated_substrings(nothing).collect() == []


def test_shared_prefixes_of_a_transform():
    rng = random.Random(5)
    for trial in range(150):
        m = rng.choice([2, 3, 5, 9])
        pieces = [bytes(rng.choices(b"ab\0" if trial % 2 else b"abcdef", k=rng.randint(0, 40))) for _ in range(rng.randint(1, 6))]
        times = Counter(p[i:i + m] for p in pieces for i in range(len(p) - m + 1))
        assert [x.tolist() for x in substrings.repeated_starts(pieces, m)] \
            == [[i for i in range(len(p) - m + 1) if times[p[i:i + m]] > 1] for p in pieces]


def test_near_duplicate_groups(docs, nothing, monkeypatch):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = {i: plain(t) for i, t in texts_of(docs)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(nothing).collect() == []


def test_documents_without_an_id_stay_unless_near_duplicates(spark):
    texts = [prose(i, 60) for i in range(50, 54)]
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (3, texts[3]), (2, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "unused").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_benchmark_passages_go_from_documents_without_an_id(spark, scratch):
    leak, clean = prose(60, 40), prose(61, 40)
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"{leak} ba"), (None, clean), (None, None), (1, leak), (2, clean)], "doc_id long, text string")
    got = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, clean), (None, None), (2, clean)], key=str)


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [1000, 1])
def test_close_fingerprints_are_connected(spark, distance, crowd):
    rng = random.Random(distance)
    points = [rng.getrandbits(64) for _ in range(60)]
    points += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for p in points]
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in points], "fp long")
    found = {(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.close_pairs(rows, distance, crowd).collect()}
    assert all((a ^ b).bit_count() <= max(distance, 2 * (distance // 2)) for a, b in found)

    def groups(pairs):
        least = {p: p for p in points}
        for _ in range(8):
            for a, b in pairs:
                least[a] = least[b] = min(least[a], least[b])
        return least

    assert groups(found) == groups([(a, b) for a in points for b in points if 0 < (a ^ b).bit_count() <= distance])


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(5, 5), (20, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(20, 60)]}}


def test_benchmark_words(spark, docs, nothing, monkeypatch):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, prose(1, 25).upper()), (2, "Yo!"), (10, prose(12, 12)), (3, None), (4, " , "), (None, prose(13, 10))]
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").lower())
        for i in range(max(1, len(words) - 9)):
            if words:
                windows[tuple(words[i:i + 10])].add("" if item is None else str(item))

    def plain(text):
        words, hit, found = word.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text)), set(), set()
        for w, ids in windows.items():
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i:i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found |= ids
        return len(words), len(hit), sorted(found)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((i, *plain(t)) for i, t in texts_of(docs))
    assert any(e[2] for e in expected)
    for size in (decontamination.AUTOMATON_BYTES, 300):
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", size)
        got = decontamination.find_contamination(docs, benchmark).collect()
        assert sorted((r["doc_id"], r["n_words"], r["n_hit"], list(r["items"])) for r in got) == expected
    by_id = dict(texts_of(docs))
    for r in got:  # spans in the original text hold the hit words
        assert sum(len(word.findall(by_id[r["doc_id"]][s["start"]:s["end"]])) for s in r["spans"]) == r["n_hit"]
    assert decontamination.find_contamination(nothing, benchmark).collect() == []
    assert all(r["n_hit"] == 0 for r in decontamination.find_contamination(docs, benchmark.limit(0)).collect())


def test_repeated_passages_go_once(spark, nothing):
    passage = "\n".join(f"line {i} of a passage" for i in range(12))
    rows = [(1, passage), (2, f"own words\n{passage}\nmore"), (3, None), (4, ""), (5, "line 1 of a passage"), (1, passage)]
    docs = spark.createDataFrame([(i, t, "chunks", 0) for i, t in rows], "doc_id long, text string, lines string, _id int")
    got = line_chunks.remove_repeated_passages(docs)
    assert got.columns == docs.columns
    left = [(r["doc_id"], r["text"]) for r in got.collect()]
    assert sorted(left, key=str)[0:2] == [(1, passage)] * 2 and {(3, None), (4, ""), (5, rows[4][1])} < set(left)
    short = dict(left)[2].split("\n")
    assert short[0] == "own words" and short[-1] == "more" and len(short) <= 8
    assert line_chunks.remove_repeated_passages(nothing).collect() == []


def test_short_passages_between_other_lines_go_whole(spark):
    """Invented lines: each passage of 2 to 5 lines stands in two texts, with other lines around it."""
    rows, expected = [], {}
    for k in range(40):
        passage = [f"passage {k} line {i}" for i in range(2 + k % 4)]
        for copy in (0, 1):
            around = [f"text {k} {copy} line {i}" for i in range(4)]
            rows.append((2 * k + copy, "\n".join([*around[:2], *passage, *around[2:]])))
            expected[2 * k + copy] = "\n".join(around) if copy else rows[-1][1]
    assert dict(line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == expected


def test_single_lines_blank_lines_and_overlapping_copies(spark):
    texts = {1: ("one\n\ntwo\nthree", "one\n\ntwo\nthree"), 2: ("a\none\n\nb\n", "a\none\n\nb\n"), 3: ("c\n\none\ntwo \n\n\nd\n", "c\n\nd\n"),
             4: ("x\nx\nx\nx\nx", "x\nx"), 5: ("y\ny\ny", "y\ny\ny"), 6: ("one\ntwo", ""), None: ("n\nm\nn\nm", "n\nm")}
    docs = spark.createDataFrame([(i, text) for i, (text, _) in texts.items()], "doc_id long, text string")
    assert dict(line_chunks.remove_repeated_passages(docs).collect()) == {i: left for i, (_, left) in texts.items()}


def test_unlike_chunks_with_one_digest_both_stay(spark):
    """The digest 7 stands for two passages here, as if their hashes had met."""
    rows = [((1, 0), "a\nb\nc", [(1, 2, 7, False)]), ((2, 0), "x\na\nb", [(2, 2, 7, True)]), ((3, 0), "y\nz", [(1, 2, 7, True)]),
            ((4, 0), "y\nz", [(1, 2, 7, True)]), ((5, 0), "no marks", None)]
    marked = spark.createDataFrame(rows, "row struct<id: long, digest: long>, text string, "
                                         "marks array<struct<first: int, size: int, digest: long, goes: boolean>>")
    assert [(r["row"]["id"], r["stays"]) for r in line_chunks.unlike_chunks(marked).collect()] == [(3, [1])]


def test_copies_with_unlike_metadata_share_a_shard(spark):
    rows = [(i, f"text {i % 2000}", "en" if i % 3 else None) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = kd_shards.kd_tree_shards(docs, {"language": kd_shards.text_coordinate(F.col("lang"))}, shards=4)
    assert {r["n"] for r in got.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).collect()} == {1}


def test_shards_are_even_and_slots_gapless(spark, docs, nothing):
    many = docs.where("length(text) < 3000 OR text IS NULL").withColumn("doc_id", F.explode(F.expr("sequence(doc_id, doc_id + 4000, 100)")))
    size = {"size": F.octet_length("text"), "n": F.col("n")}
    got = kd_shards.kd_tree_shards(many, size, shards=7).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(got) == many.count() and len(sums) == 7 and sums.max() < 1.1 * sums.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert Counter(zip(got["doc_id"], got["text_crc32"])) == Counter((i, zlib.crc32(t.encode())) for i, t in texts_of(many))
    assert kd_shards.kd_tree_shards(nothing, size, shards=4).collect() == []
    assert {r["shard"] for r in kd_shards.kd_tree_shards(many, size, target_bytes=10**9).collect()} == {0}


def test_packed_ids_and_mixture(docs, nothing):
    path = queries.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((i, (*tokenizer.encode(t, add_special_tokens=False).ids, 1)) for i, t in texts_of(docs))
    got = packing.pack_documents(docs.withColumn("doc_id", F.col("doc_id")), path).toPandas()
    ids = {(r.sequence_id, r.offset): np.frombuffer(r.ids, "<u4") for r in got.itertuples()}
    assert all(len(ids[r.sequence_id, r.offset]) == r.length for r in got.itertuples())
    whole = Counter()
    for doc, pieces in got.groupby("doc_id"):
        copies = (pieces["start"] == 0).sum()
        joined = [ids[r.sequence_id, r.offset] for r in pieces.drop_duplicates("start").sort_values("start").itertuples()] if copies == 1 else None
        if joined:
            whole[doc, tuple(np.concatenate(joined).tolist())] += 1
        else:
            assert pieces["length"].sum() == copies * pieces["doc_tokens"].iloc[0]
    assert whole == Counter({k: n for k, n in expected.items() if n == 1})
    windows = got.groupby("sequence_id")["length"].sum()
    assert (windows.iloc[:-1] == packing.WINDOW_TOKENS).all() and windows.iloc[-1] <= packing.WINDOW_TOKENS
    got = got.sort_values(["sequence_id", "offset"])
    assert ((got["offset"] + got["length"]).groupby(got["sequence_id"]).shift(fill_value=0) == got["offset"]).all()
    assert packing.pack_documents(nothing, path).collect() == []
    with pytest.raises(ValueError, match="s1"):
        packing.pack_documents(docs, path, shares={"": 1, "s0": 1, "s2": 2})


def test_strings_of_special_tokens_become_these_tokens():
    path = queries.tokenizer_path()
    tokenizer, by_word = Tokenizer.from_file(path), WordTokenizer(path)
    for text in ["ba ce<|endoftext|>di fo", "<|startoftext|>", "<|EndOfText|> ba", "Ba, ce."]:
        assert np.frombuffer(by_word.encode(text), by_word.width).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    """Invented texts, with the cache of words starting afresh several times."""
    monkeypatch.setattr("roadgrid.llm.tokens.LEARNED_TEXT", 2000)
    monkeypatch.setattr("roadgrid.llm.tokens.CACHED_WORDS", 150)
    path = queries.tokenizer_path()
    tokenizer, by_word = Tokenizer.from_file(path), WordTokenizer(path)
    texts = [prose(i, 50) + ["", ".", "?!", " 12,5% d'é", " <|endoftext|>", " a\x1cb"][i % 6] for i in range(60)] + ["...", "", None, "É, \n"]
    calls = []
    learn = by_word._learn
    by_word._learn = lambda new: calls.append(len(new)) or learn(new)
    assert [np.frombuffer(i, by_word.width).tolist() for i in by_word.encode_all(texts)] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert 2 < len(calls) < len(texts) / 2


def test_every_window_has_the_target_mixture(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], 700) for i in range(400)], "row long, source string, n long")
    places = packing.schedule(rows, {"a": 3, "b": 1}).join(rows, "row").toPandas().sort_values(["sequence_id", "offset"])
    served = places["length"].where(places["source"] == "a", 0).cumsum()
    total = places["length"].cumsum()
    until = served < 200 * 700 - packing.SEGMENT_TOKENS  # from then on, the first source has run out
    assert (served - 0.75 * total)[until].abs().max() <= packing.SEGMENT_TOKENS


def test_languages_told_apart(spark, nothing):
    sounds = {"aa": "ba ce di fo gu", "bb": "tru sle vni ozh kri", "cc": "ua oei iya auo eeu"}
    rows = [(k, prose(f"{lang}{k}", 30, s.split()), lang, None, k, 0) for lang, s in sounds.items() for k in range(40)]
    data = spark.createDataFrame(rows, SCHEMA)
    filters = language.learn_filters(data.where("n = 0 AND doc_id < 20"))
    odd = spark.createDataFrame([(100, None), (101, ""), (102, "12 -- !"), (103, "Bace")], "doc_id long, text string")
    test = data.where("doc_id >= 20")
    right = Counter((r["doc_id"], r["lang"]) for r in test.collect())
    assert Counter((r["doc_id"], r["lang_pred"]) for r in language.identify_languages(test, filters).collect()) == right
    assert [tuple(r)[1] for r in language.identify_languages(odd, filters).orderBy("doc_id").collect()] == ["und"] * 3 + ["aa"]
    untaught = language.learn_filters(nothing)
    assert {r["lang_pred"] for r in language.identify_languages(test, untaught).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, nothing):
    """The insults are made-up words."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randint(0, 60), rng.choice(["grozzler", "you snarkwit", "vlumpf!"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data.where("doc_id < 300"))
    got = toxicity.score_toxicity(data.where("doc_id >= 300"), model).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in got) >= 98
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(r["score"] < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    unlabelled = toxicity.fit_toxicity(nothing.withColumn("toxic", F.lit(None).cast("int")))
    assert [r["score"] for r in toxicity.score_toxicity(odd, unlabelled).collect()] == [0.0, 0.0]


def test_page_text_without_template(spark):
    pages = [(i, f"https://site.example/{i}", f"<html><head><title>T</title></head><body><nav><a>{i}</a></nav><div>Join our club</div>"
              f"<div class='story'>Text {i} <b>b</b>old &amp; <p>more {i}<script>var t='</p>'</script></div><div class=ad>Buy {i}") for i in range(8)]
    odd = [(20, None, None), (21, "x", ""), (22, "x", "1 < 2 &lt; 3"), (23, "x", "<article><h1>Head</h1><p>One<br>two<p>three</article><p>rest"),
           (24, "x", "<div><p>cut <a hre"), (24, "x", "<div><p>cut <a hre")]
    got = html_text.extract_main_text(spark.createDataFrame(pages + odd, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in got) == [(i, f"Text {i} bold & more {i}") for i in range(8)] \
        + [(20, ""), (21, ""), (22, "1 < 2 < 3"), (23, "Head One two three"), (24, "cut"), (24, "cut")]


@pytest.mark.parametrize("start", ['<article class="post no-sidebar">', '<main class="content has-sidebar">',
                                   '<article class="post category-social">', '<div class="layout-no-sidebar">'])
def test_class_names_that_only_mention_a_sidebar_keep_their_text(start):
    tag = start[1:].split()[0]
    page = f'<nav>Menu</nav>{start}<p>Text</p><div class="big ad">Buy</div></{tag}><div class="comments"><article>No</article></div>'
    assert html_text.main_text(page) == "Text"


def test_stray_end_tags_are_read_in_linear_time():
    started = time.monotonic()
    assert html_text.main_text("<div>" * 100_000 + "</b>" * 300_000 + "end") == "end"
    assert time.monotonic() - started < 30


def test_queries_return_a_row_for_each_document(spark, small_dir):
    n = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
    for query in (queries.document_shards, queries.repetition_verdicts, queries.documents_without_repeated_passages,
                  queries.benchmark_contamination, queries.document_languages):
        assert query(spark, small_dir).count() == n
