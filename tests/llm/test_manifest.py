"""The hash tree against a plain one, on small invented rows."""

import hashlib
from collections import defaultdict

import pytest

from roadgrid.llm.manifest import row_digest, verify_rows

SCHEMA = "doc_id long, text string, source string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the runs and slots on its way up."""
    ways, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for slot, (_, below) in enumerate(run):
                for leaf in below:
                    ways[leaf].append((slot, [d for d, _ in run]))
            above.append((sha(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], ways


def plain_results(rows):
    groups = defaultdict(list)
    for source, key, leaf, received in rows:
        groups[source].append((key is not None, key or 0, leaf, received))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sorted(groups[s])]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    out = []
    for top, source in zip(tops, order):
        for (known, key, leaf, folded), way in zip(sorted(groups[source]), trees[source][1]):
            siblings = []
            for slot, run in way + top:
                siblings += run[:slot] + run[slot + 1:]
                folded = sha(*run[:slot], folded, *run[slot + 1:])
            out.append((key if known else None, leaf, trees[source][0], root, sha(*siblings), folded, folded == root))
    return sorted(out, key=repr)


def digests(rows, changed):
    docs = rows.withColumn("leaf", row_digest("doc_id", "source", "text"))
    return docs.selectExpr("*", f"CASE WHEN {changed} THEN sha2(text, 256) ELSE leaf END AS received")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "": 1, "é": 600}, {"a": 2}, {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_roots_proofs_and_folds_equal_a_plain_tree(spark, sizes):
    rows = [(n * 7 % 10007, f"text {n}" if n % 5 else None, s, "clash") for s, size in sizes.items() for n in range(size)]
    rows += rows[:3] + [(None, "no id", next(iter(sizes)), None)] if len(rows) > 20 else []
    docs = digests(spark.createDataFrame(rows, SCHEMA).repartition(4), "doc_id % 3 = 0 AND text IS NOT NULL")
    got = verify_rows(docs)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    expected = plain_results([tuple(r) for r in docs.select("source", "doc_id", "leaf", "received").collect()])
    assert sorted(map(tuple, got.collect()), key=repr) == expected


def test_digest_of_a_row_keeps_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 1), (None, "é", None), ("", "-", None)], "a string, b string, n long")
    got = [r[0] for r in rows.select(row_digest("a", "b", "n")).collect()]
    assert got == [sha("2:ab1:c1:1"), sha("1:a2:bc1:1"), sha("-2:é-"), sha("0:1:--")]


def test_no_rows(spark):
    assert verify_rows(digests(spark.createDataFrame([], SCHEMA), "false")).collect() == []
