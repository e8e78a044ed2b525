"""Merkle proofs, repeated runs and nearest vectors against plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from forgeline.llm.merkle_manifest import FIELDS, merkle_proofs
from forgeline.llm.periodic_runs import find_runs, periodic_runs
from forgeline.llm.vector_search import nearest_vectors


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root and proofs of a list of digests."""
    proofs, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                step = "".join(nodes[run[0]:at]), "".join(nodes[at + 1:run[-1] + 1])
                for owner in owners[at]:
                    proofs[owner].append(step)
        owners = [[o for at in run for o in owners[at]] for run in runs]
        nodes = [sha("".join(nodes[run[0]:run[-1] + 1])) for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def documents():
    """Languages of 1, 8, 9, 70 and 1,200 rows, and some without one."""
    sizes = {"de": 1, "en": 1200, "fr": 9, "ä": 70, "": 8, None: 3}
    rows = [(lang, k) for lang, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    return [(d, f"s{k % 3}" if k % 4 else None, lang, k if k % 5 else None, [f"Text {k}\n", "", None, "Ünicode"][k % 4])
            for d, (lang, k) in enumerate(rows)]


def test_proofs_match_a_plain_tree(spark, documents):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(documents, schema).selectExpr("*", "if(doc_id % 7 = 0, 'changed', text) arrived",
                                                               "1 AS tree", "'x' AS digest", "2 AS place")
    found = {r.doc_id: r for r in merkle_proofs(docs, {"text": "arrived"}).collect()}
    langs = {}
    for row in documents:
        langs.setdefault(row[2], []).append((row[0], leaf(row)))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    lower = {lang: tree([d for _, d in sorted(langs[lang])]) for lang in order}
    root, upper = tree([lower[lang][0] for lang in order])
    assert len(found) == len(documents)
    for lang, above in zip(order, upper, strict=True):
        for (doc_id, digest), proof in zip(sorted(langs[lang]), lower[lang][1], strict=True):
            row = found[doc_id]
            assert (row.leaf, row.subroot, row.root) == (digest, lower[lang][0], root)
            assert [tuple(s) for s in row.proof] == proof + above
            assert row.verified == (row.folded_root == root) == (doc_id % 7 != 0)


def test_manifest_of_few_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    empty = spark.createDataFrame([], schema)
    assert merkle_proofs(empty).count() == 0
    alone = merkle_proofs(spark.createDataFrame([(None,) * 5], schema)).first()
    assert alone.leaf == alone.subroot == alone.root == leaf([None] * len(FIELDS)) and not alone.proof
    twice = merkle_proofs(spark.createDataFrame([(1, "a", "en", 2, "b")] * 2, schema)).collect()
    assert len(twice) == 2 and all(r.verified for r in twice) and twice[0].proof != twice[1].proof


def plain_runs(words, shortest):
    """Every run by trying all periods, smallest first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at - start + q >= max(shortest, 2 * q):
                found.setdefault((start, at - start + q), q)
            at += at == start
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_match_all_periods():
    pick = random.Random(3)
    for _ in range(3000):
        letters, size, shortest = pick.choice([1, 2, 2, 3]), pick.randrange(70), pick.choice([1, 2, 12])
        words = [pick.randrange(letters) for _ in range(size)]
        if size > 4 and pick.random() < 0.5:
            words = (words[:pick.randrange(1, size)] * size)[:size]
            words[pick.randrange(size)] = 9
        found = [(s, q, n) for s, n, q in find_runs(np.array(words, np.int64), shortest).tolist()]
        assert found == plain_runs(words, shortest)


def test_one_word_a_hundred_thousand_times():
    assert find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]


def test_texts_collapse_to_one_period(spark):
    loop = "\tso  it\ngoes " * 5
    rows = [(1, "He said" + loop + "end", "x"), (2, None, "x"), (3, " \n", None), (4, loop.upper() + loop, "x"),
            (5, "a b c", "x"), (5, "a b c", "x"), (None, "é " * 12, "x")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [(2, 15, 3)], "He said so it goes end"), (2, [], ""), (3, [], ""),
        (4, [(0, 15, 3), (15, 15, 3)], "SO IT GOES so it goes"), (5, [], "a b c"), (5, [], "a b c"),
        (None, [(0, 12, 1)], "é")]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def nearest(rows, asked, k):
    """Scores of all pairs; missing components count as zero."""
    whole = {}
    clean = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for i, v in clean:
        if i in asked:
            scores = [(-sum(a * b for a, b in zip(v, w)), j) for j, w in clean if j != i]
            whole[i] = [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(r for found in whole.values() for r in found)


def test_neighbours_match_all_pairs(spark):
    pick = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(pick.normal(0, 1, (3000, 6)).round(1))]
    rows += [(3000 + i, [1.0] * 6) for i in range(1500)]  # one vector very often
    rows += [(5000, None), (5001, [None] * 6), (5002, [float("nan")] * 6), (5003, [float("inf")] * 6), (5004, []),
             (5005, [2.0, 1.0]), (5006, [9000.0] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' id", "1 shard")
    asked = [0, 7, 3001, 5001, 5004, 5005, 5006]
    found = nearest_vectors(table, table.where(f"vec_id in {tuple(asked)}"), 7)
    assert sorted(map(tuple, found.collect())) == nearest(rows, asked, 7)


def test_few_or_no_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert list(map(tuple, nearest_vectors(table, table.where("vec_id = 0")).collect())) == [(0, 1, 1, 2 * 1024 ** 2)]
    assert nearest_vectors(table.limit(0), table).count() == 0
    assert nearest_vectors(table, table.limit(0)).count() == 0
