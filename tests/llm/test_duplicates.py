"""Similar documents, repeated passages and benchmark leaks against plain Python."""

from __future__ import annotations

import random
import re

import pytest

from forgeline.llm import jaccard_join
from forgeline.llm.decontaminate import covered_words, drop_contaminated, find_contaminated
from forgeline.llm.jaccard_join import keep_one_of_each, link_similar
from forgeline.llm.sentence_spans import drop_repeated_spans
from forgeline.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, class string, n string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets, root = {d: shingles(t) for d, t, *_ in rows}, {d: d for d, *_ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if b < a and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {(d, len(sets[d]), root[d]) for d in sets}


@pytest.fixture(scope="module")
def similar_rows():
    pick, rows = random.Random(5), []
    for _ in range(12):
        base = [str(pick.randrange(500)) for _ in range(pick.choice([3, 20, 80]))]
        for _ in range(pick.choice([1, 3, 12])):
            words = list(base)
            for _ in range(pick.randrange(4)):
                words[pick.randrange(len(words))] = str(pick.random())
            rows.append((len(rows), " ".join(words[:int(len(words) * pick.uniform(0.8, 1)) + 1]), "x", "y"))
    return rows + [(len(rows) + k, t, None, None) for k, t in enumerate([None, "", " \n", "Aa b", "aA b"])]


def test_components_match_all_pairs(spark, similar_rows):
    found = link_similar(spark.createDataFrame(similar_rows, SCHEMA))
    assert set(map(tuple, found.collect())) == components(similar_rows)


def test_members_too_different_to_link_are_not_compared(spark, monkeypatch):
    """Each short text lacks more of the long ones than a link allows, though they share most shingles."""
    words = [f"w{k}" for k in range(104)]  # made-up words
    changed = lambda n, at, k: " ".join([*words[:at], f"own{k}", *words[at + 1:n]])
    texts = [changed(104, 95, k) for k in range(20)] + [changed(84, 40, k) for k in range(20, 40)]
    compared, likely = [], jaccard_join._likely

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return likely(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_likely", counted)
    found = link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(k, k // 20 * 20) for k in range(40)}
    assert compared[-1] <= 20 * 19 / 2  # none of a short and a long text


def test_one_of_each_group_stays(spark, similar_rows):
    docs = spark.createDataFrame(similar_rows + similar_rows[:2] + [(None, "no id", "", "")], SCHEMA)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    want = sorted({c for _, _, c in components(similar_rows)})
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == want
    assert kept.where("doc_id is null").count() == 1
    assert link_similar(docs.limit(0)).count() == 0


def test_reordered_passages_are_covered(spark):
    item = "one two three four five six. Seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"Intro words. {item[29:].upper()} - and then {item[:28]}!", "", ""),
                                  (2, "one two three and other words four five six seven", "", ""),
                                  (3, None, "", ""), (None, item, "", "")], SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["covered"]) for r in find_contaminated(docs, benchmark).collect()} == {
        (1, 7, 12), (None, 7, 12)}
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()) == [2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4


def test_stretches_do_not_overlap():
    words = lambda text: word_hashes(text.encode())
    assert covered_words(words("a b c d e f"), words("a b c d e a b c d e")) == 5
    assert covered_words(words("a b c d e x a b c d e"), words("a b c d e a b c d e")) == 10


def test_later_passages_are_removed(spark):
    passage = "This passage has quite a few words in it. It goes on for another sentence. And one more sentence of that kind ends it."
    docs = spark.createDataFrame([(1, f"Start here. {passage} End.", "", ""), (2, f"Other text. {passage} More text.", "", ""),
                                  (3, "It stands alone. Nothing is repeated in this one at all.", "", ""),
                                  (4, None, "", ""), (5, passage, "", ""), (None, passage, "", "")], SCHEMA)
    found = {r["doc_id"]: (r["text"].split(), r["first_doc_ids"]) for r in drop_repeated_spans(docs).collect()}
    assert found == {2: (["Other", "text.", "More", "text."], [1]), 5: ([], [1])}


def test_passages_within_sentences_are_removed(spark):
    pick = random.Random(3)
    words = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]  # made-up words
    one = words(70)  # part of one long sentence
    between = [*words(20), "end.", *words(15), "end.", *words(20)]  # one full sentence between two cut ones
    short, periodic = " ".join(words(15)), " ".join(["ha"] * 80)
    texts = [[*words(30), *one, *words(30)], [*words(9), *between, *words(9)], [short],
             [*words(25), *one, *words(40)], [*words(14), *between, *words(14)], [short], [periodic]]
    docs = spark.createDataFrame([(k, " ".join(t), "", "") for k, t in enumerate(texts)], SCHEMA)
    left = {r["doc_id"]: r["text"].split() for r in drop_repeated_spans(docs).collect()}
    assert set(left) == {3, 4, 5, 6}
    assert left[5] == [] and len(left[6]) == 25
    for k, passage in ((3, one), (4, between)):
        start = texts[k].index(passage[0])
        own = texts[k][:start] + texts[k][start + len(passage):]
        assert left[k][:start] == own[:start] and left[k][start - len(own):] == own[start:]
        assert len(left[k]) - len(own) <= 12
