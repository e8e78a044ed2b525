"""Token counts, packing and token files against the tokenizer itself."""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from forgeline.llm.packing import pack_documents, plan_sequences
from forgeline.llm.range_coder import decode_block, encode_block
from forgeline.llm.token_counts import token_counts
from forgeline.llm.token_files import read_token_files, write_token_files
from forgeline.llm.tokens import TextEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, n_tokens string, part string"
TEXTS = [None, "", "  \n", "Hello world, it's 12 o'clock\n\n  x", "a<|endoftext|>b", "日本語 ½ — ‘q’", "word " * 3000,
         "the same", "the same"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "", ""), (3, TEXTS[3], "", "")]
    return spark.createDataFrame(rows, SCHEMA)


@functools.cache
def tokenizer():
    return Tokenizer.from_str(tokenizer_json())


def ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def crc(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_counts_match_the_tokenizer(docs):
    found = sorted(map(tuple, token_counts(docs).collect()), key=str)
    want = [(r["doc_id"], len((r["text"] or "").encode()), len(ids(r["text"])), len(ids(r["text"])) > 512)
            for r in docs.collect()]
    assert found == sorted(want, key=str)
    assert token_counts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 65, 5000])
@pytest.mark.parametrize("bound", [1, 2, 50257])
def test_blocks_decode_to_the_same_ids(n, bound):
    values = np.random.default_rng(n).integers(0, bound, n)
    data = encode_block(values)
    assert (decode_block(data) == values).all()
    if n > 2 and bound > 2:
        with pytest.raises(ValueError):
            decode_block(data[:40] + bytes([data[40] ^ 1]) + data[41:])


def test_files_hold_all_ids_in_order(spark, docs, tmp_path):
    write_token_files(docs, str(tmp_path / "ids"))
    found = sorted(map(tuple, read_token_files(spark, str(tmp_path / "ids")).collect()), key=lambda r: r[1])
    want, start = [], 0
    for row in docs.orderBy("doc_id", "text").collect():
        own = [*ids(row["text"]), 2]
        want.append((row["doc_id"], start, len(own), crc(own)))
        start += len(own)
    assert found == want


def test_ids_are_right_when_no_more_pre_tokens_can_be_kept():
    texts = TextEncoder(tokenizer_json(), entries=3)
    for _ in range(2):
        for text in TEXTS:
            assert texts.ids(text) == np.array(ids(text), "<u4").tobytes()
            assert texts.count(text) == len(ids(text))
    assert len(texts._bytes) == len(texts._lengths) == 3


def test_texts_encoded_together_get_the_ids_of_each():
    texts, rng = TextEncoder(tokenizer_json()), np.random.default_rng(2)
    letters = list("   \n\t\xa0''strevemlldxé×½ª19!€‐") + ["日", "\0", "<|endoftext|>"]
    odds = np.array([4.0] * (len(letters) - 3) + [0.1] * 3)
    made = ["".join(rng.choice(letters, n, p=odds / odds.sum())) for n in rng.integers(0, 14, 5000)]
    for some in (TEXTS, made, [None], []):
        assert list(texts.ids_of_all(some)) == [np.array(ids(text), "<u4").tobytes() for text in some]


def test_each_different_pre_token_is_looked_up_once_for_many_texts():
    texts, asked = TextEncoder(tokenizer_json()), []
    keep = texts._bytes
    texts._bytes = type("Asked", (), {"__getitem__": lambda _, piece: asked.append(piece) or keep[piece]})()
    assert len(list(texts.ids_of_all(["one two two", " two one", None] * 50))) == 150
    assert sorted(asked) == [" one", " two", "one"]


def test_pieces_fill_sequences_without_gaps(docs):
    rows = pack_documents(docs, 64).collect()
    for key in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == key), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    whole = [*ids(TEXTS[6]), 2]
    pieces = sorted((r for r in rows if r["doc_id"] == 6), key=lambda r: r["piece"])
    assert [r["length"] for r in pieces[1:]] == [64] * (len(pieces) - 1)
    assert [r["ids_crc32"] for r in pieces] == [crc(whole[r["start"]:r["start"] + r["length"]]) for r in pieces]
    assert sum(r["length"] for r in pieces) == len(whole)
    assert pack_documents(docs.limit(0), 64).count() == 0


def test_plan_is_near_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 1025, 50_000)
    plan = plan_sequences(np.bincount(lengths, minlength=1025))
    assert sum(n * copies * times for uses, times in plan for n, copies in uses.items()) == lengths.sum()
    assert sum(times for _, times in plan) < 1.01 * lengths.sum() / 1024


def test_few_lengths_are_combined_well():
    counts = np.zeros(1025, np.int64)
    counts[[700, 324, 224, 100, 400]] = 1000, 1000, 1000, 1000, 2000
    plan, placed = plan_sequences(counts), np.zeros(1025, np.int64)
    for uses, times in plan:
        assert sum(n * copies for n, copies in uses.items()) <= 1024
        for n, copies in uses.items():
            placed[n] += copies * times
    assert (placed == counts).all()
    assert sum(times for _, times in plan) <= 2100
