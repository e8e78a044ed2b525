"""Finding and removing documents that hold benchmark passages, also in other order.

Greedy string tiling covers a benchmark item with the longest stretches it
shares with a document, none of which overlap.  How much of the item is covered
does not depend on the order of the stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.corpus import gives_back_memory
from forgeline.llm.shingles import runs, word_hashes

#: Words of the shortest stretch that counts.
LEAST_MATCH = 5
#: Share of an item's words that must be covered.
COVERAGE = 0.5
#: Bytes of benchmark text that are broadcast at once; more is taken in blocks.
BLOCK_BYTES = 16 << 20

_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))

Index = tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]  # seeds, their items, items


def _words(text: bytes | None) -> np.ndarray:
    """Hashes of the words without punctuation and case."""
    return word_hashes((text or b"").translate(_PLAIN))


def _shared(doc: np.ndarray, item: np.ndarray, free_doc: np.ndarray, free_item: np.ndarray,
            length: int) -> list[tuple[int, int, int]]:
    """Unmarked common stretches of at least ``length`` words: size, place in doc, place in item."""
    if length > min(len(doc), len(item)):
        return []
    room = lambda free: np.convolve(free, np.ones(length, int), "valid") == length
    at_item = np.flatnonzero(room(free_item))
    hashes = runs(item, length)[at_item]
    places: dict[int, list[int]] = {}
    for place, h in zip(at_item.tolist(), hashes.tolist(), strict=True):
        places.setdefault(h, []).append(place)
    all_doc = runs(doc, length)
    found = []
    for i in np.flatnonzero(np.isin(all_doc, hashes) & room(free_doc)).tolist():
        for j in places[int(all_doc[i])]:
            if i and j and doc[i - 1] == item[j - 1] and free_doc[i - 1] and free_item[j - 1]:
                continue  # part of the stretch that starts a word earlier
            n = length
            while (i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]
                   and free_doc[i + n] and free_item[j + n]):
                n += 1
            found.append((n, i, j))
    return sorted(found, key=lambda m: (-m[0], m[1], m[2]))


def covered_words(doc: np.ndarray, item: np.ndarray, least: int = LEAST_MATCH) -> int:
    """Words of ``item`` that stretches of ``doc`` cover, longest first.

    The length searched for starts high and is halved down to ``least``, as in
    running Karp-Rabin matching; whenever longer stretches turn up, the longest
    are marked first.
    """
    free_doc, free_item = np.ones(len(doc), int), np.ones(len(item), int)
    length = max(least, len(item) // 2)
    while True:
        while found := _shared(doc, item, free_doc, free_item, length):
            marked = 0
            for n, i, j in found:
                if n < found[0][0] and marked:
                    break  # shorter ones may have been cut: search again
                if free_doc[i:i + n].all() and free_item[j:j + n].all():
                    free_doc[i:i + n] = free_item[j:j + n] = 0
                    marked += 1
        if length == least:
            return int(len(item) - free_item.sum())
        length = max(least, length // 2)


def _index(items: list[tuple[int, bytes]], least: int) -> Index:
    words = [(item_id, w) for item_id, text in items if len(w := _words(text))]
    seeds = [runs(w, least) for _, w in words]
    owner = np.repeat(np.arange(len(words)), [len(s) for s in seeds])
    seeds = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
    order = np.argsort(seeds, kind="stable")
    return seeds[order], owner[order], words


def _matches(text: bytes | None, index: Index, least: int, coverage: float) -> list[tuple[int, int, float]]:
    """Items covered by a text: item_id, covered words, share."""
    seeds, owner, items = index
    words = _words(text)
    own = np.unique(runs(words, least))
    if len(words) < least:  # it can still hold items that are as short
        own = np.unique(np.concatenate([own, *[runs(words, n) for n in range(1, least)]]))
    first, last = np.searchsorted(seeds, own, "left"), np.searchsorted(seeds, own, "right")
    hit = np.flatnonzero(last > first)
    found = []
    for k in np.unique(np.concatenate([owner[a:b] for a, b in zip(first[hit], last[hit], strict=True)] or [owner[:0]])):
        item_id, item = items[k]
        covered = covered_words(words, item, min(least, len(item)))
        if covered >= coverage * len(item):
            found.append((item_id, covered, covered / len(item)))
    return found


def _blocks(benchmark: DataFrame, least: int) -> Iterator:
    """The benchmark's seeds and items, broadcast in blocks of bounded size."""
    texts = benchmark.where("text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for k in range(count):
        block = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        items = [(r["item_id"], bytes(r["text"])) for r in block.collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(_index(items, least))


def find_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                      least: int = LEAST_MATCH) -> DataFrame:
    """Documents that cover benchmark items: doc_id, item_id, covered, coverage.

    Returns a row per document and item whose words are covered to at least
    ``coverage`` by stretches of ``least`` words or more.  Items under ``least``
    words match as a whole, and only documents that are as short: in longer
    ones such a phrase is no sign of a leak.  Texts are compared without case and punctuation.  Null or empty
    texts match nothing; repeated rows are reported each; other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def finder(index):
        @gives_back_memory
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *m) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                        for m in _matches(text.as_py(), index.value, least, coverage)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "covered", "coverage"), r, strict=True)) for r in rows],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("covered", pa.int64()),
                               ("coverage", pa.float64())]))
        return find

    found = None
    for index in _blocks(benchmark, least):
        part = texts.mapInArrow(finder(index), "doc_id long, item_id long, covered long, coverage double")
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                      least: int = LEAST_MATCH) -> DataFrame:
    """The rows of ``docs`` that :func:`find_contaminated` would not report, as they are."""

    def dropper(index):
        @gives_back_memory
        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not _matches(t.as_py().encode() if t.is_valid else None, index.value, least, coverage)
                         for t in batch["text"]]
                yield batch.filter(pa.array(clean, pa.bool_()))
        return drop

    for index in _blocks(benchmark, least):
        docs = docs.mapInArrow(dropper(index), docs.schema)
    return docs
