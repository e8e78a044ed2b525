"""Removing passages that repeat earlier text, by runs of sentences and of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.shingles import stretch_hashes, word_places

#: Sentences and words that a run of sentences has at least.
RUN_SENTENCES = 2
RUN_WORDS = 12
#: Words of a run that starts and ends anywhere.
PHRASE_WORDS = 25
#: Words on either side that a word's hash is compared with to start such a run.
REACH = 2
#: Bytes of text that are searched at once; a longer text is searched on its own.
BLOCK_BYTES = 1 << 18

_ENDS = np.isin(np.arange(256), list(b".!?"))


def _sentence_places(close: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest runs from and up to each sentence.

    ``close`` has the end of each sentence, ``owner`` the text of each word.
    """
    first, each = np.concatenate(([0], close[:-1])), np.arange(len(close))
    text = owner[first]
    more = np.minimum(RUN_SENTENCES, np.bincount(text)[text]) - 1
    until = np.maximum(each + more, np.searchsorted(close, first + RUN_WORDS))
    since = np.minimum(each - more, np.searchsorted(first, close - RUN_WORDS, "right") - 1)
    ahead = np.flatnonzero(until < len(close))
    ahead = ahead[text[until[ahead]] == text[ahead]]
    back = np.flatnonzero(since >= 0)
    back = back[text[since[back]] == text[back]]
    return np.concatenate((first[ahead], first[since[back]])), np.concatenate((close[until[ahead]], close[back]))


def _phrase_starts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words whose hash is the lowest around, and the first and last possible start in each text."""
    count = max(0, len(hashes) - 2 * REACH)
    low = hashes[:count]
    for k in range(1, 2 * REACH + 1):
        low = np.minimum(low, hashes[k:k + count])
    lowest = np.flatnonzero(hashes[REACH:REACH + count] == low) + REACH
    text = np.searchsorted(bounds, lowest, "right") - 1
    inside = (lowest >= bounds[text] + REACH) & (lowest + PHRASE_WORDS <= bounds[text + 1])
    whole = np.diff(bounds) >= PHRASE_WORDS
    return np.concatenate((lowest[inside], bounds[:-1][whole], bounds[1:][whole] - PHRASE_WORDS))


def passage_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash, first and last byte of each run, and whether it repeats an earlier one of its text.

    A sentence ends with a full stop, exclamation or question mark, or at a
    line break.  A run of sentences has as many as it takes to reach both
    minimums; a text of one sentence is a run if it has the words.  Runs of
    ``PHRASE_WORDS`` words start wherever the words themselves say so, for
    passages that begin or end within a sentence.  Either way equal passages
    have equal runs wherever they stand.
    """
    joined = b"\n".join(texts)
    starts, ends, hashes = word_places(joined)
    if not len(starts):
        return starts, hashes, starts, ends, np.zeros(0, bool)
    at = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, at)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    data = np.frombuffer(joined, np.uint8)
    breaks = np.flatnonzero(data == 10)
    last = _ENDS[data[ends - 1]]
    last[np.searchsorted(starts, breaks) - 1] = True  # breaks before the first word mark the last one, an end anyway
    last[-1] = True
    first, final = _sentence_places(np.flatnonzero(last) + 1, owner)
    phrases, size = _phrase_starts(hashes, bounds), len(hashes) + 1
    first, final = np.divmod(np.unique(np.concatenate((first * size + final, phrases * (size + 1) + PHRASE_WORDS))),
                             size)
    text, found = owner[first], stretch_hashes(hashes, first, final)
    _, earliest, same = np.unique(found + text.astype(np.uint64), return_index=True, return_inverse=True)
    return text, found, starts[first] - at[text], ends[final - 1] - at[text], first >= final[earliest[same]]


def _blocks(doc_ids: list[int], texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Documents in blocks of bounded size."""
    start, size, block = 0, 0, []
    for k, text in enumerate(texts):
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES or k == len(texts) - 1:
            yield np.array(doc_ids[start:k + 1], np.int64), block
            start, size, block = k + 1, 0, []


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Runs that stand earlier in the corpus: doc_id, start and end (bytes), first_doc_id.

    The first occurrence is the one with the smallest doc_id and place.  An
    occurrence that overlaps the first one isn't a repeat.  Rows that share a
    doc_id are one document and not compared with each other; rows without one
    are left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in _blocks(batch["doc_id"].to_pylist(), batch["text"]):
                text, hashes, starts, ends, again = passage_runs(texts)
                yield pa.record_batch({"run": pa.array(hashes.view(np.int64)), "doc_id": pa.array(doc_ids[text]),
                                       "start": pa.array(starts.astype(np.int32)),
                                       "end": pa.array(ends.astype(np.int32)), "again": pa.array(again)})

    runs = (docs.where("doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(read, "run long, doc_id long, start int, end int, again boolean")
            # Filters that the join would add to one side only are there from the start,
            # so that the count and the join read the same shuffle.
            .where("run is not null and doc_id is not null").repartition("run"))
    place = F.struct("doc_id", "start", "end", "again")  # all columns, for the same reason
    known = (runs.groupBy("run").agg(F.min(place)["doc_id"].alias("first_doc_id"), F.count("*").alias("n"))
             .where("n > 1").select("run", "first_doc_id"))
    return (runs.join(known, "run").where("again or doc_id != first_doc_id")
            .select("doc_id", "start", "end", "first_doc_id"))


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """Documents that repeat earlier text, without it: doc_id, text, removed, first_doc_ids.

    Every run whose first occurrence is elsewhere is removed.  Of a passage
    that begins or ends within a sentence, a few words can stay at that edge.
    ``removed`` counts the bytes and ``first_doc_ids`` names the documents that
    keep the passages.  Documents that stay as they
    are aren't returned.  A text of which nothing is left becomes empty.  Other
    columns are ignored.
    """
    spans = (repeated_spans(docs).groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                  F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                text, kept, at = text.as_py() or b"", [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    kept.append(text[at:max(at, start)])
                    at = max(at, end)
                texts.append(b"".join([*kept, text[at:]]))
                removed.append(len(text) - len(texts[-1]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
                                   "removed": pa.array(removed, pa.int64()), "first_doc_ids": batch["first_doc_ids"]})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .join(spans, "doc_id").mapInArrow(cut, "doc_id long, text string, removed long, first_doc_ids array<long>"))
