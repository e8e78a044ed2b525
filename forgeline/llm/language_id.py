"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Training documents per language; the model is broadcast, the sample is not.
SAMPLE = 3_000
#: Hash slots of the n-grams (columns of the log-probability matrix).
SLOTS = 1 << 16
ORDERS = (1, 2, 3)
#: Characters scored at a time; longer texts are scored in several strides.
STRIDE = 1 << 20
UNKNOWN = "und"


def gram_slots(text: str) -> Iterator[np.ndarray]:
    """Hash slots of all character n-grams of a whole text, in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    overlap = max(ORDERS) - 1
    for at in range(0, max(1, len(codes) - overlap), STRIDE):
        part = codes[at:at + STRIDE + overlap]
        for n in ORDERS:
            count = min(STRIDE, len(part) - n + 1)
            if count <= 0:
                continue
            mixed = np.full(count, n, np.uint64)
            for k in range(n):
                mixed = (mixed ^ part[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            yield (mixed & np.uint64(SLOTS - 1)).astype(np.int64)


def gram_counts(text: str) -> np.ndarray:
    return sum((np.bincount(slots, minlength=SLOTS) for slots in gram_slots(text)),
               np.zeros(SLOTS, np.int64))


def train_language_model(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per slot, from columns doc_id, text and lang.

    Each language gives about ``sample`` documents, chosen by a hash of their
    doc_ids.  Every worker sums the n-grams of its share.
    """
    known = labelled.where("text is not null and lang is not null")
    # One row per language.
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.where(place < share[F.col("lang")] if sizes else F.lit(False)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                totals[lang] = totals.get(lang, 0) + gram_counts(text.as_py())
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()),
                                   "slot": pa.array(used), "n": pa.array(total[used])})

    # One row for each language and slot at most.
    rows = (chosen.mapInArrow(count, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("ns"))
            .orderBy("lang").collect())
    counts = np.full((len(rows), SLOTS), 0.5)
    for row, (_, slots, ns) in zip(counts, rows, strict=True):
        row[slots] += ns
    return [r["lang"] for r in rows], np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score.

    ``score`` is the share that the chosen language gets when the evidence is
    averaged per n-gram of a word-long stretch, so long texts do not all score
    1.  Texts that are null or hold no letter get ``und`` and score 0, as does
    every text if no language was learned.  Repeated rows and rows without a
    doc_id are scored each on their own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, logs = shared.value
        for batch in batches:
            found = []
            for text, letters in zip(batch["text"], batch["letters"].to_pylist(), strict=True):
                if not letters or not langs:
                    found.append((UNKNOWN, 0.0))
                    continue
                counts = gram_counts(text.as_py())
                used = np.flatnonzero(counts)
                sums = logs[:, used] @ counts[used].astype(np.float32)
                odds = np.exp((sums - sums.max()) * min(1.0, 24 / counts[used].sum()))
                found.append((langs[int(sums.argmax())], float(odds.max() / odds.sum())))
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(scores, pa.float64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(score, "doc_id long, lang_pred string, score double")
