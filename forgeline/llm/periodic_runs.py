"""Finding stretches of text that repeat themselves, such as loops of generated or scraped text.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words, so
that equal stretches of a text have equal names.  Where a stretch occurs again
within twice its length, the distance is a possible period.  A run of period q
starts with a stretch of m words, with m < q <= 2m or m = q = 1, that occurs
again q words later while the words before the two differ.  Looking only at such
pairs finds every run at its start.

Occurrences close to each other form arithmetic progressions, in which all but
the first have the same word before them.  Pairs without a first one are
skipped, so even a text of one repeated word takes n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a run has at least.
RUN_WORDS = 12
#: Bytes of text that are searched at once; a longer text is searched on its own.
BLOCK_BYTES = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


class _Names(dict):
    """A number for every different word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _name(keys: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name equal keys alike; return all names, and places and names of the repeated ones by name and place.

    A key that occurs once gets the name -1.
    """
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=keys[order[:1]] - 1) != 0
    group = np.cumsum(new) - 1
    repeated = np.bincount(group)[group] > 1
    names = np.full(size, -1)
    names[at[order[repeated]]] = group[repeated]
    return names, at[order[repeated]], group[repeated]


def _pairs(at: np.ndarray, names: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of equal stretches that lie up to 2m apart, one of which begins a progression."""
    gap = np.diff(at, prepend=-1)
    gap[np.diff(names, prepend=-1) != 0] = 2 * m + 1
    firsts = np.flatnonzero(2 * gap > m)
    last = np.searchsorted(firsts, np.arange(len(at)), "right") - 1
    left, right = [], []
    for step in (1, -1):
        here, there = np.arange(len(at)), last + (step == -1)
        while len(here):
            here, there = here[ok := (there >= 0) & (there < len(firsts))], there[ok]
            other = firsts[there]
            near = (names[here] == names[other]) & (np.abs(at[here] - at[other]) <= 2 * m)
            here, there, other = here[near], there[near], other[near]
            left.append(np.minimum(at[here], at[other]))
            right.append(np.maximum(at[here], at[other]))
            there = there - step
    return np.concatenate(left), np.concatenate(right)


def find_runs(words: np.ndarray, shortest: int = RUN_WORDS) -> np.ndarray:
    """All runs in a sequence of numbers, as rows of start, length and smallest period, in this order.

    A run has at least ``shortest`` members and two periods, and neither
    neighbour continues it.
    """
    size, at, keys, m = len(words), np.arange(len(words)), words, 1
    levels, starts, nexts = [], [], []
    while len(at):
        names, places, groups = _name(keys, at, size)
        levels.append(names)
        if not len(places):
            break
        left, right = _pairs(places, groups, m)
        wanted = (right - left > m) | ((m == 1) & (right > left))
        starts.append(left[wanted])
        nexts.append(right[wanted])
        at = places[places + m < size]
        at = np.sort(at[names[at + m] >= 0])
        keys = names[at] * (size + 1) + names[at + m]
        m *= 2
    if not starts:
        return np.zeros((0, 3), np.int64)
    start, later = np.concatenate(starts), np.concatenate(nexts)
    begins = (start == 0) | (words[start - 1] != words[later - 1])
    start, later = start[begins], later[begins]
    period, end = later - start, later.copy()
    for k in reversed(range(len(levels))):  # what follows two equal starts, by ever shorter stretches
        names = np.append(levels[k], -1)
        ahead = np.minimum(end, size)
        same = (names[ahead] >= 0) & (names[ahead] == names[ahead - period])
        end = end + (same << k)
    length = end - start
    long = length >= np.maximum(shortest, 2 * period)
    found = np.stack((start, length, period), 1)[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)  # multiples of a period describe the same stretch
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _search(texts: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs of each text, and its words without the repetitions, joined by single spaces."""
    words, numbers, bounds = [], [], [0]
    for text in texts:
        split = text.split()  # at spaces, tabs and line breaks
        names = _Names()
        # Words of different texts have different numbers.
        numbers.append(np.fromiter(map(names.__getitem__, split), np.int64, len(split)) + bounds[-1])
        words.append(split)
        bounds.append(bounds[-1] + len(split))
    found = find_runs(np.concatenate(numbers)) if texts else np.zeros((0, 3), np.int64)
    cuts = np.searchsorted(found[:, 0], bounds)
    runs, kept = [], []
    for k, split in enumerate(words):
        own = found[cuts[k]:cuts[k + 1]] - [bounds[k], 0, 0]
        if len(own):
            covered = np.zeros(len(split) + 1, np.int64)
            np.add.at(covered, own[:, 0] + own[:, 2], 1)
            np.add.at(covered, own[:, 0] + own[:, 1], -1)
            split = [split[w] for w in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
        runs.append(own)
        kept.append(b" ".join(split))
    return runs, kept


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every whole text, and the text without the repetitions.

    Returns doc_id, runs (start, length and period in words, by start and
    period) and collapsed: the words outside all repetitions, joined by single
    spaces; of each run the first period stays.  Words end at spaces, tabs and
    line breaks and differ by case.  A null or empty text has no runs and
    collapses to an empty one.  Each row is searched on its own, so repeated rows
    and ids give equal results; an empty table gives none.  Other columns are
    ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, block = 0, 0, []
            for k, text in enumerate(batch["text"]):
                block.append(text.as_py() or b"")
                size += len(block[-1])
                if size >= BLOCK_BYTES or k == batch.num_rows - 1:
                    runs, kept = _search(block)
                    joined = np.concatenate(runs)
                    ends = np.cumsum([0, *map(len, runs)])
                    structs = pa.StructArray.from_arrays([pa.array(joined[:, c]) for c in range(3)],
                                                         ["start", "length", "period"])
                    yield pa.record_batch({
                        "doc_id": batch["doc_id"].slice(start, len(block)),
                        "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                        "collapsed": pa.array(kept, pa.binary()).cast(pa.string())})
                    start, size, block = k + 1, 0, []

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(search, f"doc_id {doc_id}, runs {RUNS}, collapsed string"))
