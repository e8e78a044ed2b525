"""Packing documents into as few fixed-length token sequences as possible.

Only lengths matter for how pieces fit together, so the problem is solved on
the histogram of lengths, which has at most ``capacity`` entries however large
the corpus is.  A configuration is a multiset of lengths that fits into one
sequence.  :func:`plan_sequences` decides how often to use which configuration;
the pieces then take their places in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.llm.corpus import gives_back_memory, stored
from forgeline.llm.tokens import END_ID, encoder, tokenizer_json

#: Pre-tokens that a worker keeps the ids of, about 25 MB.  Packing ends long jobs, whose
#: executors have little memory left; the rarer pre-tokens are encoded every time.
KEPT_PRE_TOKENS = 170_000
#: Groups that the pieces of one length are numbered in.
BUCKETS = 128
#: Pieces left to the final best-fit pass.
REST = 2_000
#: How strongly the price of a length answers to its backlog.
RATE = 1.0
#: Share by which the program's solution may exceed its lower bound and still count as settled.
GAP = 1e-3
#: Knapsack tables after which the solution is taken as it is.
TABLES = 40


def _best_fill(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: for each room, the best value and a length to put in."""
    capacity = len(price) - 1
    value, item = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = price[1:room + 1] + value[room - 1::-1]
        best = int(options.argmax())
        if options[best] > value[room - 1]:
            value[room], item[room] = options[best], best + 1
        else:
            value[room], item[room] = value[room - 1], 0
    return value, item


def _around(n: int, item: np.ndarray) -> Counter:
    """The best configuration that holds a length, from the table of :func:`_best_fill`."""
    lengths, room = Counter([n]), len(item) - 1 - n
    while room:
        if item[room]:
            lengths[int(item[room])] += 1
        room -= int(item[room]) or 1
    return lengths


def _first_solution(lengths: np.ndarray, amounts: np.ndarray,
                    capacity: int) -> tuple[list[dict[int, int]], np.ndarray]:
    """As many configurations as lengths: each takes the longest that fit, until one of them is used up."""
    left, alive, chosen, used = amounts.copy(), list(range(len(lengths))), [], []
    sizes = lengths.tolist()
    while alive:
        config, room, top = {}, capacity, len(alive)
        while top := bisect_right(alive, room, 0, top, key=sizes.__getitem__):
            top -= 1
            config[alive[top]], room = divmod(room, sizes[alive[top]])
        times, gone = min((left[k] / copies, k) for k, copies in config.items())
        for k, copies in config.items():
            left[k] = max(0.0, left[k] - copies * times)
        alive.remove(gone)
        chosen.append({sizes[k]: copies for k, copies in config.items()})
        used.append(times)
    return chosen, np.array(used)


def solve_program(counts: np.ndarray, gap: float = GAP) -> list[tuple[dict[int, int], float]]:
    """Solve the configuration linear program: configurations and how often each is used, in fractions.

    Simplex steps exchange one configuration of the solution for a better one,
    found by a knapsack over the prices that the solution gives to the lengths.
    The prices also bound the number of sequences from below; the solution is
    settled when it is within ``gap`` of that bound.  Memory grows with the
    square of the number of lengths.
    """
    capacity, lengths = len(counts) - 1, np.flatnonzero(counts)
    row = {n: k for k, n in enumerate(lengths.tolist())}
    # Slightly uneven amounts keep steps from going in circles.
    amounts = counts[lengths] * (1 + 1e-7 * np.random.default_rng(0).random(len(lengths)))
    chosen, used = _first_solution(lengths, amounts, capacity)
    basis = np.zeros((len(row), len(row)))
    for k, config in enumerate(chosen):
        basis[[row[n] for n in config], k] = list(config.values())
    inverse = np.linalg.inv(basis)
    prices = inverse.sum(0)
    steady, pull = lengths / capacity, 0.5
    bound = amounts @ steady
    for _ in range(TABLES):
        # Prices halfway to those with the best bound so far swing less from table to table.
        asked = pull * steady + (1 - pull) * np.maximum(prices, 0)
        table = np.full(capacity + 1, -1.0)
        table[lengths] = np.where(asked > 0, asked, -1.0)
        value, item = _best_fill(table)
        if amounts @ asked > bound * value[-1]:
            steady, bound = asked / value[-1], amounts @ asked / value[-1]
        if used.sum() <= (1 + gap) * bound or (not pull and value[-1] <= 1 + 1e-7):
            break
        before = used.sum()
        for config in (_around(n, item) for n in row):
            at, copies = [row[n] for n in config], np.array(list(config.values()))
            gain = prices[at] @ copies - 1
            if gain <= 1e-9:
                continue
            change = inverse[:, at] @ copies
            ratio = np.full(len(used), np.inf)
            np.divide(used, change, out=ratio, where=change > 1e-9)
            out = int(ratio.argmin())
            step = inverse[out] / change[out]
            inverse -= np.outer(change, step)
            inverse[out] = step
            prices = prices - gain * step
            used = np.maximum(used - ratio[out] * change, 0)
            used[out] = ratio[out]
            chosen[out] = dict(config)
        pull = 0.5 if used.sum() < before - 1e-9 * before else 0.0
    return list(zip(chosen, used.tolist(), strict=True))


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Configurations and how often to use each, so that every piece has a place.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the capacity is
    ``len(counts) - 1``.  The solution of the configuration linear program is
    rounded down to whole sequences; the pieces left over, a few sequences for
    each length at most, are placed by best fit, longest first.  With few pieces
    of many lengths rounding can cost more than the program gains, so the
    sequences are also filled one by one, and the smaller plan is taken.
    """
    left, plan = counts.astype(np.int64).copy(), []
    for lengths, share in solve_program(counts):
        times = min(int(share + 1e-3), *(int(left[n]) // copies for n, copies in lengths.items()))
        if times > 0:
            plan.append((lengths, times))
            for n, copies in lengths.items():
                left[n] -= copies * times
    return min(plan + _best_fit(left), _fill(counts), key=lambda p: sum(times for _, times in p))


def _fill(counts: np.ndarray, rest: int = REST) -> list[tuple[dict[int, int], int]]:
    """Fill sequences one configuration at a time, each as often as its scarcest length allows.

    The price of a length grows while it is served less than others.  The last
    ``rest`` pieces are placed by best fit.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    share = np.arange(capacity + 1) / capacity
    plan: list[tuple[dict[int, int], int]] = []

    def use(lengths: dict[int, int], times: int) -> None:
        plan.append((lengths, times))
        for n, copies in lengths.items():
            left[n] -= copies * times

    if left[capacity]:
        use({capacity: 1}, int(left[capacity]))
    stuck = False
    while left.sum() > rest:
        unserved = left / np.maximum(counts, 1)
        weight = np.exp(RATE * (unserved - unserved[left > 0].mean()))
        _, item = _best_fill(np.where(left > 0, share * weight, -1.0))
        moved = False
        for n in np.flatnonzero(left)[::-1].tolist():
            lengths, room = Counter([n]), capacity - n
            while room:
                if item[room]:
                    lengths[int(item[room])] += 1
                room -= int(item[room]) or 1
            if stuck:  # a length is too scarce for its configuration: use what there is
                lengths = {m: min(c, int(left[m])) for m, c in lengths.items() if left[m]}
            times = min((int(left[m]) // c for m, c in lengths.items()), default=0)
            if times and left[n]:
                use(dict(lengths), times)
                moved = True
        stuck = not moved
    return plan + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Best fit, longest pieces first, over a few pieces."""
    capacity = len(left) - 1
    open_by_room: dict[int, list[Counter]] = {}
    for n in range(capacity, 0, -1):
        for _ in range(int(left[n])):
            room = min((r for r, bins in open_by_room.items() if r >= n and bins), default=capacity)
            one = open_by_room[room].pop() if open_by_room.get(room) else Counter()
            one[n] += 1
            open_by_room.setdefault(room - n, []).append(one)
    return [(dict(one), 1) for bins in open_by_room.values() for one in bins]


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Runs of places: length, first rank served, first sequence, copies a sequence, offset."""
    rows, rank, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for n, copies in lengths.items():
            rows.append((n, rank[n], sequence, copies, offset))
            rank[n] += copies * times
            offset += n * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None) -> DataFrame:
    """Cut documents into pieces of ``capacity`` tokens, the first of which may be shorter."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([END_ID], "<u4").tobytes()

    @gives_back_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(spec.value, KEPT_PRE_TOKENS)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = texts.ids(text.as_py()) + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True))]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows
                                  else [pa.array([], pa.int64())] * 5,
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")
            .withColumn("piece", F.col("piece").cast("int")))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Give every piece of every document a place in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start (ids of its document before it), length,
    ids_crc32, sequence_id and offset; pieces of a sequence follow each other
    without gaps from 0.  A document ends with the end id, so a null or empty
    text is one piece of one token.  Repeated rows are packed each on their
    own, also without a doc_id; other columns are ignored; an empty table
    gives an empty result.
    """
    pieces = stored(token_pieces(docs, capacity, tokenizer), "pieces").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(BUCKETS)).cast("int"))
    # At most capacity * BUCKETS rows, whatever the number of documents.
    sizes = np.zeros((capacity + 1, BUCKETS), np.int64)
    for row in pieces.groupBy("length", "bucket").count().collect():
        sizes[row["length"], row["bucket"]] = row["count"]
    table = (_places(plan_sequences(sizes.sum(1))), np.cumsum(sizes, 1) - sizes)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @gives_back_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, before = shared.value
        first = np.searchsorted(runs[:, 0], np.arange(capacity + 2))
        span = runs[:, 1].max(initial=0) + before.max(initial=0) + 1 << 8
        keys = runs[:, 0] * span + runs[:, 1]
        for batch in batches:
            n, bucket, rank = (batch[c].to_numpy() for c in ("length", "bucket", "rank"))
            rank = rank + before[n, bucket] - 1
            run = np.maximum(np.searchsorted(keys, n * span + rank, "right") - 1, first[n])
            _, served, sequence, copies, offset = runs[run].T
            turn, copy = np.divmod(rank - served, copies)
            kept = {c: batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.record_batch(kept | {"sequence_id": pa.array(sequence + turn),
                                          "offset": pa.array(offset + copy * n)})

    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32", "start")
    ranked = pieces.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")
