"""Exact nearest vectors by inner product, with a KD-tree per shard of the vectors.

Vectors are dealt into shards that a task can hold.  Every shard is split at
medians into boxes that fit tightly; a box and a query give a bound on all
scores within.  Boxes are opened best bound first, and only by queries whose
k-th score so far does not exceed the bound.  A first round searches each query's
own shard; the k-th score found there goes with the query to all other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors that a shard has on average, and most in a box that is not split again.
SHARD_ROWS = 1 << 18
BOX_ROWS = 512
#: Queries that search a shard together.
QUERY_ROWS = 2048
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 1024

#: Below every score.
LOW = -(2 ** 63)
FOUND = "query_id long, vec_id long, score long"


class Box:
    """A node of the tree: the bounds of its vectors, and either two halves or the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.low, self.high = vectors.min(0).astype(np.float64), vectors.max(0).astype(np.float64)
        self.halves: list[Box] = []
        if len(ids) > BOX_ROWS:
            widest = int(np.argmax(self.high - self.low))
            order = np.argpartition(vectors[:, widest], len(ids) // 2)
            self.halves = [Box(ids[part], vectors[part]) for part in np.split(order, [len(ids) // 2])]
        else:
            self.ids, self.vectors = ids, vectors

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that any vector within the bounds can have, per query."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low


def search(tree: Box, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray,
           k: int) -> list[np.ndarray]:
    """The k best vectors of a tree for each query: its number, vec_id and score.

    ``floors`` has a score per query that the k-th best reaches in any case;
    vectors below it are left out.  A vector with the query's own id is not
    compared with it.  Of equal scores the smaller vec_id is better.
    """
    floors = floors.copy()
    best = [np.zeros(0, np.int64)] * 3
    queue, count = [(0, 0, tree, np.arange(len(ids)))], 0
    while queue:
        _, _, box, asking = heapq.heappop(queue)
        bounds = box.bound(queries[asking])
        asking = asking[bounds >= floors[asking]]
        if not len(asking):
            continue
        for half in box.halves:
            count += 1
            heapq.heappush(queue, (-float(half.bound(queries[asking]).max()), count, half, asking))
        if box.halves:
            continue
        scores = queries[asking] @ box.vectors.T
        scores[ids[asking][:, None] == box.ids] = LOW
        if len(box.ids) >= k:
            floors[asking] = np.maximum(floors[asking], np.partition(scores, -k, 1)[:, -k])
        row, column = np.nonzero((scores >= floors[asking][:, None]) & (scores > LOW))
        new = asking[row], box.ids[column], scores[row, column].astype(np.int64)
        best = [np.concatenate(both) for both in zip(best, new, strict=True)]
        order = np.lexsort((best[1], -best[2], best[0]))
        place = np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order])
        best = [part[order][place < k] for part in best]
        full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
        floors[full] = np.maximum(floors[full], best[2][np.searchsorted(best[0], full, "right") - 1])
    return best


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Scaled whole-number components; shorter vectors are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64))
    out = np.zeros((len(lengths), dims))
    out[np.arange(dims) < lengths[:, None]] = values
    # Half the memory where every product of two such vectors is still exact.
    return out.astype(np.float32) if (out ** 2).sum(1).max(initial=0) < 1 << 23 else out


def _answers(rows: DataFrame, dims: int, k: int) -> DataFrame:
    """Let the queries of each shard search its vectors; rows have shard, asks, id, vector and floor."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            kind = 2 * batch["shard"].to_numpy() + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *np.flatnonzero(np.diff(kind)) + 1, batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                number, asks = divmod(int(kind[start]), 2)
                if number != shard:
                    shard, held, tree = number, [], None
                part = batch.slice(start, end - start)
                ids, vectors = part["id"].to_numpy(), _matrix(part["vector"], dims)
                if not asks:
                    held.append((ids, vectors))
                    continue
                if held:
                    tree, held = Box(*map(np.concatenate, zip(*held, strict=True))), []
                for at in range(0, len(ids) if tree else 0, QUERY_ROWS):
                    some = slice(at, at + QUERY_ROWS)
                    query, found, scores = search(tree, ids[some], vectors[some], part["floor"].to_numpy()[some], k)
                    yield pa.record_batch({"query_id": ids[some][query], "vec_id": found, "score": scores})

    return rows.mapInArrow(answer, FOUND)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding.  Components are scaled and rounded
    down to whole numbers; scores are exact up to 2**53.  Equal scores are
    ranked by vec_id.  A query isn't compared with vectors of its own vec_id,
    and has fewer rows where there are fewer others.

    Vectors that are null or hold a null or non-finite component are left out, as are
    rows without a vec_id.  Of vectors with different lengths the shorter counts
    as filled up with zeros.  Repeated vec_ids are one vector each time they
    occur; of queries with the same vec_id the smallest embedding asks.  Other
    columns are ignored, and empty tables give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    clean = lambda df: df.where("vec_id is not null").where(finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    vectors, queries = clean(vectors), clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("dims")).first()
    dims = max(size["dims"] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    shards = max(-(-size["rows"] // SHARD_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")

    def asked(shard: Column, floor: Column, asking: DataFrame) -> DataFrame:
        rows = (vectors.select(own.alias("shard"), F.lit(False).alias("asks"), "id", "vector", F.lit(LOW).alias("floor"))
                .unionByName(asking.select(shard.alias("shard"), F.lit(True).alias("asks"), "id", "vector",
                                           floor.alias("floor"))))
        return _answers(rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks"), dims, k)

    floors = (asked(own, F.lit(LOW), queries).groupBy(F.col("query_id").alias("id"))
              .agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k).drop("n"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    found = asked(everywhere, F.coalesce("floor", F.lit(LOW)), queries.join(floors, "id", "left"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
