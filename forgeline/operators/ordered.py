"""Ordered computations that must not put a whole group in one task.

A window partitioned only by project would hold one project's rows in one
task; a project may hold a large share of all rows.  The helpers here split
each project's order into bounded chunks, compute per chunk in parallel, and
carry a small per-chunk summary across chunks (a two-level prefix scan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width, in order-key units, of one chunk of a prefix scan.  A chunk holds the
#: rows of at most this many order keys.
DEFAULT_CHUNK_WIDTH = 1 << 16


def exclusive_prefix_max(df: DataFrame, keys: list[str], order_col: str, value: Column,
                         out_col: str, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over rows strictly earlier in ``order_col``.

    NULL for the first row of a group (and while every earlier value is NULL).
    ``order_col`` must be an integer.  Rows that share it don't see each other.
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_width)).cast("long")
    base = df.withColumn("_chunk", chunk).withColumn("_val", value)
    summary = base.groupBy(*keys, "_chunk").agg(F.max("_val").alias("_chunk_max"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, "_chunk",
                             F.max("_chunk_max").over(w_chunks).alias("_carry"))
    w_rows = (Window.partitionBy(*keys, "_chunk").orderBy(order_col)
              .rangeBetween(Window.unboundedPreceding, -1))
    inner = base.withColumn("_inner", F.max("_val").over(w_rows))
    return (inner.join(carried, [*keys, "_chunk"], "left")
            .withColumn(out_col, F.greatest("_carry", "_inner"))
            .drop("_chunk", "_val", "_carry", "_inner"))


def number_stops(stops: DataFrame) -> DataFrame:
    """Number each project's stops in order: ``place`` from 1, and ``places``, how many there are.

    ``stop`` is the ``commit_seq`` of a version's commit; versions of one commit share
    a place.  The windows hold one project's versions.
    """
    project = Window.partitionBy("project_name")
    return (stops.where(F.col("stop").isNotNull())
            .withColumn("place", F.dense_rank().over(project.orderBy("stop")))
            .withColumn("places", F.max("place").over(project)))


def commits_until_stops(commits: DataFrame, stops: DataFrame) -> DataFrame:
    """Each commit's first stop at or after it, as numbered by :func:`number_stops`.

    Commits after their project's last stop are left out.  A commit gets two
    numbers, however many stops its project has.
    """
    # Backwards, so that a stop comes right before the commits that it includes.
    marks = stops.select("project_name", (-F.col("stop")).alias("_back"),
                         F.struct((-F.col("place")).alias("place"), "places").alias("_mark")).distinct()
    points = (commits.select("project_name", "commit_hash", "commit_seq", (1 - F.col("commit_seq")).alias("_back"))
              .unionByName(marks, allowMissingColumns=True))
    return (exclusive_prefix_max(points, ["project_name"], "_back", F.col("_mark"), "_next")
            .where(F.col("commit_seq").isNotNull() & F.col("_next").isNotNull())
            .select("project_name", "commit_hash", "commit_seq", (-F.col("_next.place")).alias("place"), "_next.places"))
