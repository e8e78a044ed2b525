"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    tiebreak: str, rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    Rows are first ranked inside (group, hash bucket of ``tiebreak``) and cut
    to ``k``; the group's top ``k`` is among those survivors, so the final
    per-group window sees at most ``k * buckets`` rows.  ``order`` must end
    in a total order (include ``tiebreak``).
    """
    bucket = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(buckets))
    staged = df.withColumn("_bk", bucket)
    w1 = Window.partitionBy(*keys, "_bk").orderBy(*order)
    survivors = staged.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k).drop("_bk", "_r"))
