"""Exact one-dimensional k-means for many groups at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def least_squares_cuts(values: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Where to cut sorted distinct values into k groups with the least squared distance to their means.

    Returns the position of the first value of each group but the first.  The
    best split of the first j values into one group more extends a best split
    of fewer values, and its last cut never moves back as j grows.  So each half
    of the positions has to look only at its side of the middle one's cut.
    """
    n = len(values)
    x = (values - values[n // 2]).astype(np.longdouble)  # sums stay small around a middle value
    sums = [np.concatenate(([0], np.cumsum(weights * x ** p))) for p in range(3)]

    def cost(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        w, s, q = (total[end] - total[start] for total in sums)
        return q - s * s / w

    ends = np.arange(1, n + 1)
    best = np.concatenate(([0], cost(np.zeros(n, int), ends)))
    cuts = []
    for groups in range(2, k + 1):
        total, cut = np.full(n + 1, np.inf, np.longdouble), np.zeros(n + 1, int)
        first, last = np.array([groups]), np.array([n])  # ranges of j still to solve
        low, high = np.array([groups - 1]), np.array([n - 1])  # and of their last cut
        while len(first):
            middle = (first + last) // 2
            top = np.minimum(high, middle - 1)
            size = top - low + 1
            begin = np.cumsum(size) - size
            start = np.arange(size.sum()) - np.repeat(begin - low, size)
            tried = best[start] + cost(start, np.repeat(middle, size))
            least = np.minimum.reduceat(tried, begin)
            hits = np.flatnonzero(tried == np.repeat(least, size))
            at = start[hits[np.searchsorted(hits, begin)]]
            total[middle], cut[middle] = least, at
            first, last, low, high = (np.concatenate(x) for x in (
                (first, middle + 1), (middle - 1, last), (low, at), (at, high)))
            open_ = first <= last
            first, last, low, high = first[open_], last[open_], low[open_], high[open_]
        best = total
        cuts.append(cut)
    found, end = [], n
    for cut in reversed(cuts):
        end = cut[end]
        found.append(end)
    return np.array(found[::-1], int)


def kmeans_edges(df: DataFrame, value: str, keys: list[str], k: int) -> DataFrame:
    """Per group ``keys``: ``_e``, the largest value of every cluster but the highest.

    Rows are first reduced to distinct values with their counts, so a group's
    task holds only its distinct values.  Groups with fewer than ``k`` of them
    are left out.
    """
    values = (df.select(*keys, F.col(value).cast("double").alias("_x")).where("_x is not null")
              .groupBy(*keys, "_x").agg(F.count("*").alias("_w")))

    def edges(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_x")
        x = group["_x"].to_numpy()
        cuts = [x[least_squares_cuts(x, group["_w"].to_numpy(), k) - 1].tolist()] if len(x) >= k else []
        return group[keys].head(len(cuts)).assign(_e=pd.Series(cuts, dtype=object).to_numpy())

    schema = T.StructType([df.schema[c] for c in keys] + [T.StructField("_e", T.ArrayType(T.DoubleType()))])
    return values.groupBy(*keys).applyInPandas(edges, schema)
