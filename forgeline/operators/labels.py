"""Trimming effort outliers and labelling effort classes.

Every operator works per group (by default per project) on a value column.
Group statistics are computed with an aggregate, which yields one small row
per group, and joined back; no window holds a whole group in one task.
Exact percentiles keep each group's distinct values in memory, which suits
effort values (few distinct amounts of seconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.operators.features import ISSUE_TIMES_SQL
from forgeline.operators.kmeans1d import kmeans_edges
from forgeline.vocab import CLASS_LABELS


def _grouped(df: DataFrame, by) -> tuple[DataFrame, list[str]]:
    """The frame and its group keys; without keys, one constant key makes one group."""
    keys = list(by or [])
    if keys:
        return df, keys
    return df.withColumn("_all", F.lit(0)), ["_all"]


def _check_classes(n_classes: int) -> list[str]:
    if n_classes not in CLASS_LABELS:
        raise ValueError("n_classes must be 3 or 5")
    return CLASS_LABELS[n_classes]


def trim_near_max(df: DataFrame, value: str = "time_spent", by: list[str] | None = ("project_name",),
                  share: float = 0.1) -> DataFrame:
    """Keep rows with ``value < m - share * m``, ``m`` the group's maximum (strict)."""
    df, keys = _grouped(df, by)
    stats = df.groupBy(*keys).agg(F.max(value).alias("_m"))
    j = df.join(stats, keys)
    return j.where(F.col(value) < F.col("_m") - F.lit(share) * F.col("_m")).drop("_m", "_all")


def trim_percentile(df: DataFrame, value: str = "time_spent",
                    by: list[str] | None = ("project_name",), q: float = 0.95) -> DataFrame:
    """Keep rows strictly below the group's exact, linearly interpolated ``q`` percentile."""
    df, keys = _grouped(df, by)
    stats = df.groupBy(*keys).agg(F.percentile(F.col(value).cast("double"), F.lit(q)).alias("_p"))
    return df.join(stats, keys).where(F.col(value) < F.col("_p")).drop("_p", "_all")


def _label(rank: Column, names: list[str]) -> Column:
    m = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i + 1), F.lit(n))])
    return F.element_at(m, rank)


def _bin_rank(x: Column, edges: Column, n: int) -> Column:
    """1 + number of inner edges strictly below ``x`` (right-closed bins)."""
    inner = F.slice(edges, 2, n - 1)
    return (F.size(F.filter(inner, lambda e: x > e)) + 1).cast("int")


def _discretize(df: DataFrame, value: str, by: list[str], edges: Column, degenerate: Column,
                n_classes: int) -> DataFrame:
    names = _check_classes(n_classes)
    df, keys = _grouped(df, by)
    stats = df.groupBy(*keys).agg(edges.alias("_e")).withColumn("_deg", degenerate)
    j = df.join(stats, keys)
    mid = (n_classes + 1) // 2
    rank = F.when(F.col("_deg"), F.lit(mid)).otherwise(
        _bin_rank(F.col(value).cast("double"), F.col("_e"), n_classes))
    return j.withColumn("rank", rank).withColumn("label", _label(F.col("rank"), names)) \
        .drop("_e", "_deg", "_all")


def discretize_quantile(df: DataFrame, value: str = "time_spent",
                        by: list[str] | None = ("project_name",), n_classes: int = 3) -> DataFrame:
    """Equal-frequency, right-closed bins on exact interpolated quantiles.

    If any two edges coincide, every row of the group is the middle class.
    """
    _check_classes(n_classes)
    qs = [i / n_classes for i in range(n_classes + 1)]
    edges = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(q) for q in qs]))
    degenerate = F.size(F.array_distinct("_e")) < F.size("_e")
    return _discretize(df, value, by, edges, degenerate, n_classes)


def discretize_width(df: DataFrame, value: str = "time_spent",
                     by: list[str] | None = ("project_name",), n_classes: int = 3) -> DataFrame:
    """Equal-width, right-closed bins between the group's minimum and maximum.

    A constant group is all the middle class.
    """
    _check_classes(n_classes)
    x = F.col(value).cast("double")
    mn, mx = F.min(x), F.max(x)
    edges = F.array(*[mn + (mx - mn) * F.lit(i / n_classes) if 0 < i < n_classes
                      else (mn if i == 0 else mx) for i in range(n_classes + 1)])
    degenerate = F.get(F.col("_e"), 0) == F.get(F.col("_e"), n_classes)
    return _discretize(df, value, by, edges, degenerate, n_classes)


def discretize_kmeans(df: DataFrame, value: str = "time_spent",
                      by: list[str] | None = ("project_name",), n_classes: int = 3) -> DataFrame:
    """One-dimensional k-means per group; clusters labelled by ascending mean.

    The split has the least sum of squared distances to the cluster means of
    all possible splits.  Equal values share a cluster.  Groups with fewer
    distinct values than classes are all the middle class.
    """
    names = _check_classes(n_classes)
    df, keys = _grouped(df, by)
    j = df.join(kmeans_edges(df, value, keys, n_classes), keys, "left")
    mid = (n_classes + 1) // 2
    above = F.size(F.filter("_e", lambda e: F.col(value) > e)) + 1
    rank = F.when(F.col("_e").isNull(), F.lit(mid)).otherwise(above).cast("int")
    return j.withColumn("rank", rank).withColumn("label", _label(F.col("rank"), names)) \
        .drop("_e", "_all")


#: DuckDB SQL computing the near-max trim over issue times.
TRIM_NEAR_MAX_SQL = (r"""
WITH t AS ({times}), m AS (SELECT project_name, max(time_spent) AS mx FROM t GROUP BY 1)
SELECT t.* FROM t JOIN m USING (project_name) WHERE time_spent < mx - 0.1 * mx
""").replace("{times}", ISSUE_TIMES_SQL)

#: DuckDB SQL computing the 95th-percentile trim over issue times.
TRIM_PERCENTILE_SQL = (r"""
WITH t AS ({times}), p AS (SELECT project_name, quantile_cont(time_spent, 0.95) AS p FROM t GROUP BY 1)
SELECT t.* FROM t JOIN p USING (project_name) WHERE time_spent < p
""").replace("{times}", ISSUE_TIMES_SQL)

_LABEL_SQL = r"""
SELECT project_name, key, time_spent,
  CASE rank WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' ELSE 'High' END AS label, CAST(rank AS INT) AS rank
FROM (SELECT t.*, CASE WHEN deg THEN 2 WHEN time_spent <= e1 THEN 1 WHEN time_spent <= e2 THEN 2
                       ELSE 3 END AS rank
      FROM t JOIN e USING (project_name))
"""

#: DuckDB SQL computing equal-frequency effort labels over issue times.
DISCRETIZE_QUANTILE_SQL = (r"""
WITH t AS ({times}),
q AS (SELECT project_name, quantile_cont(time_spent, [0, 1/3, 2/3, 1]) AS qs FROM t GROUP BY 1),
e AS (SELECT project_name, qs[2] AS e1, qs[3] AS e2, len(list_distinct(qs)) < 4 AS deg FROM q)
""").replace("{times}", ISSUE_TIMES_SQL) + _LABEL_SQL

#: DuckDB SQL computing equal-width effort labels over issue times.
DISCRETIZE_WIDTH_SQL = (r"""
WITH t AS ({times}),
m AS (SELECT project_name, min(time_spent) AS mn, max(time_spent) AS mx FROM t GROUP BY 1),
e AS (SELECT project_name, mn + (mx - mn) / 3 AS e1, mn + 2 * (mx - mn) / 3 AS e2, mn = mx AS deg FROM m)
""").replace("{times}", ISSUE_TIMES_SQL) + _LABEL_SQL
