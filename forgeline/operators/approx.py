"""Approximate summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.operators.reports import change_path

#: Quantiles reported for effort.
EFFORT_QUANTILES = [0.25, 0.5, 0.75, 0.95]


def approx_distinct_authors(releases: DataFrame, commits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per project version.

    With ``rsd=0.01`` the relative standard error is 1%, so the 5% bound
    holds at five standard errors.
    """
    j = releases.select("project_name", "commit_hash", "version").join(
        commits.select("project_name", "commit_hash", "author"), ["project_name", "commit_hash"])
    return j.groupBy("project_name", "version").agg(
        F.approx_count_distinct("author", rsd).cast("long").alias("n_authors_approx"))


def approx_effort_quantiles(times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate effort quantiles per project (Greenwald-Khanna sketch).

    The rank error is at most ``n / accuracy``, far inside 1% of n, and
    every answer is a value of the data.
    """
    qs = F.array(*[F.lit(q) for q in EFFORT_QUANTILES])
    g = times.groupBy("project_name").agg(
        F.percentile_approx("time_spent", qs, accuracy).alias("_v"))
    pairs = F.transform("_v", lambda v, i: F.struct(F.get(qs, i).alias("q"), v.alias("value")))
    z = g.select("project_name", F.explode(pairs).alias("z"))
    return z.select("project_name", F.col("z.q").cast("double").alias("q"),
                    F.col("z.value").cast("long").alias("value"))


def approx_hot_files(changes: DataFrame, support: float = 0.01) -> DataFrame:
    """Files in at least ``support`` of their project's change rows, with their counts.

    Counts are exact (a grouped count pre-aggregated in every task), which
    meets any heavy-hitter error bound.
    """
    p = change_path(changes).where(F.col("path").isNotNull())
    counts = p.groupBy("project_name", "path").agg(F.count("*").alias("est_count"))
    totals = p.groupBy("project_name").agg(F.count("*").alias("_n"))
    return (counts.join(totals, "project_name")
            .where(F.col("est_count") >= F.lit(support) * F.col("_n"))
            .select("project_name", "path", "est_count"))
