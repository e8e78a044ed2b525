"""Range joins of points to per-group time intervals, as bucketed equi-joins.

Spark has no native range join; a plain non-equi join compares every point
with every interval of its group.  Here each interval is exploded into the
fixed-width time buckets it overlaps, points get their bucket, and the join
is an equi-join on (group, bucket) followed by the exact range test.  The
exploded interval side grows with the calendar span, not with the points,
and AQE broadcasts it when it turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bucket width in seconds (30 days).
DEFAULT_BUCKET_SECONDS = 30 * 86400


def _bucket(ts) -> "F.Column":
    return F.floor(F.unix_seconds(ts) / F.lit(DEFAULT_BUCKET_SECONDS)).cast("long")


def join_to_intervals(points: DataFrame, intervals: DataFrame, keys: list[str],
                      point_col: str, lo_col: str = "lo", hi_col: str = "hi") -> DataFrame:
    """Join each point to the interval of its group with ``lo < point <= hi``.

    A NULL ``lo`` is open below (the first interval of a group).  Intervals
    of a group must be disjoint for one match per point; points matching
    nothing (or with a NULL time) are dropped.  Columns of both sides are
    kept, except the helpers.
    """
    starts = points.groupBy(*keys).agg(F.min(point_col).alias("_pmin"))
    iv = intervals.join(starts, keys, "inner")
    first_bucket = F.when(F.col(lo_col).isNull(),
                          _bucket(F.least(F.col("_pmin"), F.col(hi_col)))).otherwise(_bucket(F.col(lo_col)))
    iv = (iv.withColumn("_b", F.explode(F.sequence(first_bucket, _bucket(F.col(hi_col)))))
          .drop("_pmin"))
    pts = points.where(F.col(point_col).isNotNull()).withColumn("_b", _bucket(F.col(point_col)))
    joined = pts.join(iv, [*keys, "_b"], "inner").where(
        (F.col(lo_col).isNull() | (F.col(point_col) > F.col(lo_col)))
        & (F.col(point_col) <= F.col(hi_col)))
    return joined.drop("_b")
