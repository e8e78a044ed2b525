"""Unified-diff expressions."""

from __future__ import annotations

from pyspark.sql import functions as F


def diff_line_counts(c):
    """``(added, removed)`` line counts of a unified diff.

    Added lines start with ``+`` but not ``+++``; removed lines start with
    ``-`` but not ``---``.  Only ``\\n`` ends a line.  A NULL diff gives 0, 0.
    """
    d = F.col(c) if isinstance(c, str) else c
    added = F.coalesce(F.regexp_count(d, F.lit(r"(?md)^\+(?!\+\+)")), F.lit(0)).cast("long")
    removed = F.coalesce(F.regexp_count(d, F.lit(r"(?md)^-(?!--)")), F.lit(0)).cast("long")
    return added, removed
