"""Text expressions: feature names, list literals, typed values, regex filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feature_name(c) -> Column:
    """Feature column name of a detector label: lower case, spaces to ``_``."""
    return F.translate(F.lower(_c(c)), " ", "_")


def strip_nul(c) -> Column:
    """Remove NUL characters."""
    return F.regexp_replace(_c(c), "\u0000", "")


def blank_to_null(c) -> Column:
    """An empty string becomes NULL; everything else is kept as is."""
    x = _c(c)
    return F.when(x == "", F.lit(None)).otherwise(x)


def split_versions(c) -> Column:
    """Split on Unicode white space; blank or NULL gives an empty array."""
    return F.regexp_extract_all(F.coalesce(_c(c), F.lit("")), F.lit(r"(?U)\S+"), 0)


def list_text(c) -> Column:
    """Render an array of strings as a Python-style list literal ``['a', 'b']``."""
    arr = _c(c)
    quoted = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def parse_list_text(c) -> Column:
    """The quoted strings of a list literal, in order (``[]`` gives empty)."""
    items = F.regexp_extract_all(_c(c), F.lit(r"'[^']*'|\"[^\"]*\""), 0)
    return F.transform(items, lambda x: F.substr(x, F.lit(2), F.length(x) - 2))


def typed_long(c) -> Column:
    """Integer text to a long; blank or unparsable gives NULL."""
    return _c(c).try_cast("bigint")


def issue_number(c) -> Column:
    """The integer after the first ``-`` of an issue key, NULL without one."""
    k = _c(c)
    return F.when(k.contains("-"), F.regexp_extract(k, r"^[^-]*-(.*)$", 1).try_cast("bigint"))


def regexp_filter(c, pattern: str) -> Column:
    """Unanchored match of ``pattern`` anywhere in the text, ignoring case (Unicode)."""
    return F.regexp_like(_c(c), F.lit("(?iu)" + pattern))
