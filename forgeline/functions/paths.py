"""Path expressions: separators, packages, source roots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_path(c) -> Column:
    """Backslashes become slashes; NULL stays NULL."""
    return F.translate(_c(c), "\\", "/")


def package_of(c) -> Column:
    """Text before the last ``/``; ``''`` without a slash; NULL stays NULL."""
    p = _c(c)
    return F.when(p.isNull(), F.lit(None)).when(
        p.contains("/"), F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def file_name_of(c) -> Column:
    """Text after the last ``/`` (the whole path without one)."""
    return F.substring_index(_c(c), "/", -1)


def repo_relative(path, project) -> Column:
    """Text after the first ``/{project}/``; unchanged when that is absent."""
    p, marker = _c(path), F.concat(F.lit("/"), _c(project), F.lit("/"))
    pos = F.instr(p, marker)
    return F.when(pos > 0, F.substr(p, pos + F.length(marker))).otherwise(p)


def package_to_path(root, dotted) -> Column:
    """Source root without its trailing ``/``, a ``/``, then dots as slashes."""
    return F.concat(F.regexp_replace(_c(root), "/$", ""), F.lit("/"),
                    F.translate(_c(dotted), ".", "/"))


def is_java(c) -> Column:
    """Ends in ``.java`` in any letter case (``X.javax`` does not)."""
    return F.lower(_c(c)).endswith(".java")
