"""Tag listings: the versions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.functions import parse_tag_date

VERSION_COLUMNS = ["project_name", "version", "commit_hash", "author_date",
                   "previous_version", "version_seq"]


def tag_versions(tag_log: DataFrame) -> DataFrame:
    """Ordered versions of each project from ``hash,date,refs`` tag-listing lines.

    Only lines holding ``tag: `` count; the first tag names the version.
    ``version_seq`` is the line's rank by ``line_no`` (listing order, not
    date order) and ``previous_version`` the version one lower.  The window
    holds one project's tag lines, which number in the hundreds.
    """
    tagged = tag_log.where(F.col("line").contains("tag: ")).select(
        "project_name", "line_no",
        F.substring_index("line", ",", 1).alias("commit_hash"),
        parse_tag_date(F.split("line", ",").getItem(1)).alias("author_date"),
        F.regexp_extract("line", r"tag: ([^,]*)", 1).alias("version"))
    w = Window.partitionBy("project_name").orderBy("line_no")
    ordered = tagged.withColumn("version_seq", F.row_number().over(w).cast("long"))
    return version_chain(ordered).select(*VERSION_COLUMNS)


def version_chain(versions: DataFrame) -> DataFrame:
    """Add ``previous_version``: the version one lower in ``version_seq`` (NULL for the first)."""
    w = Window.partitionBy("project_name").orderBy("version_seq")
    return versions.withColumn("previous_version", F.lag("version").over(w))


#: DuckDB SQL over the raw ``tag_log`` table computing the versions table.
VERSIONS_SQL = r"""
WITH t AS (
  SELECT project_name, line_no, split_part(line, ',', 1) AS commit_hash,
    timezone('UTC', strptime(trim(split_part(line, ',', 2)), '%Y-%m-%d %H:%M:%S %z')) AS author_date,
    regexp_extract(line, 'tag: ([^,]*)', 1) AS version
  FROM tag_log WHERE contains(line, 'tag: '))
SELECT project_name, version, commit_hash, author_date,
  lag(version) OVER w AS previous_version, row_number() OVER w AS version_seq
FROM t WINDOW w AS (PARTITION BY project_name ORDER BY line_no)
"""
