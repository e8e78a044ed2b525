"""Refactoring-detector reports: the refactorings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.functions import package_of

REFACTORING_COLUMNS = ["project_name", "commit_hash", "ref_seq", "refactoring_type",
                       "refactoring_detail", "refactoring_path", "package"]


def ingest_refactorings(refactoring_reports: DataFrame) -> DataFrame:
    """One row per detected refactoring, with its first left-side path and package.

    Consecutive reports overlap; a commit's entry from the newest report
    (``generated_at``, then ``report_id``) is the one that counts.  The pick
    is a ``max_by`` aggregate, so it pre-reduces in each task.
    """
    entries = refactoring_reports.select(
        "project_name", "report_id", "generated_at", F.explode("commits").alias("c"))
    newest = (entries
              .groupBy("project_name", F.col("c.sha1").alias("commit_hash"))
              .agg(F.max_by(F.col("c.refactorings"),
                            F.struct("generated_at", "report_id")).alias("refactorings")))
    rows = newest.select("project_name", "commit_hash",
                         F.posexplode("refactorings").alias("ref_seq", "r"))
    path = F.get(F.col("r.leftSideLocations"), 0).getField("filePath")
    return rows.select(
        "project_name", "commit_hash", F.col("ref_seq").cast("int").alias("ref_seq"),
        F.col("r.type").alias("refactoring_type"),
        F.col("r.description").alias("refactoring_detail"),
        path.alias("refactoring_path"),
        package_of(path).alias("package"))


#: DuckDB SQL over the raw ``refactoring_reports`` table computing the
#: refactorings table: the newest report's entry per commit, picked by window.
REFACTORINGS_SQL = r"""
WITH e AS (SELECT project_name, report_id, generated_at, unnest(commits) AS c FROM refactoring_reports),
w AS (SELECT project_name, c.sha1 AS commit_hash, c.refactorings AS refs,
        row_number() OVER (PARTITION BY project_name, c.sha1
                           ORDER BY generated_at DESC, report_id DESC) AS rn FROM e),
s AS (SELECT project_name, commit_hash, refs, unnest(range(len(refs))) AS i FROM w WHERE rn = 1),
r AS (SELECT project_name, commit_hash, i, refs[i + 1] AS ref FROM s)
SELECT project_name, commit_hash, CAST(i AS INT) AS ref_seq, ref.type AS refactoring_type,
  ref.description AS refactoring_detail, ref.leftSideLocations[1].filePath AS refactoring_path,
  CASE WHEN ref.leftSideLocations[1].filePath IS NULL THEN NULL
       WHEN contains(ref.leftSideLocations[1].filePath, '/')
         THEN regexp_extract(ref.leftSideLocations[1].filePath, '^(.*)/[^/]*$', 1)
       ELSE '' END AS package
FROM r
"""
