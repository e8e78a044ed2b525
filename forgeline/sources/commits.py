"""Commit records: the commits and changes tables, and record validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.functions import diff_line_counts, iso_instant, iso_offset_west, normalize_path

#: Column order of the commits table.
COMMIT_COLUMNS = [
    "project_name", "commit_hash", "commit_message", "author", "author_date",
    "author_timezone", "committer", "committer_date", "committer_timezone",
    "in_main_branch", "merge", "parents", "commit_seq"]

#: Column order of the changes table.
CHANGE_COLUMNS = [
    "project_name", "commit_hash", "file_seq", "old_path", "new_path", "change_type",
    "diff", "lines_added", "lines_removed", "methods"]

HASH_PATTERN = r"^[0-9a-f]{40}$"


def distinct_records(commit_export: DataFrame) -> DataFrame:
    """One record per (project_name, hash); repeated records are exact copies.

    Because copies are exact, a plain ``distinct`` over the selected columns
    is enough; it runs as a hash aggregate with map-side de-duplication.
    """
    return commit_export.distinct()


def commits_from_records(records: DataFrame) -> DataFrame:
    """Project commit records onto the typed commits table (no de-duplication)."""
    return records.select(
        "project_name",
        F.col("hash").alias("commit_hash"),
        F.col("msg").alias("commit_message"),
        "author",
        iso_instant("author_date").alias("author_date"),
        iso_offset_west("author_date").alias("author_timezone"),
        "committer",
        iso_instant("committer_date").alias("committer_date"),
        iso_offset_west("committer_date").alias("committer_timezone"),
        "in_main_branch",
        (F.size("parents") > 1).alias("merge"),
        "parents",
        "commit_seq",
    )


def ingest_commits(commit_export: DataFrame) -> DataFrame:
    """Typed commits table: one row per commit, UTC instants, offsets west, merge flag.

    Only the narrow commit columns are read.  Copies are found by their key,
    so plans that don't use messages neither read nor shuffle them.
    """
    narrow = commit_export.select(
        "project_name", "hash", "msg", "author", "author_date", "committer",
        "committer_date", "in_main_branch", "parents", "commit_seq")
    return commits_from_records(narrow.dropDuplicates(["project_name", "hash"]))


#: Fields of a modified file that the changes table keeps.
CHANGE_FIELDS = ["old_path", "new_path", "change_type", "diff", "methods"]


def modified_file_arrays(commit_export: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct records with one array per chosen modified-file field.

    With diffs come ``lines_added`` and ``lines_removed``, counted before
    copies are dropped, so a plan that needs only counts shuffles no diff.

    Selecting ``modified_files.<field>`` lets Parquet read only those leaf
    columns (nested schema pruning), and de-duplicating on the key alone lets
    the optimizer drop fields a plan does not use, so path-only plans never
    read diffs or file texts.
    """
    counts = [F.transform("modified_files.diff", lambda d: diff_line_counts(d)[0]).alias("lines_added"),
              F.transform("modified_files.diff", lambda d: diff_line_counts(d)[1]).alias("lines_removed")]
    return commit_export.select(
        "project_name", "hash", *[F.col(f"modified_files.{f}").alias(f) for f in fields], *(counts if "diff" in fields else [])
    ).dropDuplicates(["project_name", "hash"])


def ingest_changes(commit_export: DataFrame) -> DataFrame:
    """One row per modified file of each commit (``file_seq`` is its position).

    Paths get forward slashes; added and removed line counts come from the
    diff (``+``/``-`` lines, not ``+++``/``---``).  Plans that do not use the
    diff or line counts do not read diffs.
    """
    recs = modified_file_arrays(commit_export, CHANGE_FIELDS)
    files = recs.select("project_name", F.col("hash").alias("commit_hash"),
                        *[c for c in CHANGE_FIELDS if c != "new_path"], "lines_added", "lines_removed",
                        F.posexplode("new_path").alias("file_seq", "new_path"))

    def field(name: str):
        return F.get(F.col(name), F.col("file_seq"))

    return files.select(
        "project_name", "commit_hash", F.col("file_seq").cast("int").alias("file_seq"),
        normalize_path(field("old_path")).alias("old_path"),
        normalize_path(F.col("new_path")).alias("new_path"),
        field("change_type").alias("change_type"),
        field("diff").alias("diff"),
        field("lines_added").alias("lines_added"), field("lines_removed").alias("lines_removed"),
        field("methods").alias("methods"))


def quarantine_commit_records(commit_export: DataFrame, catalog: DataFrame) -> DataFrame:
    """Invalid commit records with a reason, one row per (project, hash, reason).

    Reasons: ``bad_hash`` (not 40 lower-case hex digits), ``bad_date`` (author
    or committer date not ISO 8601 with an offset), ``unknown_project`` (not a
    catalog name), and ``duplicate`` (copies beyond the first of a
    (project, hash)).  ``n_records`` counts records.
    """
    names = catalog.select(F.col("project_name").alias("_cat_name")).distinct()
    recs = commit_export.select("project_name", "hash", "author_date", "committer_date")
    flagged = recs.join(names, recs.project_name.eqNullSafe(names._cat_name), "left")
    bad_date = iso_instant("author_date").isNull() | iso_instant("committer_date").isNull()
    reasons = F.filter(F.array(
        F.when(~F.coalesce(F.col("hash").rlike(HASH_PATTERN), F.lit(False)), F.lit("bad_hash")),
        F.when(bad_date, F.lit("bad_date")),
        F.when(F.col("_cat_name").isNull(), F.lit("unknown_project")),
    ), lambda r: r.isNotNull())
    per_reason = (flagged.select("project_name", "hash", F.explode(reasons).alias("reason"))
                  .groupBy("project_name", "hash", "reason").agg(F.count("*").alias("n_records")))
    dups = (recs.groupBy("project_name", "hash").agg(F.count("*").alias("n"))
            .where("n > 1")
            .select("project_name", "hash", F.lit("duplicate").alias("reason"),
                    (F.col("n") - 1).alias("n_records")))
    return per_reason.unionByName(dups)


def valid_records(commit_export: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records that pass every check of :func:`quarantine_commit_records` except repeats."""
    names = catalog.select("project_name").distinct()
    ok = (F.col("hash").rlike(HASH_PATTERN) & iso_instant("author_date").isNotNull()
          & iso_instant("committer_date").isNotNull())
    return commit_export.where(ok).join(names, "project_name", "left_semi")


#: DuckDB SQL over the raw ``commit_export`` table computing the commits table.
COMMITS_SQL = r"""
SELECT DISTINCT project_name, hash AS commit_hash, msg AS commit_message, author,
  timezone('UTC', CAST(author_date AS TIMESTAMPTZ)) AS author_date,
  CASE WHEN author_date LIKE '%Z' THEN 0 ELSE
    (CASE WHEN substr(author_date, -6, 1) = '-' THEN 1 ELSE -1 END)
    * (CAST(substr(author_date, -5, 2) AS INT) * 3600 + CAST(substr(author_date, -2, 2) AS INT) * 60)
  END AS author_timezone,
  committer,
  timezone('UTC', CAST(committer_date AS TIMESTAMPTZ)) AS committer_date,
  CASE WHEN committer_date LIKE '%Z' THEN 0 ELSE
    (CASE WHEN substr(committer_date, -6, 1) = '-' THEN 1 ELSE -1 END)
    * (CAST(substr(committer_date, -5, 2) AS INT) * 3600 + CAST(substr(committer_date, -2, 2) AS INT) * 60)
  END AS committer_timezone,
  in_main_branch, len(parents) > 1 AS merge, parents, commit_seq
FROM commit_export
"""

#: DuckDB SQL over the raw ``commit_export`` table computing the changes table.
CHANGES_SQL = r"""
WITH r AS (SELECT DISTINCT project_name, hash, modified_files FROM commit_export),
f AS (SELECT project_name, hash, unnest(range(len(modified_files))) AS i, modified_files FROM r),
g AS (SELECT project_name, hash, i, modified_files[i + 1] AS m FROM f)
SELECT project_name, hash AS commit_hash, CAST(i AS INT) AS file_seq,
  replace(m.old_path, '\', '/') AS old_path, replace(m.new_path, '\', '/') AS new_path,
  m.change_type AS change_type, m.diff AS diff,
  CAST(len(list_filter(string_split(coalesce(m.diff, ''), chr(10)),
       lambda l: starts_with(l, '+') AND NOT starts_with(l, '+++'))) AS BIGINT) AS lines_added,
  CAST(len(list_filter(string_split(coalesce(m.diff, ''), chr(10)),
       lambda l: starts_with(l, '-') AND NOT starts_with(l, '---'))) AS BIGINT) AS lines_removed,
  m.methods AS methods
FROM g
"""
