"""Staged CSV extracts: naming, newest and stale snapshots, parsing and loading.

An extract is a headerless CSV file named
``{project}_{TABLE}_{YYYY-MM-DD_HH-MM-SS}.csv`` with ``\\r\\n`` record ends.
The readers here work on a table of ``(file_id, file_name, content)`` rows,
one per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.functions import local_text_to_instant, parse_list_text, strip_nul
from forgeline.functions.csvtext import csv_fields, csv_records

#: ``PROJECT_TABLE_YYYY-MM-DD_HH-MM-SS.csv``; the project is the shortest prefix.
SNAPSHOT_NAME = r"^(.+?)_([A-Z_]+)_([0-9]{4})-([0-9]{2})-([0-9]{2})_([0-9]{2})-([0-5][0-9])-([0-5][0-9])\.csv$"

#: Field names of a staged commit record, in file order.
COMMIT_EXTRACT_FIELDS = [
    "project_name", "commit_hash", "commit_message", "author", "author_date", "author_timezone",
    "committer", "committer_date", "committer_timezone", "in_main_branch", "merge", "parents"]


def snapshot_file_name(project, table: str, ts) -> "F.Column":
    """Extract file name ``{project}_{table}_{YYYY-MM-DD_HH-MM-SS}.csv``.

    A ``/`` in the project part becomes ``-`` so the name stays one path segment.
    """
    return F.concat(F.translate(project, "/", "-"), F.lit(f"_{table}_"),
                    F.date_format(ts, "yyyy-MM-dd_HH-mm-ss"), F.lit(".csv"))


def snapshot_ts_from_parts(name):
    parts = [F.regexp_extract(name, SNAPSHOT_NAME, i).try_cast("int") for i in range(3, 9)]
    return F.try_make_timestamp_ntz(*parts)


def parse_snapshot_names(extracts: DataFrame) -> DataFrame:
    """Add project, table and time of each well-named extract; drop the others."""
    n = F.col("file_name")
    named = extracts.withColumn("snapshot_ts", F.when(n.rlike(SNAPSHOT_NAME), snapshot_ts_from_parts(n)))
    return (named.where(F.col("snapshot_ts").isNotNull())
            .withColumn("project_name", F.regexp_extract(n, SNAPSHOT_NAME, 1))
            .withColumn("table_name", F.regexp_extract(n, SNAPSHOT_NAME, 2)))


def latest_snapshot(extracts: DataFrame) -> DataFrame:
    """The newest extract of each (project, table) by the time in its name."""
    named = parse_snapshot_names(extracts.select("file_name"))
    return (named.groupBy("project_name", "table_name")
            .agg(F.max_by(F.struct("file_name", "snapshot_ts"), F.struct("snapshot_ts", "file_name"))
                 .alias("_w"))
            .select("project_name", "table_name", "_w.file_name", "_w.snapshot_ts"))


def stale_snapshots(extracts: DataFrame) -> DataFrame:
    """Every extract except the newest of its (project, table); ``rank`` 2 is the second newest.

    Nothing is deleted.  A (project, table) has one extract per run, so the
    window holds few rows.
    """
    named = parse_snapshot_names(extracts.select("file_name"))
    w = Window.partitionBy("project_name", "table_name").orderBy(F.desc("snapshot_ts"),
                                                                  F.desc("file_name"))
    ranked = named.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") > 1).select(
        "file_name", "project_name", "table_name", "snapshot_ts", "rank")


def read_staged_csv(extracts: DataFrame) -> DataFrame:
    """One row per record of each well-named extract, fields as text.

    NUL characters are removed, an empty field is NULL and nothing is
    trimmed.  ``record_no`` is the record's 1-based position in its file.
    """
    named = parse_snapshot_names(extracts)
    recs = named.select("file_name", "project_name", "table_name",
                        F.posexplode(csv_records("content", "\r\n")).alias("pos", "rec"))
    fields = F.transform(csv_fields("rec"), lambda f: F.nullif(strip_nul(f), F.lit("")))
    return recs.select("file_name", "project_name", "table_name",
                       (F.col("pos") + 1).cast("int").alias("record_no"), fields.alias("fields"))


def typed_commit_records(records: DataFrame) -> DataFrame:
    """Columns of the commits table from parsed GIT_COMMITS records, which are in traversal order."""
    f = {name: F.get(F.col("fields"), i) for i, name in enumerate(COMMIT_EXTRACT_FIELDS)}
    a_tz = f["author_timezone"].try_cast("int")
    c_tz = f["committer_timezone"].try_cast("int")

    def flag(c):
        return F.when(c.isNotNull(), c == "True")

    return records.select(
        f["project_name"].alias("project_name"),
        f["commit_hash"].alias("commit_hash"),
        f["commit_message"].alias("commit_message"),
        f["author"].alias("author"),
        local_text_to_instant(f["author_date"], a_tz).alias("author_date"),
        a_tz.alias("author_timezone"),
        f["committer"].alias("committer"),
        local_text_to_instant(f["committer_date"], c_tz).alias("committer_date"),
        c_tz.alias("committer_timezone"),
        flag(f["in_main_branch"]).alias("in_main_branch"),
        flag(f["merge"]).alias("merge"),
        F.when(f["parents"].isNotNull(), parse_list_text(f["parents"])).alias("parents"),
        F.col("record_no").cast("long").alias("commit_seq"))


def load_staged_commits(extracts: DataFrame) -> DataFrame:
    """Typed commits from the newest GIT_COMMITS extract of each project."""
    newest = (latest_snapshot(extracts).where(F.col("table_name") == "GIT_COMMITS")
              .select("file_name"))
    chosen = extracts.join(newest, "file_name", "left_semi")
    return typed_commit_records(read_staged_csv(chosen))


_NAME_SQL = r"""
WITH n AS (
  SELECT file_name,
    regexp_extract(file_name, '^(.+?)_([A-Z_]+)_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.csv$', 1) AS project_name,
    regexp_extract(file_name, '^(.+?)_([A-Z_]+)_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.csv$', 2) AS table_name,
    try_strptime(regexp_extract(file_name,
      '^(.+?)_([A-Z_]+)_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.csv$', 3), '%Y-%m-%d_%H-%M-%S') AS snapshot_ts
  FROM staged_extracts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY project_name, table_name
                                        ORDER BY snapshot_ts DESC, file_name DESC) AS rank
           FROM n WHERE snapshot_ts IS NOT NULL)
"""

#: DuckDB SQL over the raw ``staged_extracts`` table: newest extract per project and table.
LATEST_SNAPSHOT_SQL = _NAME_SQL + """
SELECT project_name, table_name, file_name, snapshot_ts FROM ranked WHERE rank = 1
"""

#: DuckDB SQL over the raw ``staged_extracts`` table: superseded extracts.
STALE_SNAPSHOTS_SQL = _NAME_SQL + """
SELECT file_name, project_name, table_name, snapshot_ts, CAST(rank AS INT) AS rank
FROM ranked WHERE rank > 1
"""
