"""Smell-detector CSV reports: the smells table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.functions import package_to_path
from forgeline.functions.csvtext import csv_fields, csv_records

#: Report files that hold smells; other reports (such as type metrics) are ignored.
SMELL_REPORT_FILES = ["ArchitectureSmells.csv", "DesignSmells.csv", "ImplementationSmells.csv"]
#: Report columns that are dropped before package, smell and cause are taken.
DROPPED_COLUMNS = ["Project Name", "Type Name", "Method Name"]

SMELL_COLUMNS = ["file_id", "line_no", "project_name", "version", "package", "smell", "cause"]


def ingest_smells(smell_reports: DataFrame) -> DataFrame:
    """Union of the architecture, design and implementation reports, one row per line.

    Repeated lines are kept (each counts).  ``package`` is the report's
    source root joined to the dotted package written with slashes.
    """
    files = smell_reports.where(F.col("file_name").isin(SMELL_REPORT_FILES))
    recs = files.select("file_id", "project_name", "version", "source_root",
                        csv_records("content", "\n").alias("recs"))
    recs = recs.select("file_id", "project_name", "version", "source_root",
                       F.filter("recs", lambda r: F.trim(r) != "").alias("recs"))
    header = csv_fields(F.get(F.col("recs"), 0))
    keep = F.filter(F.sequence(F.lit(0), F.size(header) - 1),
                    lambda i: ~F.array_contains(F.array(*map(F.lit, DROPPED_COLUMNS)),
                                                F.get(header, i)))
    lines = recs.select(
        "file_id", "project_name", "version", "source_root", keep.alias("keep"),
        F.posexplode(F.slice("recs", 2, F.greatest(F.size("recs") - 1, F.lit(1))))
        .alias("pos", "rec"))
    fields = csv_fields("rec")

    def pick(i: int):
        return F.get(fields, F.get(F.col("keep"), i))

    return lines.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "project_name", "version",
        package_to_path(F.col("source_root"), pick(0)).alias("package"),
        pick(1).alias("smell"), pick(2).alias("cause"))


#: DuckDB SQL over the raw ``smell_reports`` table computing the smells table:
#: records and fields are split by regular expression, and the columns to
#: keep are chosen from each file's header.
SMELLS_SQL = r"""
WITH f AS (
  SELECT file_id, project_name, version, source_root,
    list_filter(regexp_extract_all(content, '(?:"(?:[^"]|"")*"|[^"\n])+'), lambda r: trim(r) <> '') AS recs
  FROM smell_reports
  WHERE file_name IN ('ArchitectureSmells.csv', 'DesignSmells.csv', 'ImplementationSmells.csv')),
h AS (
  SELECT *, list_transform(regexp_extract_all(',' || recs[1], ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS header
  FROM f WHERE len(recs) > 1),
k AS (
  SELECT *, list_filter(range(1, len(header) + 1),
      lambda i: NOT list_contains(['Project Name', 'Type Name', 'Method Name'], header[i])) AS keep
  FROM h),
l AS (SELECT file_id, project_name, version, source_root, keep, recs,
        unnest(range(2, len(recs) + 1)) AS pos FROM k),
x AS (
  SELECT file_id, project_name, version, source_root, keep, pos - 1 AS line_no,
    list_transform(regexp_extract_all(',' || recs[pos], ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM l)
SELECT file_id, CAST(line_no AS INT) AS line_no, project_name, version,
  regexp_replace(source_root, '/$', '') || '/' || replace(fields[keep[1]], '.', '/') AS package,
  fields[keep[2]] AS smell, fields[keep[3]] AS cause
FROM x
"""
