"""Digests of raw exports, by which stored results tell whether they are still current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.sources.raw import RawTables

#: Raw tables that each history table is built from.
TABLE_INPUTS = {
    "projects": ["projects"], "versions": ["tag_log"], "commits": ["commit_export"], "changes": ["commit_export"],
    "issues": ["issue_pages"], "refactorings": ["refactoring_reports"], "smells": ["smell_reports"],
    "static_metrics": ["source_files"], "commit_releases": ["commit_export", "tag_log"],
    "commit_issues": ["commit_export", "issue_pages"],
}


def content_digest(raw: DataFrame, by: list[str], copies: list[str] | None = None) -> DataFrame:
    """A digest of each group's rows that doesn't depend on their order: ``by`` and ``digest``.

    Rows that agree in ``copies`` are copies of each other and count once.
    Only a number per row is shuffled.
    """
    text = F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    rows = raw.select(*by, *[c for c in copies or [] if c not in by], F.xxhash64(text).alias("_row"))
    if copies:
        rows = rows.dropDuplicates([*by, *[c for c in copies if c not in by]])
    total = F.sum(F.col("_row").cast("decimal(20,0)")).cast("string")
    return rows.groupBy(*by).agg(F.concat_ws(":", F.count("*"), total).alias("digest"))


def input_digests(raw: RawTables, names: DataFrame, tables: list[str]) -> DataFrame:
    """For each project in ``names`` and history table: ``inputs``, a digest of the exports it is built from."""
    used = sorted({name for table in tables for name in TABLE_INPUTS[table]})

    def digest(name: str) -> DataFrame:
        rows = getattr(raw, name)
        if name == "projects":  # declared in any case
            rows = rows.withColumn("project_name", F.lower("project_name"))
        found = content_digest(rows, ["project_name"], ["hash"] if name == "commit_export" else None)
        return found.select("project_name", F.lit(name).alias("source"), "digest")

    digests = reduce(DataFrame.unionByName, map(digest, used))
    uses = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(s).alias("source")) for t in tables for s in TABLE_INPUTS[t]])
    return (names.select("project_name", F.inline(uses)).join(digests, ["project_name", "source"], "left")
            .groupBy("project_name", "table_name")
            .agg(F.to_json(F.array_sort(F.collect_list(F.struct("source", "digest")))).alias("inputs")))
