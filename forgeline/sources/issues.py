"""Saved issue-navigator pages: the issues table and page validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.functions import parse_issue_date, split_versions
from forgeline.functions.html import (cell_by_class_sql, cell_text_sql, first_tbody, row_cells,
                                      table_rows)

#: Cell class of each issues column, in table order.
ISSUE_FIELDS = [
    ("key", "issuekey"), ("creation_date", "created"), ("resolution_date", "resolutiondate"),
    ("update_date", "updated"), ("due_date", "duedate"), ("resolution", "resolution"),
    ("type", "issuetype"), ("priority", "priority"), ("fix_versions", "fixVersions"),
    ("versions", "versions"), ("time_spent", "timespent"),
    ("aggregated_time_spent", "aggregatetimespent"), ("time_estimate", "timeestimate"),
    ("aggregated_time_estimate", "aggregatetimeestimate"), ("progress_percent", "progress"),
    ("description", "description"), ("summary", "summary"), ("watch_count", "watches"),
    ("votes", "votes"), ("creator_name", "creator"), ("assignee", "assignee"),
    ("reporter", "reporter"),
]

DATE_FIELDS = {"creation_date", "resolution_date", "update_date", "due_date"}
LONG_FIELDS = {"time_spent", "aggregated_time_spent", "time_estimate", "aggregated_time_estimate"}
INT_FIELDS = {"watch_count", "votes"}
LIST_FIELDS = {"fix_versions", "versions"}

ISSUE_COLUMNS = ["project_name"] + [name for name, _ in ISSUE_FIELDS]

_INTEGER = r"^[+-]?[0-9]+$"
_PROGRESS = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*%$"


def page_cells(issue_pages: DataFrame) -> DataFrame:
    """One row per ``tr`` of each page's first ``tbody``, with its cells split out.

    Columns: page identity, ``row_no`` (1-based), ``_classes`` and
    ``_inner`` (see :func:`forgeline.functions.html.row_cells`).
    """
    rows = issue_pages.select(
        "page_id", "project_name", "fetched_at",
        F.posexplode(table_rows(first_tbody("html"))).alias("pos", "tr"))
    classes, inner = row_cells("tr")
    return rows.select("page_id", "project_name", "fetched_at",
                       (F.col("pos") + 1).cast("int").alias("row_no"),
                       classes.alias("_classes"), inner.alias("_inner"))


def cell(cls: str):
    """Text of the cell of class ``cls`` in :func:`page_cells` output."""
    return F.expr(cell_text_sql(cell_by_class_sql("`_classes`", "`_inner`", cls)))


def page_rows(issue_pages: DataFrame) -> DataFrame:
    """One row per issue row of each page with every cell's text (named by class)."""
    return page_cells(issue_pages).select(
        "page_id", "project_name", "fetched_at", "row_no",
        *[cell(cls).alias(cls) for _, cls in ISSUE_FIELDS])


def _typed(name: str, cls: str):
    t = F.col(cls)
    if name in DATE_FIELDS:
        return parse_issue_date(t)
    if name in LONG_FIELDS:
        return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))
    if name in INT_FIELDS:
        return F.when(t.rlike(_INTEGER), t.try_cast("int"))
    if name in LIST_FIELDS:
        return split_versions(t)
    if name == "progress_percent":
        return F.regexp_extract(t, _PROGRESS, 1).try_cast("double")
    return t


def parse_issue_rows(rows: DataFrame) -> DataFrame:
    """Typed issue columns from :func:`page_rows` output (page columns kept)."""
    return rows.select(
        "page_id", "project_name", "fetched_at", "row_no",
        *[_typed(name, cls).alias(name) for name, cls in ISSUE_FIELDS])


def newest_fetch(typed: DataFrame, columns: list[str]) -> DataFrame:
    """Keep, per (project_name, key), ``columns`` of the copy from the latest fetch.

    Ties on ``fetched_at`` go to the larger ``page_id``.  The pick is a
    ``max_by`` aggregate, which pre-reduces in every task even when one key
    has very many copies.  Only the requested columns enter the aggregate,
    so the optimizer parses only their cells.
    """
    keep = [c for c in columns if c not in ("project_name", "key")]
    best = (typed.where(F.col("key").isNotNull())
            .groupBy("project_name", "key")
            .agg(F.max_by(F.struct(*keep), F.struct("fetched_at", "page_id")).alias("_w")))
    return best.select("project_name", "key", *[F.col("_w." + c).alias(c) for c in keep])


def ingest_issues(issue_pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed issues table, one row per (project_name, key), newest fetch winning.

    ``columns`` limits the result (and the parsing) to some issue columns;
    by default all are returned.
    """
    return newest_fetch(parse_issue_rows(page_rows(issue_pages)), columns or ISSUE_COLUMNS)


def issues_with_source_page(issue_pages: DataFrame) -> DataFrame:
    """As :func:`ingest_issues` plus the winning ``page_id`` and ``fetched_at``."""
    return newest_fetch(parse_issue_rows(page_rows(issue_pages)),
                        ISSUE_COLUMNS + ["page_id", "fetched_at"])


def validate_issue_pages(issue_pages: DataFrame) -> DataFrame:
    """Cells that fail to parse: one row per (page_id, row_no, field) with its text.

    ``issuekey`` fails when blank or not LETTERS-DIGITS; dates when non-blank
    and unreadable by the tracker formats; times, watches and votes when
    non-blank and not integers; ``progress`` when not a number and ``%``.
    """
    rows = page_rows(issue_pages)
    checks = [("issuekey", F.col("issuekey").isNull() | ~F.col("issuekey").rlike(r"^[A-Za-z]+-[0-9]+$"))]
    for name, cls in ISSUE_FIELDS:
        c = F.col(cls)
        if name in DATE_FIELDS:
            checks.append((cls, c.isNotNull() & parse_issue_date(c).isNull()))
        elif name in LONG_FIELDS or name in INT_FIELDS:
            checks.append((cls, c.isNotNull() & ~c.rlike(_INTEGER)))
        elif name == "progress_percent":
            checks.append((cls, c.isNotNull() & ~c.rlike(_PROGRESS)))
    failures = F.filter(F.array(*[
        F.when(cond, F.struct(F.lit(cls).alias("field"), F.col(cls).alias("value")))
        for cls, cond in checks]), lambda x: x.isNotNull())
    return (rows.select("page_id", "row_no", F.explode(failures).alias("f"))
            .select("page_id", "row_no", "f.field", "f.value"))
