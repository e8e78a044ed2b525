"""Declared projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_catalog(projects: DataFrame) -> DataFrame:
    """One row per declared project, name in lower case, links unchanged."""
    return projects.select(
        F.lower("project_name").alias("project_name"),
        F.col("repo_link").alias("git_link"),
        "jira_link")


def select_projects(df: DataFrame, catalog: DataFrame, names: list[str]) -> DataFrame:
    """Restrict ``df`` to chosen projects; an undeclared name is an error.

    The check reads only the small catalog; the restriction itself is a
    filter on ``project_name`` that reaches partition pruning.
    """
    wanted = sorted({n.lower() for n in names})
    known = {r.project_name for r in
             catalog.where(F.col("project_name").isin(wanted)).select("project_name").collect()}
    missing = [n for n in wanted if n not in known]
    if missing:
        raise ValueError(f"undeclared project(s): {', '.join(missing)}")
    return df.where(F.col("project_name").isin(wanted))


#: DuckDB SQL over the raw ``projects`` table computing the project catalog.
CATALOG_SQL = """
SELECT lower(project_name) AS project_name, repo_link AS git_link, jira_link FROM projects
"""
