"""Queries against independent DuckDB SQL over the same raw tables (sf0.01)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from forgeline.operators import code, features, labels, linking, releases, reports
from forgeline.plans.workspace import Workspace
from forgeline.sources import code as code_src
from forgeline.sources import commits, projects, refactorings, smells, staged, tags
from forgeline.sources.raw import RAW_SCHEMAS


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(seq):
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = os.path.join(sf001, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def ws(spark, sf001):
    return Workspace(spark, sf001)


CASES = {
    "project_catalog": (projects.CATALOG_SQL, lambda ws: ws.catalog),
    "ingest_commits": (commits.COMMITS_SQL, lambda ws: ws.commits),
    "ingest_changes": (commits.CHANGES_SQL, lambda ws: ws.changes),
    "tag_versions": (tags.VERSIONS_SQL, lambda ws: ws.versions),
    "assign_releases": (releases.RELEASES_SQL, lambda ws: ws.releases),
    "link_commits_to_issues": (linking.LINKS_SQL, lambda ws: ws.links),
    "search_commit_messages": (linking.SEARCH_REVERT_SQL,
                               lambda ws: linking.search_commit_messages(ws.commits, "revert|backport")),
    "top_changed_files": (reports.TOP_CHANGED_FILES_SQL, lambda ws: reports.top_changed_files(ws.changes)),
    "package_churn": (reports.PACKAGE_CHURN_SQL, lambda ws: reports.package_churn(ws.releases, ws.changes)),
    "issue_times": (features.ISSUE_TIMES_SQL, lambda ws: ws.issue_times),
    "trim_near_max": (labels.TRIM_NEAR_MAX_SQL, lambda ws: labels.trim_near_max(ws.issue_times)),
    "trim_percentile": (labels.TRIM_PERCENTILE_SQL, lambda ws: labels.trim_percentile(ws.issue_times)),
    "discretize_quantile": (labels.DISCRETIZE_QUANTILE_SQL, lambda ws: labels.discretize_quantile(
        ws.issue_times).select("project_name", "key", "time_spent", "label", "rank")),
    "discretize_width": (labels.DISCRETIZE_WIDTH_SQL, lambda ws: labels.discretize_width(
        ws.issue_times).select("project_name", "key", "time_spent", "label", "rank")),
    "issue_commit_metrics": (features.ISSUE_COMMIT_METRICS_SQL,
                             lambda ws: features.issue_commit_metrics(ws.links, ws.releases, ws.changes)),
    "issue_packages": (features.ISSUE_PACKAGES_SQL, lambda ws: ws.issue_packages),
    "release_churn": (reports.RELEASE_CHURN_SQL,
                      lambda ws: reports.release_churn(ws.releases, ws.commits, ws.changes)),
    "project_summary": (reports.PROJECT_SUMMARY_SQL,
                        lambda ws: reports.project_summary(ws.catalog, ws.commits, ws.issues, ws.versions)),
    "issue_link_coverage": (reports.ISSUE_LINK_COVERAGE_SQL,
                            lambda ws: reports.issue_link_coverage(ws.issues, ws.links)),
    "ingest_refactorings": (refactorings.REFACTORINGS_SQL, lambda ws: ws.refactorings),
    "refactoring_mix_by_version": (reports.REFACTORING_MIX_SQL,
                                   lambda ws: reports.refactoring_mix_by_version(ws.refactorings, ws.releases)),
    "hot_packages": (reports.HOT_PACKAGES_SQL, lambda ws: reports.hot_packages(ws.issue_packages)),
    "version_history": (reports.VERSION_HISTORY_SQL,
                        lambda ws: releases.version_history(ws.versions, ws.releases)),
    "issue_key_gaps": (reports.ISSUE_KEY_GAPS_SQL, lambda ws: reports.issue_key_gaps(ws.issues)),
    "author_activity": (reports.AUTHOR_ACTIVITY_SQL,
                        lambda ws: reports.author_activity(ws.commits, ws.changes, ws.links)),
    "ingest_smells": (smells.SMELLS_SQL, lambda ws: ws.smells),
    "version_issue_effort": (reports.VERSION_ISSUE_EFFORT_SQL,
                             lambda ws: reports.version_issue_effort(ws.releases, ws.links, ws.issue_keys)),
    "issue_version_span": (reports.ISSUE_VERSION_SPAN_SQL,
                           lambda ws: reports.issue_version_span(ws.links, ws.releases, ws.versions)),
    "unlinked_commits": (reports.UNLINKED_COMMITS_SQL,
                         lambda ws: linking.unlinked_commits(ws.commits, ws.links)),
    "smell_trend": (reports.SMELL_TREND_SQL, lambda ws: reports.smell_trend(ws.smells, ws.versions)),
    "latest_snapshot": (staged.LATEST_SNAPSHOT_SQL,
                        lambda ws: staged.latest_snapshot(ws.raw.staged_extracts)),
    "stale_snapshots": (staged.STALE_SNAPSHOTS_SQL,
                        lambda ws: staged.stale_snapshots(ws.raw.staged_extracts)),
    "scan_source_files": (code_src.JAVA_FILES_SQL, lambda ws: ws.scanned),
    "source_roots": (code_src.SOURCE_ROOTS_SQL, lambda ws: code.source_roots(ws.scanned)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(name, duck, ws):
    sql, build = CASES[name]
    df = build(ws)
    want = duck.execute(sql).fetchall()
    got = df.collect()
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
