"""Jobs that go on from what is stored: refreshes, merges, resumed walks and recovered texts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forgeline.operators import code
from forgeline.plans import jobs
from forgeline.plans.workspace import Workspace
from forgeline.session import HISTORY_CONF, table_path
from forgeline.sources import issues as issue_src
from forgeline.sources.raw import RAW_SCHEMAS, read_raw
from tests.conftest import rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def copy_exports(spark, source, target, **changed):
    """The exports of a folder, some of them replaced."""
    for name in RAW_SCHEMAS:
        changed.get(name, read_raw(spark, source, name)).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_reports_read_the_store(spark, small, tmp_path):
    store = str(tmp_path / "store")
    jobs.refresh_dataset(spark, small, store)
    declared = Workspace(spark, small).catalog.select("project_name")
    reports = [jobs.issue_feature_matrix, jobs.release_churn, jobs.smell_trend, jobs.effort_by_issue_type]
    want = [rows(report(spark, small).join(declared, "project_name", "left_semi")) for report in reports]
    spark.conf.set(HISTORY_CONF, store)
    try:
        found = [report(spark, "/no/exports/here") for report in reports]
        assert [rows(f) for f in found] == want
    finally:
        spark.conf.unset(HISTORY_CONF)


def test_growing_folders_of_issue_pages(spark, small, tmp_path, monkeypatch):
    pages = read_raw(spark, small, "issue_pages")
    times = sorted(r.fetched_at for r in pages.select("fetched_at").collect())
    cuts = [times[len(times) * k // 4] for k in (1, 2, 3)] + [None]
    parsed, parse = [], issue_src.issues_with_source_page
    monkeypatch.setattr(issue_src, "issues_with_source_page", lambda p: parsed.append(p.count()) or parse(p))
    for k in range(3):
        folder = tmp_path / str(k)
        now = pages if cuts[k + 1] is None else pages.where(F.col("fetched_at") < F.lit(cuts[k + 1]))
        now.write.parquet(f"{folder}/issue_pages.parquet")
        parsed.clear()
        report = {(r.project_name, r.key): r.action for r in jobs.upsert_issues(spark, str(folder), cuts[k]).collect()}
        fresh = now.where(F.col("fetched_at") >= F.lit(cuts[k])).count()
        assert parsed == ([now.count() - fresh, fresh] if k == 0 else [fresh])
        want = issue_src.ingest_issues(now)
        stored = spark.read.parquet(table_path(spark, "issues")).select(want.columns)
        assert rows(stored) == rows(want)
        old = {(r.project_name, r.key): r for r in issue_src.ingest_issues(now.where(F.col("fetched_at") < F.lit(cuts[k]))).collect()}
        new = {(r.project_name, r.key): r for r in want.collect()}
        assert report == {key: "insert" if key not in old else "unchanged" if old[key] == r else "update" for key, r in new.items()}


def test_staged_commits_replace_only_their_projects(spark, small):
    jobs.ingest_commits(spark, small)
    before = set(rows(spark.read.parquet(table_path(spark, "commits")), "project_name", "commit_hash"))
    loaded = jobs.load_staged_extracts(spark, small)
    assert loaded.columns == Workspace(spark, small).commits.columns
    new = set(rows(loaded, "project_name", "commit_hash"))
    projects = {p for p, _ in new}
    after = set(rows(spark.read.parquet(table_path(spark, "commits")), "project_name", "commit_hash"))
    assert after == new | {r for r in before if r[0] not in projects} and after != new


def test_texts_come_from_the_snapshot_that_holds_them(spark):
    text = "class {} {{ void {}() {{ }} }}"
    files = "array<struct<old_path:string,new_path:string,source_code:string>>"
    steps = [[(None, "A.java", None)], [("A.java", "A.java", "class A { void known() { } }"), (None, "B.java", None)],
             [("A.java", "A.java", None)], [("B.java", "C.java", None), (None, "D.txt", None)], [("A.java", "A.java", None)]]
    export = spark.createDataFrame([("p", f"c{k}", k, s) for k, s in enumerate(steps)] * 2,
                                   f"project_name string, hash string, commit_seq long, modified_files {files}")
    commits = export.select("project_name", F.col("hash").alias("commit_hash"), "commit_seq").distinct()
    versions = spark.createDataFrame([("p", "v1", "c1", 1), ("p", "v2", "c3", 2), ("p", "v3", "c3", 3), ("p", "v4", "gone", 4)],
                                     "project_name string, version string, commit_hash string, version_seq long")
    held = [("v1", "A.java"), ("v1", "B.java"), ("v2", "A.java"), ("v3", "A.java"), ("v3", "C.java"), ("v3", "B.java"),
            ("v2", "D.txt"), ("v4", "A.java")]
    snapshots = spark.createDataFrame([("p", v, path, k, text.format(v, f"in_{v}")) for k, (v, path) in enumerate(held)],
                                      "project_name string, version string, path string, file_id long, content string")
    found = code.recover_change_texts(export, commits, versions, snapshots)
    # Change 0 of A is replaced before any snapshot, and change 4 comes after all of them.
    assert rows(found, "commit_hash", "file_seq", "new_path", "version", "file_id", "n_loc", "complexity", "methods") == [
        ("c1", 1, "B.java", "v1", 1, 1, 1, ["in_v1"]), ("c2", 0, "A.java", "v2", 2, 1, 1, ["in_v2"]),
        ("c3", 0, "C.java", "v3", 4, 1, 1, ["in_v3"])]


def test_recovered_texts_match_a_walk(spark, sf001):
    ws = Workspace(spark, sf001)
    order = {(r.project_name, r.commit_hash): r.commit_seq for r in ws.commits.collect()}
    changes = {}
    for r in ws.raw.commit_export.select("project_name", "hash", "modified_files").collect():
        for k, f in enumerate(r.modified_files):
            old, new = (p and p.replace("\\", "/") for p in (f.old_path, f.new_path))
            changes[r.project_name, order[r.project_name, r.hash], k] = (r.hash, old, new, f.source_code is None)
    tagged = {(r.project_name, r.version): (order[r.project_name, r.commit_hash], r.version_seq)
              for r in ws.versions.collect() if (r.project_name, r.commit_hash) in order}
    held = {}
    for r in ws.raw.source_files.select("project_name", "version", "path", "file_id").collect():
        if (r.project_name, r.version) in tagged:
            held.setdefault((r.project_name, r.path), []).append((*tagged[r.project_name, r.version], r.file_id, r.version))
    names = {}
    for (project, seq, k), (_, old, new, _) in sorted(changes.items()):
        for path in {old, new} - {None}:
            names.setdefault((project, path), []).append((seq, k))
    want = []
    for (project, seq, k), (commit, _, new, wanted) in changes.items():
        if wanted and new and new.lower().endswith(".java"):
            after = min((at for at in names[project, new] if at > (seq, k)), default=(float("inf"),))[0]
            fits = [f for f in held.get((project, new), []) if seq <= f[0] < after]
            want += [(project, commit, k, new, min(fits)[3], min(fits)[2])] if fits else []
    found = jobs.recover_change_texts(spark, sf001)
    assert want and rows(found, *found.columns[:6]) == sorted(want)
    filled = jobs.extract_method_names(spark, sf001)
    exported = code.changed_file_methods(ws.raw.commit_export)
    assert filled.where("methods is null").count() == exported.where("methods is null").count() - len(want)
