"""Jobs over versions and intervals, chosen tables and per-change metrics, by their values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forgeline.operators.code import change_metrics, method_names
from forgeline.plans import jobs
from forgeline.plans.tables import clear_projects, read_table, write_table
from forgeline.plans.workspace import Workspace
from tests.conftest import rows


def test_excluded_and_done_versions_make_up_the_table(spark, sf001):
    versions = rows(Workspace(spark, sf001).versions, "project_name", "version")
    done = [*versions[::3], versions[0], (versions[0][0], "no such version"), (None, None)]
    left = jobs.exclude_versions(spark, sf001, done=done)
    assert left.columns == Workspace(spark, sf001).versions.columns
    assert rows(left, "project_name", "version") == [v for v in versions if v not in done]
    odd = spark.createDataFrame([("a", None), ("a", "1.1"), ("a", "1.10")], "project_name string, version string")
    assert rows(jobs.exclude_versions(spark, sf001, odd, [("a", "1.1"), ("b", "1.10")])) == [("a", "1.10"), ("a", None)]


def test_interval_history_adds_up(spark, sf001):
    found = jobs.build_interval_history(spark, sf001).collect()
    ws = Workspace(spark, sf001)
    starts, commits = {}, {}
    for r in ws.commits.select("project_name", "commit_hash", "author_date").collect():
        commits[r.project_name, r.commit_hash] = r.author_date
    for r in sorted(jobs.interval_versions(spark, sf001).collect(), key=lambda r: r.version_seq):
        starts.setdefault(r.project_name, []).append((r.version, r.author_date))
    version = {k: next((v for v, at in starts[k[0]] if day <= at), None) for k, day in commits.items()}
    want = {(p, v): [0] * 7 for p, vs in starts.items() for v, _ in vs}

    def add(key, *amounts):
        if version.get(key):
            total = want[key[0], version[key]]
            for place, n in amounts:
                total[place] += n or 0

    for key in commits:
        add(key, (0, 1))
    for r in ws.changes.select("project_name", "commit_hash", "lines_added", "lines_removed").collect():
        add((r.project_name, r.commit_hash), (1, 1), (2, r.lines_added), (3, r.lines_removed))
    for r in ws.refactorings.select("project_name", "commit_hash").collect():
        add((r.project_name, r.commit_hash), (4, 1))
    spent = {(r.project_name, r.key): r.time_spent for r in ws.issue_keys.collect()}
    once = {(r.project_name, version.get((r.project_name, r.commit_hash)), r.key) for r in ws.links.collect()}
    for p, v, key in once:
        if v:
            want[p, v][5] += 1
            want[p, v][6] += spent[p, key] or 0
    assert {(r.project_name, r.version): list(r)[4:] for r in found} == want
    assert len(found) == len(want)


def test_cleared_projects_lose_their_rows_only(spark, tmp_path):
    table = spark.createDataFrame([("a/b: c", 1), ("d", 2)], "project_name string, n int")
    path = str(tmp_path / "cleared")
    write_table(table, path)
    clear_projects(spark, path, table.where("n = 1").select("project_name"), table)
    assert rows(read_table(spark, path, table)) == [("d", 2)]


def test_changed_files_have_the_metrics_of_equal_snapshots(spark, sf001):
    ws = Workspace(spark, sf001)
    found = change_metrics(ws.raw.commit_export)
    assert rows(found, "project_name", "commit_hash", "file_seq") == rows(
        ws.changes, "project_name", "commit_hash", "file_seq")
    text = "struct<new_path:string,change_type:string,source_code:string>"
    made_up = spark.createDataFrame(
        [("p", "h", [("a\\B.java", "MODIFY", "if (a) {\n// no\n}\n"), ("c", "ADD", ""), ("d", "ADD", None)])] * 2,
        f"project_name string, hash string, modified_files array<{text}>")
    assert rows(change_metrics(made_up)) == [
        ("p", "h", 0, "a/B.java", "MODIFY", 2, 6, 2), ("p", "h", 1, "c", "ADD", 0, 0, 1),
        ("p", "h", 2, "d", "ADD", None, None, None)]


def test_package_metrics_match_static_metrics(spark, sf001):
    static = Workspace(spark, sf001).static_metrics
    found = jobs.package_metrics(spark, sf001)
    assert rows(found) == rows(static.select(found.columns))


def test_methods_behind_annotated_parameters(spark):
    text = """class A {
      public A(@Named("x") String s, @Size(max = 3) int n) { }
      void run(int a) throws E { if (f(a)) { } while (g(h(a))) { } new B(f(1)) { }; }
      // void no() { }
    }"""
    found = spark.createDataFrame([(text,)], "t string").select(method_names(F.col("t"))).first()[0]
    assert found == ["A", "run"]
