"""Dangling references, declared fixes, smell lifespans and rebuilt versions against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from forgeline.operators import audits
from forgeline.operators.code import change_metrics
from forgeline.operators.ordered import commits_until_stops, number_stops
from forgeline.plans import jobs
from forgeline.plans.workspace import Workspace
from forgeline.session import table_path
from tests.conftest import rows


def test_references_match_lookups(spark, sf001):
    ws = Workspace(spark, sf001)
    commits, versions = set(rows(ws.commits, "project_name", "commit_hash")), set(rows(ws.versions, "project_name", "version"))
    total, lost = Counter(), Counter()

    def check(name, found, known):
        for project, value in found:
            total[project, name] += 1
            lost[project, name] += (project, value) not in known

    check("version_commit", rows(ws.versions, "project_name", "commit_hash"), commits)
    check("refactoring_commit", rows(ws.refactorings, "project_name", "commit_hash"), commits)
    check("parent_commit", rows(ws.commits, "project_name", F.explode("parents")), commits)
    check("smell_version", rows(ws.smells, "project_name", "version"), versions)
    check("metrics_version", rows(ws.static_metrics, "project_name", "version"), versions)
    check("fix_version", rows(ws.issues, "project_name", F.explode("fix_versions")), versions)
    found = {(r.project_name, r.reference): (r.n_references, r.n_dangling) for r in jobs.audit_references(spark, sf001).collect()}
    assert found == {k: (n, lost[k]) for k, n in total.items()} and sum(lost.values())
    aside = spark.read.parquet(table_path(spark, "dangling_references"))
    assert aside.agg(F.sum("n")).first()[0] == sum(lost.values())


def test_fix_versions_match_links(spark, sf001):
    ws = Workspace(spark, sf001)
    version = {(r.project_name, r.commit_hash): r.version for r in ws.releases.collect()}
    shown = defaultdict(set)
    for r in ws.links.collect():
        if at := version.get((r.project_name, r.commit_hash)):
            shown[r.project_name, r.key, at].add(r.commit_hash)
    declared = set(rows(ws.issues, "project_name", "key", F.explode("fix_versions")))
    tagged = set(rows(ws.versions, "project_name", "version"))
    assert rows(jobs.compare_fix_versions(spark, sf001)) == sorted(
        (*k, k in declared, len(shown.get(k, ())), (k[0], k[2]) in tagged) for k in declared | set(shown))


def test_lifespans_of_a_returning_smell(spark):
    text = "project_name string, version string, "
    versions = [("p", f"v{k}", k) for k in range(1, 7)]
    smells = [("p", v, "a", "God Class") for v in ("v1", "v2", "v2", "v5")] + [("p", "v3", "a", "God Class")]
    reports = [("p", v, "DesignSmells.csv") for v in ("v1", "v2", "v4", "v5")] + [("p", "v3", "TypeMetrics.csv")]
    found = audits.smell_lifespans(spark.createDataFrame(smells, text + "package string, smell string"),
                                   spark.createDataFrame(reports, text + "file_name string"),
                                   spark.createDataFrame(versions, text + "version_seq long"))
    assert rows(found) == [("p", "a", "god_class", "v1", "v2", 2, "v4"), ("p", "a", "god_class", "v5", "v5", 1, None)]


def test_commits_find_their_next_stop(spark):
    """A commit carries two numbers of its own, not the list of its project's stops."""
    key = "project_name string, commit_hash string, commit_seq long"
    commits = [(p, f"{p}{k}", k // 2 * 50_000) for p in "pqr" for k in range(12)]  # two commits at each number
    stops = {"p": [0, 100_000, 100_000, 200_000], "q": [150_000], "r": []}
    numbered = number_stops(spark.createDataFrame([(p, f"v{k}", s) for p in stops for k, s in enumerate(stops[p])],
                                                  "project_name string, version string, stop long"))
    want = []
    for p, commit, seq in commits:
        ends = sorted(set(stops[p]))
        if later := [s for s in ends if s >= seq]:
            want.append((p, commit, seq, ends.index(later[0]) + 1, len(ends)))
    found = commits_until_stops(spark.createDataFrame(commits, key), numbered)
    assert rows(found) == sorted(want) and {t for _, t in found.dtypes[2:]} <= {"int", "bigint"}


def test_rebuilt_versions_match_a_walk(spark, sf001):
    ws = Workspace(spark, sf001)
    order = {(r.project_name, r.commit_hash): r.commit_seq for r in ws.commits.collect()}
    snapshots = set(rows(ws.raw.source_files, "project_name", "version"))
    stops = defaultdict(list)
    for r in ws.versions.collect():
        if (r.project_name, r.commit_hash) in order and (r.project_name, r.version) not in snapshots:
            stops[r.project_name].append((order[r.project_name, r.commit_hash], r.version))
    metrics = {tuple(r)[:3]: (r.n_loc, r.token_count, r.complexity) for r in change_metrics(ws.raw.commit_export).collect()}
    history = defaultdict(list)
    for r in ws.changes.collect():
        history[r.project_name].append((order[r.project_name, r.commit_hash], r.file_seq, r.commit_hash, r.old_path, r.new_path))
    want = []
    for project, ends in stops.items():
        for end, version in ends:
            files = {}
            for seq, k, commit, old, new in sorted(history[project], key=lambda x: x[:2]):
                if seq <= end:
                    files.pop(old, None)
                    if new is not None:
                        files[new] = (commit, k)
            want += [(project, version, p, *at, *metrics[project, *at]) for p, at in files.items() if p.lower().endswith(".java")]
    key = lambda r: r[:3]
    assert want and sorted(map(tuple, jobs.rebuild_version_files(spark, sf001).collect()), key=key) == sorted(want, key=key)
