"""Feature tables by their values, against counts in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from forgeline import vocab
from forgeline.operators.features import select_features
from forgeline.operators.models import scale_features
from forgeline.plans import jobs
from forgeline.plans.workspace import Workspace


def name(text):
    return text.lower().replace(" ", "_")


@pytest.fixture(scope="module")
def history(spark, sf001):
    """Known refactorings by commit, versions of commits, and timed issues of commits."""
    ws = Workspace(spark, sf001)
    refactorings = defaultdict(list)
    for r in ws.refactorings.collect():
        if name(r.refactoring_type) in vocab.ALL_REFACTORING_TYPES:
            refactorings[r.project_name, r.commit_hash].append((r.package, name(r.refactoring_type)))
    timed = {(r.project_name, r.key) for r in ws.issue_keys.collect() if r.time_spent is not None}
    issues = defaultdict(list)
    for r in ws.links.collect():
        if (r.project_name, r.key) in timed:
            issues[r.project_name, r.commit_hash].append(r.key)
    version = {(r.project_name, r.commit_hash): r.version for r in ws.releases.collect()}
    return refactorings, version, issues


def non_zero(df, keys, names):
    return {(*[r[k] for k in keys], n): r[n] for r in df.collect() for n in names if r[n]}


def test_refactorings_of_issues_and_packages(spark, sf001, history):
    refactorings, version, issues = history
    by_issue, by_package = Counter(), Counter()
    for (project, commit), found in refactorings.items():
        for package, kind in found:
            for key in issues.get((project, commit), []):
                by_issue[project, key, kind] += 1
                if package is not None and (project, commit) in version:
                    by_package[project, version[project, commit], package, kind] += 1
    names = vocab.ALL_REFACTORING_TYPES
    assert by_issue and non_zero(jobs.issue_refactorings(spark, sf001), ["project_name", "key"], names) == by_issue
    assert by_package and non_zero(jobs.package_refactorings(spark, sf001), ["project_name", "version", "package"],
                                   names) == by_package


def test_smells_of_packages_and_the_whole_matrix(spark, sf001, history):
    ws = Workspace(spark, sf001)
    smells = Counter((r.project_name, r.version, r.package, name(r.smell)) for r in ws.smells.collect()
                     if name(r.smell) in vocab.ALL_SMELL_TYPES and r.package is not None)
    assert non_zero(jobs.package_smells(spark, sf001), ["project_name", "version", "package"], vocab.ALL_SMELL_TYPES) == smells
    static = {(r.project_name, r.version, r.package): r for r in ws.static_metrics.collect()}
    want = {(r.project_name, r.key): Counter(time_spent=r.time_spent) for r in ws.issue_times.collect()}
    for r in ws.issue_packages.select("project_name", "key", "version", "package").collect():
        row, place = want.get((r.project_name, r.key), Counter()), (r.project_name, r.version, r.package)
        for metric in vocab.PKG_METRICS if place in static else []:
            row[metric] += static[place][metric]
        for smell in vocab.ALL_SMELL_TYPES:
            row[smell] += smells[*place, smell]
    refactorings, _, issues = history
    for commit, found in refactorings.items():
        for key in issues.get(commit, []):
            if row := want.get((commit[0], key)):
                row.update(kind for _, kind in found)
    for r in jobs.issue_commit_metrics(spark, sf001).collect():
        if row := want.get((r.project_name, r.key)):
            row.update({c: r[c] for c in vocab.GIT_METRICS})
    matrix = jobs.issue_feature_matrix(spark, sf001).collect()
    assert len(matrix) == len(want)
    for r in matrix:
        row = want[r.project_name, r.key]
        assert {c: r[c] for c in ["time_spent", *vocab.ISSUE_FEATURES]} == pytest.approx(
            {c: row[c] for c in ["time_spent", *vocab.ISSUE_FEATURES]})


def test_scaled_and_selected_features(spark):
    matrix = spark.createDataFrame([("p", "1", 5, 2.0, 7.0), ("p", "2", 6, 4.0, 7.0), ("p", "3", 7, 3.0, 7.0), ("q", "4", 8, 9.0, -1.0)],
                                   "project_name string, key string, time_spent long, a double, b double")
    assert sorted(map(tuple, scale_features(matrix, ["a", "b"]).collect())) == [
        ("p", "1", 5, 0.0, 0.0), ("p", "2", 6, 1.0, 0.0), ("p", "3", 7, 0.5, 0.0), ("q", "4", 8, 0.0, 0.0)]
    assert select_features(matrix, ["b", "none"]).columns == ["project_name", "key", "time_spent", "b"]
    assert select_features(matrix, ["b", "none"], "drop").columns == ["project_name", "key", "time_spent", "a"]
    with pytest.raises(ValueError):
        select_features(matrix, [], "both")
