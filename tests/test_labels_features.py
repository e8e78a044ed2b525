"""Trimming, labels and the per-issue features of the mock project."""

import random
from itertools import combinations

from forgeline.operators import features as feat
from forgeline.operators import labels as lab
from tests.conftest import rows

VALUES = [10, 15, 20, 30, 50, 70, 100]


def _times(spark, values, project="p"):
    return spark.createDataFrame([(project, f"K-{i}", v) for i, v in enumerate(values)],
                                 "project_name string, key string, time_spent long")


def _labels(df):
    return [r.label for r in df.orderBy("time_spent").collect()]


def test_discretize_cases(spark):
    t = _times(spark, VALUES)
    assert _labels(lab.discretize_quantile(t)) == ["Low"] * 3 + ["Medium"] * 2 + ["High"] * 2
    assert _labels(lab.discretize_width(t)) == ["Low"] * 4 + ["Medium"] * 2 + ["High"]
    assert _labels(lab.discretize_quantile(_times(spark, [1, 1, 1, 1, 2]))) == ["Medium"] * 5
    assert _labels(lab.discretize_width(_times(spark, [5, 5]))) == ["Medium"] * 2


def squares(groups):
    return sum(sum((v - sum(g) / len(g)) ** 2 for v in g) for g in groups)


def test_kmeans_has_the_least_squares(spark):
    pick = random.Random(6)
    groups = {str(k): [pick.choice([1, 3, 10]) * pick.randrange(1, 40) for _ in range(pick.randrange(3, 30))] for k in range(40)}
    groups |= {"example": [10, 15, 20, 30, 50, 70, 100], "few": [3, 3, 9], "huge": [10 ** 12 + k for k in (0, 0, 1, 5, 6)]}
    t = spark.createDataFrame([(p, str(i), v) for p, vs in groups.items() for i, v in enumerate(vs)],
                              "project_name string, key string, time_spent long")
    found = {}
    for r in lab.discretize_kmeans(t).collect():
        assert r.label == ["Low", "Medium", "High"][r.rank - 1]
        found.setdefault(r.project_name, {}).setdefault(r.rank, []).append(r.time_spent)
    for p, vs in groups.items():
        values = sorted(set(vs))
        if len(values) < 3:
            assert list(found[p]) == [2]
            continue
        clusters = [found[p][k] for k in (1, 2, 3)]
        assert max(clusters[0]) < min(clusters[1]) and max(clusters[1]) < min(clusters[2])
        assert squares(clusters) <= 1e-6 + min(
            squares([[v for v in vs if v < a], [v for v in vs if a <= v < b], [v for v in vs if v >= b]])
            for a, b in combinations(values[1:], 2))
    assert [sum(g) / len(g) for _, g in sorted(found["example"].items())] == [18.75, 60, 100]


def test_trims(spark):
    t = _times(spark, VALUES)
    assert sorted(r.time_spent for r in lab.trim_near_max(t).collect()) == VALUES[:-1]
    assert sorted(r.time_spent for r in lab.trim_percentile(t).collect()) == VALUES[:-1]
    assert lab.trim_near_max(_times(spark, [4, 4])).count() == 0


def h(c):
    """Mock commit hashes are the letter repeated 40 times."""
    return c * 40


def _mock(spark):
    """The ten-commit mock project: commit, path, version, key, time spent."""
    spec = [("a", "root/one/test.java", "1", "TEST-1", 1800),
            ("b", "root/one/test.java", "2", "TEST-1", 1800),
            ("c", "root/one/secondtest.java", "1", "TEST-2", 4200),
            ("d", "root/one/test.java", "2", "TEST-3", 1200),
            ("e", "root/one/two/unittest.java", "2", "TEST-3", 1200),
            ("f", "root/one/two/secondunittest.java", "3", "TEST-3", 1200),
            ("g", "root/three/normal.java", "4", "TEST-3", 1200),
            ("h", "root/three/testnormal.java", "4", "TEST-4", 3000),
            ("i", "root/three/secondtestnormal.java", "4", "TEST-5", None),
            ("j", "root/three/normal.java", "4", "TEST-5", None)]
    issues = spark.createDataFrame(sorted({("test", k, t) for _, _, _, k, t in spec}),
                                   "project_name string, key string, time_spent long")
    links = spark.createDataFrame([("test", k, h(c)) for c, _, _, k, _ in spec],
                                  "project_name string, key string, commit_hash string")
    releases = spark.createDataFrame([("test", h(c), v) for c, _, v, _, _ in spec],
                                     "project_name string, commit_hash string, version string")
    changes = spark.createDataFrame(
        [("test", h(c), None if c == "h" else p, p, 1, 0) for c, p, _, _, _ in spec],
        "project_name string, commit_hash string, old_path string, new_path string, "
        "lines_added long, lines_removed long")
    return issues, links, releases, changes


def test_mock_project(spark):
    issues, links, releases, changes = _mock(spark)
    assert [r.key for r in feat.issue_times(issues).orderBy("key").collect()] == \
        ["TEST-1", "TEST-2", "TEST-3", "TEST-4"]
    pk = feat.issue_packages(releases, changes, links, issues)
    assert rows(pk, "key", "package", "version") == [
        ("TEST-1", "root/one", "1"), ("TEST-1", "root/one", "2"), ("TEST-2", "root/one", "1"),
        ("TEST-3", "root/one", "2"), ("TEST-3", "root/one/two", "2"),
        ("TEST-3", "root/one/two", "3"), ("TEST-3", "root/three", "4")]
    icm = feat.issue_commit_metrics(links, releases, changes)
    assert rows(icm, "key", "n_commits") == [("TEST-1", 2), ("TEST-2", 1), ("TEST-3", 4),
                                             ("TEST-4", 1), ("TEST-5", 2)]


def test_standardize_columns(spark):
    df = spark.createDataFrame(
        [("ambari", "1.4", 16, "A", 2, 663, 6, 7), ("zookeeper", "2.0", 122, "B", 5, 123, 3, 4)],
        "project string, version string, code_churn long, package string, ambiguous_interface long, "
        "broken_modularization long, `Rename Parameter` long, `Rename Attribute` long")
    from forgeline import vocab
    out = feat.standardize_columns(df, [vocab.ALL_REFACTORING_TYPES, vocab.ALL_SMELL_TYPES])
    assert out.columns[:4] == ["project", "version", "code_churn", "package"]
    assert len(out.columns) == 4 + 75 + 38
    got = out.orderBy("project").select("rename_parameter", "extract_method", "ambiguous_interface").collect()
    assert [tuple(r) for r in got] == [(6.0, 0.0, 2.0), (3.0, 0.0, 5.0)]


def test_combined_package_features_match_separate_ones(spark, sf001):
    from forgeline.plans.workspace import Workspace
    ws = Workspace(spark, sf001)
    both = feat.issue_package_features(ws.issue_packages, ws.static_metrics, ws.package_smells)
    a = feat.issue_package_metrics(ws.issue_packages, ws.static_metrics)
    b = feat.issue_smells(ws.issue_packages, ws.package_smells)
    sep = a.join(b, ["project_name", "key"]).select(*both.columns)
    assert both.count() == sep.count() > 0
    assert both.exceptAll(sep).count() == 0
