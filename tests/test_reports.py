"""Report operators on small hand-made tables, and approximate bounds on real data."""

import datetime as dt

from pyspark.sql import functions as F

from forgeline.operators import approx, reports
from forgeline.plans.workspace import Workspace
from tests.conftest import rows

ISSUES = ("project_name string, key string, time_spent long, type string, priority string, "
          "creation_date timestamp_ntz, resolution_date timestamp_ntz, resolution string")


def _issues(spark, items):
    return spark.createDataFrame(items, ISSUES)


def test_issue_key_gaps(spark):
    t = dt.datetime(2020, 1, 1)
    iss = _issues(spark, [("p", k, None, None, None, t, None, None)
                          for k in ("P-1", "P-2", "P-5", "P-9", "P-9x", "NOKEY", "P-010")])
    assert rows(reports.issue_key_gaps(iss)) == [("p", 3, 4, 2), ("p", 6, 8, 3)]


def test_lead_time_and_effort_stats(spark):
    t = dt.datetime(2020, 1, 1)
    iss = _issues(spark, [
        ("p", "P-1", 60, "Bug", "Major", t, t + dt.timedelta(hours=30), "Fixed"),
        ("p", "P-2", 120, "Bug", "Major", t, t - dt.timedelta(hours=2), "Fixed"),
        ("p", "P-3", 30, "Bug", None, t, None, None),
        ("p", "P-4", 10, "Bug", "Major", t, None, None)])
    assert rows(reports.issue_lead_time(iss), "key", "lead_hours") == [("P-1", 30.0), ("P-2", -2.0)]
    times = iss.select("project_name", "key", "time_spent")
    got = rows(reports.effort_by_issue_type(times, iss), "type", "priority", "n", "total_time",
               "mean_time", "median_time")
    assert got == [("Bug", "Major", 3, 190, 190 / 3, 60.0), ("Bug", None, 1, 30, 30.0, 30.0)]


def test_coverage_and_version_effort(spark):
    t = dt.datetime(2020, 1, 1)
    iss = _issues(spark, [("p", "P-1", 60, "Bug", "M", t, None, None),
                          ("p", "P-2", 0, "Bug", "M", t, None, None),
                          ("p", "P-3", None, "Bug", "M", t, None, None),
                          ("q", "Q-1", None, "Bug", "M", t, None, None)])
    links = spark.createDataFrame([("p", "P-1", "c1"), ("p", "P-1", "c2"), ("p", "P-2", "c2")],
                                  "project_name string, key string, commit_hash string")
    cov = rows(reports.issue_link_coverage(iss, links))
    assert cov == [("p", 3, 1, 2, 1, 1.0), ("q", 1, 0, 0, 0, None)]
    rel = spark.createDataFrame([("p", "c1", "v1"), ("p", "c2", "v1")],
                                "project_name string, commit_hash string, version string")
    assert rows(reports.version_issue_effort(rel, links, iss)) == [("p", "v1", 2, 1, 60)]


def test_smell_trend(spark):
    smells = spark.createDataFrame(
        [("p", "v1", "God Class"), ("p", "v1", "God Class"), ("p", "v1", "Long Method"),
         ("p", "v2", "God Class"), ("p", "v3", "Feature Envy")],
        "project_name string, version string, smell string")
    versions = spark.createDataFrame([("p", "v1", None), ("p", "v2", "v1"), ("p", "v3", "v2")],
                                     "project_name string, version string, previous_version string")
    got = rows(reports.smell_trend(smells, versions))
    assert got == [("p", "v1", "god_class", 2, None, None), ("p", "v1", "long_method", 1, None, None),
                   ("p", "v2", "god_class", 1, 2, -1), ("p", "v2", "long_method", 0, 1, -1),
                   ("p", "v3", "feature_envy", 1, 0, 1), ("p", "v3", "god_class", 0, 1, -1)]


def test_top_k_ties_and_buckets(spark):
    changes = spark.createDataFrame(
        [("p", f"c{i}", f"f{j:03d}", None) for j in range(40) for i in range(j % 7 + 1)],
        "project_name string, commit_hash string, new_path string, old_path string")
    top = reports.top_changed_files(changes).orderBy("rank").collect()
    counts = {}
    for j in range(40):
        counts[f"f{j:03d}"] = j % 7 + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.path, r.n_commits) for r in top] == want
    assert [r.rank for r in top] == list(range(1, 11))


def test_approximate_bounds(spark, sf001):
    ws = Workspace(spark, sf001)
    exact = {(r.project_name, r.version): r.n for r in
             ws.releases.join(ws.commits, ["project_name", "commit_hash"])
             .groupBy("project_name", "version").agg(F.countDistinct("author").alias("n")).collect()}
    for r in approx.approx_distinct_authors(ws.releases, ws.commits).collect():
        e = exact[(r.project_name, r.version)]
        assert abs(r.n_authors_approx - e) <= max(1, 0.05 * e)
    values = {}
    for r in ws.issue_times.collect():
        values.setdefault(r.project_name, []).append(r.time_spent)
    for r in approx.approx_effort_quantiles(ws.issue_times).collect():
        v = sorted(values[r.project_name])
        n = len(v)
        lo = v.index(r.value) + 1
        hi = n - v[::-1].index(r.value)
        target = r.q * n
        assert lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n)
    hot = {(r.project_name, r.path): r.est_count for r in approx.approx_hot_files(ws.changes).collect()}
    paths = reports.change_path(ws.changes).where("path is not null")
    true = {(r.project_name, r.path): r.n for r in
            paths.groupBy("project_name", "path").agg(F.count("*").alias("n")).collect()}
    totals = {r.project_name: r.n for r in paths.groupBy("project_name").agg(F.count("*").alias("n")).collect()}
    for (p, path), n in true.items():
        if n >= 0.01 * totals[p]:
            assert hot[(p, path)] <= n and hot[(p, path)] >= n - 0.005 * totals[p]
    for (p, path) in hot:
        assert true[(p, path)] >= 0.005 * totals[p]


def test_package_churn_and_version_span(spark):
    # commits, paths and versions are made up for the test
    changes = spark.createDataFrame(
        [("p", "c1", "a/A.java", "a/A.java", 3, 1), ("p", "c1", "a/B.JAVA", None, 2, 0),
         ("p", "c2", None, "a/C.java", 0, 5), ("p", "c2", "a/x.xml", "a/x.xml", 9, 9),
         ("p", "c3", "b/D.java", "b/D.java", 1, 1)],
        "project_name string, commit_hash string, new_path string, old_path string, "
        "lines_added long, lines_removed long")
    rel = spark.createDataFrame([("p", "c1", "v1"), ("p", "c2", "v2"), ("p", "c3", "v2")],
                                "project_name string, commit_hash string, version string")
    got = rows(reports.package_churn(rel, changes))
    assert got == [("p", "v1", "a", 2, 1, 5, 1, 4), ("p", "v2", "a", 1, 1, 0, 5, -5),
                   ("p", "v2", "b", 1, 1, 1, 1, 0)]
    links = spark.createDataFrame([("p", "P-1", "c1"), ("p", "P-1", "c3"), ("p", "P-2", "c2")],
                                  "project_name string, key string, commit_hash string")
    versions = spark.createDataFrame([("p", "v1", 1), ("p", "v2", 2)],
                                     "project_name string, version string, version_seq long")
    span = rows(reports.issue_version_span(links, rel, versions))
    assert span == [("p", "P-1", 2, "v1", "v2", 2), ("p", "P-2", 1, "v2", "v2", 1)]
