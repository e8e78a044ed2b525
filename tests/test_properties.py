"""Property tests of the effort labels and trims against small Python models."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forgeline.operators import labels as lab

VALUES = st.dictionaries(st.sampled_from(["p", "q", "r"]),
                         st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=25),
                         min_size=1, max_size=3)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, data):
    rows = [(p, f"{p}-{i}", v) for p, vs in data.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "project_name string, key string, time_spent long")


def _percentile(values, q):
    """Linear interpolation between closest ranks, in the same float steps as the engine."""
    v = sorted(float(x) for x in values)
    pos = (len(v) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi:
        return v[lo]
    return (hi - pos) * v[lo] + (pos - lo) * v[hi]


def _rank(x, e1, e2):
    return 1 if x <= e1 else (2 if x <= e2 else 3)


@SETTINGS
@given(VALUES)
def test_quantile_labels(spark, data):
    got = {(r.project_name, r.key): r.rank for r in lab.discretize_quantile(_frame(spark, data)).collect()}
    for p, vs in data.items():
        edges = [_percentile(vs, q) for q in (0.0, 1 / 3, 2 / 3, 1.0)]
        for i, x in enumerate(vs):
            want = 2 if len(set(edges)) < 4 else _rank(x, edges[1], edges[2])
            assert got[(p, f"{p}-{i}")] == want


@SETTINGS
@given(VALUES)
def test_width_labels(spark, data):
    got = {(r.project_name, r.key): r.rank for r in lab.discretize_width(_frame(spark, data)).collect()}
    for p, vs in data.items():
        mn, mx = float(min(vs)), float(max(vs))
        e1, e2 = mn + (mx - mn) * (1 / 3), mn + (mx - mn) * (2 / 3)
        for i, x in enumerate(vs):
            want = 2 if mn == mx else _rank(x, e1, e2)
            assert got[(p, f"{p}-{i}")] == want


@SETTINGS
@given(VALUES)
def test_trims(spark, data):
    df = _frame(spark, data)
    near = {(r.project_name, r.key) for r in lab.trim_near_max(df).collect()}
    pct = {(r.project_name, r.key) for r in lab.trim_percentile(df).collect()}
    for p, vs in data.items():
        m = max(vs)
        p95 = _percentile(vs, 0.95)
        for i, x in enumerate(vs):
            assert ((p, f"{p}-{i}") in near) == (x < m - 0.1 * m)
            assert ((p, f"{p}-{i}") in pct) == (x < p95)


KEYS = ["AB-1", "AB-12", "XY-3", "Ab_C-7"]
PIECES = st.sampled_from(["AB-1", "ab-12", "AB-123", "xy-3", "XY-30", "_", "x", "9", " ", "-", ":",
                          "[", "]", "é", "Ω", "\n", "ab_c-7", "AB-01", ",", "2"])


@SETTINGS
@given(st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=12))
def test_links_match_regex_model(spark, messages):
    import re

    from forgeline.operators.linking import link_commits_to_issues
    issues = spark.createDataFrame([("p", k) for k in KEYS], "project_name string, key string")
    # commit messages are made up for the test
    commits = spark.createDataFrame([("p", f"c{i}", m) for i, m in enumerate(messages)],
                                    "project_name string, commit_hash string, commit_message string")
    got = {(r.key, r.commit_hash) for r in link_commits_to_issues(commits, issues).collect()}
    want = {(k, f"c{i}") for i, m in enumerate(messages) for k in KEYS
            if re.search(r"(?<![^\W])" + re.escape(k) + r"(?![^\W])", m, re.IGNORECASE)}
    assert got == want
