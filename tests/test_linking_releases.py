"""Linking, release assignment and interval versions: hand cases and brute force."""

import datetime as dt
import re


from forgeline.operators.linking import link_commits_to_issues, unlinked_commits
from forgeline.operators.releases import (assign_releases, assign_releases_traversal,
                                          interval_versions)
from forgeline.plans.workspace import Workspace
from tests.conftest import rows

COMMITS = "project_name string, commit_hash string, commit_message string, merge boolean"
DAY0 = dt.datetime(2020, 1, 1)


def day(n):
    return DAY0 + dt.timedelta(days=n)


def test_link_cases(spark):
    # issues and commit messages are made up for the test
    issues = spark.createDataFrame([("hive", "HIVE-1"), ("hive", "HIVE-12"), ("pig", "PIG-3")],
                                   "project_name string, key string")
    commits = spark.createDataFrame([
        ("hive", "c1", "hive-12, [HIVE-12]", False),
        ("hive", "c2", "HIVE-1x _HIVE-1 HIVE-01 HIVE-99", False),
        ("hive", "c3", "fix PIG-3 and (hive-1)", False),
        ("pig", "c4", "pig-3: done\nsecond line", True),
        ("hive", "c5", None, False),
    ], COMMITS)
    links = link_commits_to_issues(commits, issues)
    assert rows(links) == [("hive", "HIVE-1", "c3"), ("hive", "HIVE-12", "c1"), ("pig", "PIG-3", "c4")]
    un = unlinked_commits(commits, links)
    assert rows(un) == [("hive", "c2", True, False), ("hive", "c5", False, False)]


def test_links_match_brute_force(spark, sf001):
    ws = Workspace(spark, sf001)
    got = set(rows(ws.links))
    commits = ws.commits.select("project_name", "commit_hash", "commit_message").collect()
    keys = ws.issues.select("project_name", "key").collect()
    by_project = {}
    for k in keys:
        by_project.setdefault(k.project_name, []).append(k.key)
    want = set()
    for c in commits:
        for key in by_project.get(c.project_name, []):
            pat = r"(?<![^\W])" + re.escape(key) + r"(?![^\W])"
            if c.commit_message and re.search(pat, c.commit_message, re.IGNORECASE):
                want.add((c.project_name, key, c.commit_hash))
    assert got == want
    assert len(got) > 0


def _versions(spark, items):
    return spark.createDataFrame(
        [("p", v, s, d) for v, s, d in items],
        "project_name string, version string, version_seq long, author_date timestamp")


def _commits(spark, days, offsets=None):
    return spark.createDataFrame(
        [("p", f"c{i}", i, day(d), (offsets or {}).get(i, 0)) for i, d in enumerate(days)],
        "project_name string, commit_hash string, commit_seq long, author_date timestamp, "
        "author_timezone int")


def test_assign_releases_cases(spark):
    versions = _versions(spark, [("v1", 1, day(10)), ("v2", 2, day(20))])
    commits = _commits(spark, [5, 10, 11, 15, 21, 22])
    got = dict((r.commit_hash, r.version) for r in assign_releases(commits, versions).collect())
    assert got == {"c0": "v1", "c1": "v1", "c2": "v2", "c3": "v2"}
    trav = dict((r.commit_hash, r.version) for r in assign_releases_traversal(commits, versions).collect())
    assert trav == {"c0": "v1", "c1": "v1", "c2": "v1", "c3": "v2", "c4": "v2"}


def test_assign_releases_out_of_order_versions(spark):
    # v2 is dated before v1, so its interval is empty and v3 starts after v1's date
    versions = _versions(spark, [("v1", 1, day(10)), ("v2", 2, day(8)), ("v3", 3, day(30))])
    commits = _commits(spark, [1, 9, 10, 12, 31])
    got = dict((r.commit_hash, r.version) for r in assign_releases(commits, versions).collect())
    assert got == {"c0": "v1", "c1": "v1", "c2": "v1", "c3": "v3"}


def _pointer_traversal(commits, versions):
    hi, out, run = [], {}, None
    for v in sorted(versions, key=lambda v: v.version_seq):
        run = v.author_date if run is None else max(run, v.author_date)
        hi.append((v.version, run))
    probe = None
    for c in sorted(commits, key=lambda c: c.commit_seq):
        if probe is None:
            out[c.commit_hash] = hi[0][0]
        else:
            match = next((name for name, h in hi if probe <= h), None)
            if match is None:
                break
            out[c.commit_hash] = match
        probe = c.author_date if probe is None else max(probe, c.author_date)
    return out


def test_releases_match_brute_force(spark, sf001):
    ws = Workspace(spark, sf001)
    commits = ws.commits.collect()
    versions = ws.versions.collect()
    got = {(r.project_name, r.commit_hash): r.version for r in ws.releases.collect()}
    trav = {(r.project_name, r.commit_hash): r.version
            for r in assign_releases_traversal(ws.commits, ws.versions).collect()}
    want, want_trav = {}, {}
    for p in {c.project_name for c in commits}:
        pc = [c for c in commits if c.project_name == p]
        pv = sorted([v for v in versions if v.project_name == p], key=lambda v: v.version_seq)
        if not pv:
            continue
        bounds, run = [], None
        for v in pv:
            run = v.author_date if run is None else max(run, v.author_date)
            bounds.append((v.version, run))
        for c in pc:
            lo = None
            for name, h in bounds:
                if (lo is None or c.author_date > lo) and c.author_date <= h:
                    want[(p, c.commit_hash)] = name
                    break
                lo = h
        for h, name in _pointer_traversal(pc, pv).items():
            want_trav[(p, h)] = name
    assert got == want
    assert trav == want_trav


def test_interval_versions_case(spark):
    commits = _commits(spark, [0, 30, 60, 61, 100, 121, 122, 400])
    got = interval_versions(commits, 60).orderBy("version_seq").collect()
    assert [r.commit_hash for r in got] == ["c0", "c3", "c6", "c7"]
    assert [r.version for r in got] == ["1", "2", "3", "4"]
    assert [r.previous_version for r in got] == [None, "1", "2", "3"]


def test_interval_versions_use_local_dates_and_commit_order(spark):
    # commit order is not date order; an earlier-dated later commit never starts a version
    commits = _commits(spark, [0, 70, 20, 65, 140])
    got = [r.commit_hash for r in interval_versions(commits, 60).orderBy("version_seq").collect()]
    assert got == ["c0", "c1", "c4"]
    # +02:00 moves 23:00 UTC onto the next local day
    late = spark.createDataFrame(
        [("p", "a", 0, dt.datetime(2020, 1, 1, 0, 0), 0),
         ("p", "b", 1, dt.datetime(2020, 3, 1, 23, 0), -7200)],
        "project_name string, commit_hash string, commit_seq long, author_date timestamp, "
        "author_timezone int")
    assert len(interval_versions(late, 60).collect()) == 2
