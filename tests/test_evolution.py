"""File histories, faulty commits, files that change together and smell effects against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from forgeline.operators import evolution
from forgeline.plans import jobs
from forgeline.plans.workspace import Workspace
from tests.conftest import rows

CHANGES = "project_name string, commit_hash string, file_seq int, old_path string, new_path string"
COMMITS = "project_name string, commit_hash string, commit_seq long"


@pytest.fixture(scope="module")
def history(spark, sf001):
    """Changes of all projects in commit order."""
    ws = Workspace(spark, sf001)
    order = {(r.project_name, r.commit_hash): r.commit_seq for r in ws.commits.collect()}
    changes = [(r.project_name, order[r.project_name, r.commit_hash], r) for r in ws.changes.collect()]
    return sorted(changes, key=lambda x: (x[0], x[1], x[2].file_seq))


def plain_histories(changes):
    """Walk all changes in order, keeping the latest one that left each path."""
    found, left, pending, at = {}, {}, [], None
    for project, seq, r in changes:
        if at != (project, seq):
            left.update(pending)
            pending, at = [], (project, seq)
        key = (project, r.commit_hash, r.file_seq)
        before = left.get((project, r.old_path)) if r.old_path is not None else None
        found[key] = ((*found[before][:2], found[before][2] + 1) if before
                      else (r.commit_hash, r.old_path if r.new_path is None else r.new_path, 1))
        if r.new_path is not None:
            pending.append(((project, r.new_path), key))
    return found


def test_histories_match_a_walk(spark, sf001, history):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.file_histories(spark, sf001).collect()}
    want = plain_histories(history)
    assert found == want and max(n for *_, n in want.values()) > 5


def test_a_chain_of_ten_thousand_renames(spark):
    n = 10_000
    changes = [("p", f"c{k}", 0, f"f{k - 1}" if k else None, f"f{k}") for k in range(n)]
    commits = [("p", f"c{k}", 3 * k) for k in range(n)]
    found = evolution.file_histories(spark.createDataFrame(changes, CHANGES), spark.createDataFrame(commits, COMMITS))
    assert sorted(tuple(r)[3:] for r in found.collect()) == [("c0", "f0", k + 1) for k in range(n)]


def test_a_path_used_again_starts_anew(spark):
    steps = [[(None, "a")], [("a", "a")], [("a", "b"), ("b", "c")], [("b", "b")], [(None, "a"), ("a", None)], [("x", None)]]
    changes = [("p", str(k), i, *paths) for k, step in enumerate(steps) for i, paths in enumerate(step)]
    commits = [("p", str(k), k) for k in range(len(steps))]
    found = evolution.file_histories(spark.createDataFrame(changes, CHANGES), spark.createDataFrame(commits, COMMITS))
    assert rows(found, "commit_hash", "file_seq", "origin_commit", "origin_path", "change_no") == [
        ("0", 0, "0", "a", 1), ("1", 0, "0", "a", 2), ("2", 0, "0", "a", 3), ("2", 1, "2", "c", 1),
        ("3", 0, "0", "a", 4), ("4", 0, "4", "a", 1), ("4", 1, "0", "a", 3), ("5", 0, "5", "x", 1)]


def test_faulty_commits_match_a_walk(spark, sf001, history):
    ws = Workspace(spark, sf001)
    bugs = {(r.project_name, r.key) for r in ws.issues.where("type = 'Bug'").collect()}
    fixed = defaultdict(list)
    for r in ws.links.collect():
        if (r.project_name, r.key) in bugs:
            fixed[r.project_name, r.commit_hash].append(r.key)
    latest, want, pending, at = {}, Counter(), {}, None

    def lines(r, sign):
        return [x[1:] for x in (r.diff or "").split("\n")
                if x.startswith(sign) and not x.startswith(3 * sign) and x[1:].strip()]

    for project, seq, r in history:
        if at != (project, seq):
            latest.update(pending)
            pending, at = {}, (project, seq)
        for line in lines(r, "-") if (r.old_path or "").lower().endswith(".java") else []:
            if origin := latest.get((project, r.old_path, line)):
                for key in fixed.get((project, r.commit_hash), []):
                    want[project, key, r.commit_hash, r.old_path, origin] += 1
        pending.update({(project, r.new_path, line): r.commit_hash for line in lines(r, "+")})
    assert {tuple(r)[:5]: r.n_lines for r in jobs.fault_inducing_commits(spark, sf001).collect()} == want
    assert want


def plain_pairs(touched, least):
    single = Counter((p, f) for (p, _), files in touched.items() for f in files)
    pairs = Counter((p, *pair) for (p, _), files in touched.items() for pair in combinations(sorted(files), 2))
    return sorted((p, a, b, n, n / single[p, a], n / single[p, b]) for (p, a, b), n in pairs.items() if n >= least)


def test_pairs_match_all_combinations(spark, sf001, history):
    touched = defaultdict(set)
    for project, _, r in history:
        touched[project, r.commit_hash].add(r.old_path if r.new_path is None else r.new_path)
    for least in (2, 4):
        assert rows(jobs.co_changed_files(spark, sf001, least)) == plain_pairs(touched, least)


def test_a_commit_of_ten_thousand_files(spark):
    changes = [("p", "big", k, None, f"f{k}") for k in range(10_000)]
    changes += [("p", f"c{k % 3}", k, f"f{k}", None) for k in range(60)]
    found = rows(evolution.co_changed_files(spark.createDataFrame(changes, CHANGES)))
    assert found == plain_pairs({("p", "big"): {f"f{k}" for k in range(60)},  # others changed once
                                 **{("p", f"c{i}"): {f"f{k}" for k in range(i, 60, 3)} for i in range(3)}}, 2)


def test_smells_of_refactored_packages(spark):
    smells = [("p", v, package) for v, packages in {"1": "aabc", "2": "abbd", "4": "a"}.items() for package in packages]
    versions = [("p", "1", None), ("p", "2", "1"), ("p", "3", "2"), ("p", "4", "3"), ("q", "1", None)]
    found = evolution.refactoring_smell_effect(
        spark.createDataFrame([("p", "x", "a", "Extract Method"), ("p", "x", "a", "Extract Method"),
                               ("p", "y", "e", "Extract Method"), ("p", "y", "b", "Move Class"), ("p", "y", None, "Move Class"),
                               ("p", "z", "a", "Move Class")],
                              "project_name string, commit_hash string, package string, refactoring_type string"),
        spark.createDataFrame([("p", "x", "2"), ("p", "y", "2"), ("p", "z", "4")],
                              "project_name string, commit_hash string, version string"),
        spark.createDataFrame(smells, "project_name string, version string, package string"),
        spark.createDataFrame(versions, "project_name string, version string, previous_version string"))
    # Only version 2 has smells before and after: a 2 to 1, b 1 to 2, c 1 to 0, d 0 to 1, e never any.
    assert {r.refactoring: tuple(r)[1:] for r in found.collect()} == {
        "extract_method": (2, 1, 0, -0.5), "move_class": (1, 0, 1, 1.0), None: (2, 1, 1, 0.0)}
