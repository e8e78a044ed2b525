"""Risk of packages and missing effort: outcomes against plain Python, and models on histories made up for the test."""

from __future__ import annotations

import random
from datetime import datetime
from statistics import median

import pytest

from forgeline.operators import forecasts
from forgeline.plans import jobs
from forgeline.plans.workspace import Workspace
from forgeline.session import warehouse_dir

HISTORY = ("project_name string, version string, version_seq long, package string, "
           + ", ".join(f"{c} double" for c in forecasts.RISK_FEATURES) + ", needed_fix boolean")
REPORTS = ("project_name string, key string, type string, priority string, versions array<string>, summary string, "
           "description string, creator_name string, reporter string, creation_date timestamp_ntz, time_spent long")


def test_needed_fixes_match_a_plain_walk(spark, sf001):
    ws = Workspace(spark, sf001)
    seq = {(r.project_name, r.version): r.version_seq for r in ws.versions.collect()}
    bugs = {(r.project_name, r.key) for r in ws.issue_kinds.collect() if r.type == "Bug"}
    fixing = {(r.project_name, r.commit_hash) for r in ws.links.collect() if (r.project_name, r.key) in bugs}
    version = {(r.project_name, r.commit_hash): r.version for r in ws.releases.collect()}
    fixed = {(r.project_name, seq[r.project_name, version[r.project_name, r.commit_hash]], path.rpartition("/")[0])
             for r in ws.changes.collect() for path in (r.old_path, r.new_path)
             if path and path.lower().endswith(".java") and (r.project_name, r.commit_hash) in fixing
             and version.get((r.project_name, r.commit_hash))}
    last = {}
    for (project, _), n in seq.items():
        last[project] = max(n, last.get(project, 0))
    measured = [r for r in ws.static_metrics.collect() if (r.project_name, r.version) in seq]
    want = {(r.project_name, r.version, r.package):
            (r.project_name, seq[r.project_name, r.version] + 1, r.package) in fixed
            if seq[r.project_name, r.version] < last[r.project_name] else None for r in measured}
    history = forecasts.package_history(ws.static_metrics, ws.versions, ws.releases, ws.changes, ws.links,
                                        ws.issue_kinds.where("type = 'Bug'"), ws.smells).collect()
    assert {(r.project_name, r.version, r.package): r.needed_fix for r in history} == want
    assert len(history) == len(want) and True in want.values()

    found = jobs.rank_defect_risk(spark, sf001).collect()
    newest = {p: max(seq[r.project_name, r.version] for r in measured if r.project_name == p)
              for p in {r.project_name for r in measured}}
    assert ({(r.project_name, r.version, r.package): r.needed_fix for r in found}
            == {k: v for k, v in want.items() if seq[k[:2]] == newest[k[0]]})
    for project in newest:
        own = sorted((r for r in found if r.project_name == project), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r.risk, r.package.encode()))
        assert all(0 <= r.risk <= 1 for r in own)


def test_large_packages_rank_first_if_only_they_needed_fixes(spark):
    draw = random.Random(3)
    rows = []
    for seq in (1, 2, 3):
        for k in range(150):
            size = draw.randrange(10, 2000)
            others = [float(draw.randrange(size, 12 * size)) for _ in forecasts.RISK_FEATURES[1:]]
            rows.append(("p", f"v{seq}", seq, f"a/{k:03}", float(size), *others, size > 1234 if seq < 3 else None))
    history = spark.createDataFrame(rows, HISTORY).checkpoint()
    model, ranked, quality = forecasts.rank_defect_risk(history)
    size = {r[3]: r[4] for r in rows if r[2] == 3}
    large = [size[r.package] > 1234 for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    assert model and large == sorted(large, reverse=True)
    assert all(r.ranked_right > 0.95 for r in quality.collect())

    model, ranked, quality = forecasts.rank_defect_risk(history.where("version_seq = 3"))
    assert model is None and quality.count() == 0
    assert [r.risk for r in ranked.collect()] == [None] * 150


def test_ranking_quality_equals_all_pairs(spark):
    draw = random.Random(5)
    rows = [("p", draw.randrange(8) / 8, draw.random() < 0.3) for _ in range(80)] + [("q", 0.5, False)]
    found = forecasts.rank_quality(spark.createDataFrame(rows, "project_name string, risk double, needed_fix boolean")).collect()
    fixed, clean = ([r[1] for r in rows if r[0] == "p" and r[2] == kind] for kind in (True, False))
    want = sum((a > b) + (a == b) / 2 for a in fixed for b in clean) / len(fixed) / len(clean)
    quality = {r.project_name: r.ranked_right for r in found}
    assert quality["p"] == pytest.approx(want) and quality["q"] is None


def report(k, summary, spent, creator="Ada"):
    return ("p", f"P-{k}", "Bug", None, None, summary, None, creator, None, datetime(2020, 1, 1 + k % 28), spent)


def estimates(spark, rows):
    issues = forecasts.report_words(spark.createDataFrame(rows, REPORTS)).checkpoint()
    model, error = forecasts.fit_effort_estimator(issues.where("time_spent != 0"))
    found = forecasts.estimate_effort(model, issues.where("coalesce(time_spent, 0) = 0")).collect()
    return {r.key: r.estimate for r in found}, error.first()


def test_words_that_took_longer_raise_the_estimate(spark):
    rows = [report(k, f"Fix {'cache' if k % 4 == 0 else 'view'} {k % 7}", 36_000 if k % 4 == 0 else 3_600) for k in range(60)]
    rows += [report(84, "Fix cache", None), report(112, "Fix view", 0), report(140, "Fix view", None), report(141, None, None, None)]
    found, error = estimates(spark, rows)
    assert found["P-84"] > found["P-112"] == found["P-140"]
    assert set(found) == {"P-84", "P-112", "P-140", "P-141"} and all(3_600 <= e <= 36_000 for e in found.values())
    assert error.issues == 60


def test_noise_is_estimated_about_as_well_as_by_the_median(spark):
    draw = random.Random(1)
    spent = [600 * draw.randrange(1, 100) for _ in range(1500)]
    text = [" ".join(draw.choices("abcdefghijklmnop", k=6)) for _ in spent]
    found, _ = estimates(spark, [report(k, t, s if k >= 300 else None) for k, (t, s) in enumerate(zip(text, spent, strict=True))])
    middle = median(spent[300:])
    assert (median(abs(found[f"P-{k}"] - spent[k]) for k in range(300))
            <= 1.1 * median(abs(middle - spent[k]) for k in range(300)))


def test_effort_without_timed_issues_or_with_one(spark):
    found, error = estimates(spark, [report(1, "Fix cache", None)])
    assert found == {"P-1": None} and error.issues == 0
    found, _ = estimates(spark, [report(1, "Fix cache", None), report(2, "Fix view", 1_200)])
    assert found == {"P-1": pytest.approx(1_200)}


def test_model_and_error_are_saved(spark, sf001):
    found = jobs.estimate_missing_effort(spark, sf001)
    untimed = {(r.project_name, r.key) for r in Workspace(spark, sf001).issue_keys.collect() if not r.time_spent}
    assert {(r.project_name, r.key) for r in found.collect()} == untimed
    assert spark.read.parquet(warehouse_dir(spark) + "/models/missing_effort_evaluation").first().issues > 0
