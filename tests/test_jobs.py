"""End-to-end jobs on the smallest tables: stored tables, laws and streaming."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forgeline.plans import jobs
from forgeline.plans.workspace import Workspace
from forgeline.sources.raw import RAW_SCHEMAS
from forgeline.sources.staged import read_staged_csv
from tests.conftest import rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Exports whose tables are folders of several files: eight commits, each naming an issue of its own."""
    home = tmp_path_factory.mktemp("folders")
    day = "2024-01-02T03:04:05+00:00"
    commits = [(f"{k:040x}", "p", k, f"AB-{k} done", "a", day, "a", day, True, [], []) for k in range(8)]
    page = "<table><tbody><tr><td class='issuekey'>AB-{0}</td><td class='timespent'>{0}</td></tr></tbody></table>"
    pages = [(k, "p", 0, dt.datetime(2024, 1, 2), page.format(k).replace("'", '"')) for k in range(8)]
    for name, made in (("commit_export", commits), ("issue_pages", pages)):
        spark.createDataFrame(made, RAW_SCHEMAS[name]).repartition(3).write.parquet(f"{home}/{name}.parquet")
    return str(home)


def test_stream_commits_from_a_folder_of_files(spark, folders):
    assert rows(jobs.stream_commit_ingest(spark, folders)) == rows(Workspace(spark, folders).commits)


def test_stream_links_from_folders_of_files(spark, folders):
    found = rows(jobs.stream_issue_links(spark, folders))
    assert found == [("p", f"AB-{k}", f"{k:040x}") for k in range(8)]


def test_effort_models(spark, small):
    report = jobs.train_effort_classifier(spark, small).collect()
    total = sum(r.n_train for r in report)
    majority = max(r.n_train for r in report) / total
    accuracy = sum(r.n_train * r.train_accuracy for r in report) / total
    assert accuracy >= majority - 0.05
    p1 = rows(jobs.predict_effort_class(spark, small))
    p2 = rows(jobs.predict_effort_class(spark, small))
    assert p1 == p2 and {r[2] for r in p1} <= {"Low", "Medium", "High"}


def test_prediction_reads_stored_features(spark, small, tmp_path, monkeypatch):
    """Without a saved model, scoring starts from the features stored for training and parses no export again."""
    monkeypatch.setattr(jobs, "model_path", lambda _: str(tmp_path / "model"))
    assert not jobs.predict_effort_class(spark, small).inputFiles()


def test_stream_issue_upsert_from_a_folder_of_files(spark, folders):
    found = rows(jobs.stream_issue_upsert(spark, folders), "key", "time_spent", "page_id")
    assert found == [(f"AB-{k}", k, k) for k in range(8)]


def test_effort_classification_laws(spark, small):
    from forgeline.plans.jobs import training_set
    confusion = jobs.effort_classification(spark, small).collect()
    labelled = training_set(Workspace(spark, small))
    per_label = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert sum(r.n for r in confusion) == sum(per_label.values())
    for label, n in per_label.items():
        assert sum(r.n for r in confusion if r.actual_label == label) == n
    assert {r.predicted_label for r in confusion} <= {"Low", "Medium", "High"}
