"""Jobs: each reads a folder of raw exports and returns one result DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file
per raw table (``commit_export.parquet``, ``issue_pages.parquet``, ...).
Jobs whose purpose is to produce a stored table write it, partitioned by
project, under the warehouse folder (:func:`forgeline.session.warehouse_dir`)
and return the stored rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.operators import approx, audits
from forgeline.operators import code as code_ops
from forgeline.operators import evolution, forecasts
from forgeline.operators import features as feat
from forgeline.operators import labels as lab
from forgeline import vocab
from forgeline.operators import linking as link_ops
from forgeline.operators import models
from forgeline.operators import releases as rel_ops
from forgeline.operators import reports as rep
from forgeline.plans import dataset
from forgeline.plans.tables import path_exists, write_and_read
from forgeline.plans.workspace import Workspace
from forgeline.session import checkpoint_dir, warehouse_dir
from forgeline.sources import commits as commit_src
from forgeline.sources import issues as issue_src
from forgeline.sources import staged
from forgeline.streaming import incremental

# --- stored history tables -------------------------------------------------


def _exports(spark: SparkSession, data_dir: str) -> Workspace:
    """Tables parsed from the exports, whatever is stored."""
    return Workspace(spark, data_dir, exports_only=True)


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared projects with lower-cased names; writes the ``projects`` table."""
    return write_and_read(spark, _exports(spark, data_dir).catalog, "projects")


def ingest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed commits table from the commit export; writes ``commits``."""
    return write_and_read(spark, _exports(spark, data_dir).commits, "commits")


def ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per modified file of each commit; writes ``changes``."""
    return write_and_read(spark, _exports(spark, data_dir).changes, "changes")


def ingest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed issues parsed from saved tracker pages; writes ``issues``."""
    return dataset.store_issues(spark, _exports(spark, data_dir).raw.issue_pages).select(*issue_src.ISSUE_COLUMNS)


def ingest_refactorings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened refactoring reports; writes ``refactorings``."""
    return write_and_read(spark, _exports(spark, data_dir).refactorings, "refactorings")


def ingest_smells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the smell reports, one row per reported smell; writes ``smells``."""
    return write_and_read(spark, _exports(spark, data_dir).smells, "smells")


def tag_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered versions from the tag listings; writes ``versions``."""
    return write_and_read(spark, _exports(spark, data_dir).versions, "versions")


def assign_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit-to-version assignment; writes ``commit_releases``."""
    return write_and_read(spark, _exports(spark, data_dir).releases, "commit_releases")


def link_commits_to_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit-to-issue links by keys named in messages; writes ``commit_issues``."""
    return write_and_read(spark, _exports(spark, data_dir).links, "commit_issues")


def package_static_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version and package static metrics; writes ``static_metrics``."""
    return write_and_read(spark, _exports(spark, data_dir).static_metrics, "static_metrics")


# --- versions and commits --------------------------------------------------


def assign_releases_traversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release assignment as a forward-only traversal in commit order."""
    ws = Workspace(spark, data_dir)
    return rel_ops.assign_releases_traversal(ws.commits, ws.versions)


def interval_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions cut every 60 days of history instead of by tags."""
    return rel_ops.interval_versions(Workspace(spark, data_dir).commits, 60)


def exclude_versions(spark: SparkSession, data_dir: str, table: DataFrame | None = None,
                     done: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows of a table, by default the tag versions, whose version is still to be processed.

    Without a list of (project, version), versions with static metrics count as done.
    """
    ws = Workspace(spark, data_dir)
    finished = (ws.static_metrics.select("project_name", "version").distinct() if done is None
                else spark.createDataFrame(list(done), "project_name string, version string"))
    return rel_ops.exclude_versions(ws.versions if table is None else table, finished)


def build_interval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and effort per 60-day interval; writes ``interval_versions`` and ``interval_releases``."""
    ws = Workspace(spark, data_dir)
    intervals = write_and_read(spark, rel_ops.interval_versions(ws.commits, 60), "interval_versions")
    released = write_and_read(spark, rel_ops.assign_releases(ws.commits, intervals), "interval_releases")
    return rel_ops.interval_history(intervals, released, ws.changes, ws.refactorings, ws.links, ws.issue_keys)


def package_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven static metrics of every Java package in every version."""
    return feat.package_metrics(Workspace(spark, data_dir).static_metrics)


def change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and complexity of every changed file after each commit; writes ``change_metrics``."""
    return write_and_read(spark, code_ops.change_metrics(Workspace(spark, data_dir).raw.commit_export),
                          "change_metrics")


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that own at least one commit, oldest first."""
    ws = Workspace(spark, data_dir)
    return rel_ops.version_history(ws.versions, ws.releases)


def search_commit_messages(spark: SparkSession, data_dir: str,
                           pattern: str = "revert|backport") -> DataFrame:
    """Commits whose message matches a regular expression, ignoring case."""
    return link_ops.search_commit_messages(Workspace(spark, data_dir).commits, pattern)


def unlinked_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits linked to no known issue, flagged when they name a key-shaped word."""
    ws = Workspace(spark, data_dir)
    return link_ops.unlinked_commits(ws.commits, ws.links)


def quarantine_commit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid commit records with reasons.

    Writes them to ``commit_quarantine`` and writes the commits of the valid
    records (bad hash, date or project excluded) to ``commits_valid``.
    """
    ws = Workspace(spark, data_dir)
    bad = commit_src.quarantine_commit_records(ws.raw.commit_export, ws.catalog)
    good = commit_src.ingest_commits(commit_src.valid_records(ws.raw.commit_export, ws.catalog))
    write_and_read(spark, good, "commits_valid")
    return write_and_read(spark, bad, "commit_quarantine", partition_by=None)


def validate_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable cells of saved tracker pages; writes ``issue_page_quarantine``."""
    bad = issue_src.validate_issue_pages(Workspace(spark, data_dir).raw.issue_pages)
    return write_and_read(spark, bad, "issue_page_quarantine", partition_by=None)


# --- source code -----------------------------------------------------------


def scan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Java files of each checked-out version."""
    return Workspace(spark, data_dir).scanned


def file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexical code lines, tokens and complexity of each Java file."""
    return Workspace(spark, data_dir).file_metrics


def distinct_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directories holding Java files, per project and version."""
    return code_ops.distinct_packages(Workspace(spark, data_dir).scanned)


def source_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Java source roots of each version."""
    return code_ops.source_roots(Workspace(spark, data_dir).scanned)


def assign_source_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Java file with its deepest enclosing source root."""
    ws = Workspace(spark, data_dir)
    return code_ops.assign_source_roots(ws.scanned, code_ops.source_roots(ws.scanned))


def changed_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Java files added, modified, deleted or unchanged between snapshots."""
    ws = Workspace(spark, data_dir)
    return code_ops.changed_source_files(ws.raw.source_files, ws.versions)


# --- features --------------------------------------------------------------


def issue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues with a recorded, non-zero time spent."""
    return Workspace(spark, data_dir).issue_times


def issue_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touched Java packages per timed issue, old path and version."""
    return Workspace(spark, data_dir).issue_packages


def issue_commit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added, removed, churn and Java file changes per issue."""
    ws = Workspace(spark, data_dir)
    return feat.issue_commit_metrics(ws.links, ws.releases, ws.changes)


def issue_package_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed package metrics of the package versions each issue touched."""
    ws = Workspace(spark, data_dir)
    return feat.issue_package_metrics(ws.issue_packages, ws.static_metrics)


def issue_refactorings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refactoring counts by type per timed issue."""
    ws = Workspace(spark, data_dir)
    return feat.issue_refactorings(ws.refactorings, ws.links, ws.issue_keys)


def package_refactorings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refactoring counts by type per package version of timed-issue commits."""
    ws = Workspace(spark, data_dir)
    return feat.package_refactorings(ws.refactorings, ws.releases, ws.links, ws.issue_keys)


def package_smells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smell counts by type per package version."""
    return Workspace(spark, data_dir).package_smells


def issue_smells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed smell counts of the package versions each issue touched."""
    ws = Workspace(spark, data_dir)
    return feat.issue_smells(ws.issue_packages, ws.package_smells)


def package_version_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static metrics, smells and linked refactorings side by side per package version."""
    ws = Workspace(spark, data_dir)
    return feat.package_version_features(
        ws.static_metrics, ws.package_smells,
        feat.package_refactorings(ws.refactorings, ws.releases, ws.links, ws.issue_keys))


def issue_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per timed issue with its target and all 124 features."""
    return Workspace(spark, data_dir).issue_feature_matrix


def selected_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix restricted to the 66 selected features."""
    return feat.selected_feature_matrix(Workspace(spark, data_dir).issue_feature_matrix)


# --- effort labels ---------------------------------------------------------


def trim_near_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed issues below 90% of their project's maximum time."""
    return lab.trim_near_max(Workspace(spark, data_dir).issue_times)


def trim_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed issues strictly below their project's 95th percentile."""
    return lab.trim_percentile(Workspace(spark, data_dir).issue_times)


def _labelled(df: DataFrame) -> DataFrame:
    return df.select("project_name", "key", "time_spent", "label", F.col("rank").cast("int"))


def discretize_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low/Medium/High effort by equal-frequency bins per project."""
    return _labelled(lab.discretize_quantile(Workspace(spark, data_dir).issue_times))


def discretize_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low/Medium/High effort by equal-width bins per project."""
    return _labelled(lab.discretize_width(Workspace(spark, data_dir).issue_times))


def discretize_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low/Medium/High effort by 1-D three-means per project."""
    return _labelled(lab.discretize_kmeans(Workspace(spark, data_dir).issue_times))


# --- reports ---------------------------------------------------------------


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and author: commits, linked issues, lines, first and last commit."""
    ws = Workspace(spark, data_dir)
    return rep.author_activity(ws.commits, ws.changes, ws.links)


def release_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project version: commits, file changes, lines and authors."""
    ws = Workspace(spark, data_dir)
    return rep.release_churn(ws.releases, ws.commits, ws.changes)


def version_issue_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project version: issues addressed and their total recorded effort."""
    ws = Workspace(spark, data_dir)
    return rep.version_issue_effort(ws.releases, ws.links, ws.issue_keys)


def smell_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smell counts per version with the change from the previous version."""
    ws = Workspace(spark, data_dir)
    return rep.smell_trend(ws.smells, ws.versions)


def smell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smells per thousand code lines of each package version."""
    ws = Workspace(spark, data_dir)
    return rep.smell_density(ws.smells, ws.static_metrics)


def hot_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten packages per project by distinct timed issues touching them."""
    return rep.hot_packages(Workspace(spark, data_dir).issue_packages)


def top_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten files per project by distinct commits changing them."""
    return rep.top_changed_files(Workspace(spark, data_dir).changes)


def issue_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: issues, timed, linked, and the linked share of timed issues."""
    ws = Workspace(spark, data_dir)
    return rep.issue_link_coverage(ws.issue_keys, ws.links)


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per declared project."""
    ws = Workspace(spark, data_dir)
    return rep.project_summary(ws.catalog, ws.commits, ws.issue_keys, ws.versions)


def effort_by_issue_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effort statistics per project, issue type and priority."""
    ws = Workspace(spark, data_dir)
    return rep.effort_by_issue_type(ws.issue_times, ws.issue_kinds)


def issue_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from creation to resolution of resolved issues."""
    issues = issue_src.ingest_issues(
        Workspace(spark, data_dir).raw.issue_pages,
        ["project_name", "key", "creation_date", "resolution_date", "resolution", "type"])
    return rep.issue_lead_time(issues)


def issue_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of issue numbers missing from each project's export."""
    return rep.issue_key_gaps(Workspace(spark, data_dir).issue_keys)


def refactoring_mix_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refactoring types and their shares per project version."""
    ws = Workspace(spark, data_dir)
    return rep.refactoring_mix_by_version(ws.refactorings, ws.releases)


def package_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Released Java file changes, commits and lines per package version."""
    ws = Workspace(spark, data_dir)
    return rep.package_churn(ws.releases, ws.changes)


def issue_version_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many versions each linked issue's released commits span."""
    ws = Workspace(spark, data_dir)
    return rep.issue_version_span(ws.links, ws.releases, ws.versions)


def file_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and running number of every file change, through renames."""
    ws = Workspace(spark, data_dir)
    return evolution.file_histories(ws.changes, ws.commits)


def fault_inducing_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that introduced the Java lines which bug fixes removed."""
    ws = Workspace(spark, data_dir)
    return evolution.fault_inducing_commits(ws.changes, ws.commits, ws.links, ws.issue_kinds.where("type = 'Bug'"))


def co_changed_files(spark: SparkSession, data_dir: str, least: int = 2) -> DataFrame:
    """Pairs of files that at least ``least`` commits changed together."""
    return evolution.co_changed_files(Workspace(spark, data_dir).changes, least)


def refactoring_smell_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in smells of refactored packages, by refactoring type, against all others."""
    ws = Workspace(spark, data_dir)
    return evolution.refactoring_smell_effect(ws.refactorings, ws.releases, ws.smells, ws.versions)


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References per project and kind, and those without a target; writes ``dangling_references``."""
    checkpoint_dir(spark)
    ws = Workspace(spark, data_dir)
    found = audits.dangling_references(ws.commits, ws.versions, ws.issues, ws.refactorings, ws.smells,
                                       ws.static_metrics).checkpoint()
    write_and_read(spark, found.where("dangling").drop("dangling"), "dangling_references")
    return audits.reference_counts(found)


def compare_fix_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that fix an issue by the tracker against those its commits went into."""
    ws = Workspace(spark, data_dir)
    return audits.compare_fix_versions(ws.issues.select("project_name", "key", "fix_versions"), ws.links, ws.releases, ws.versions)


def smell_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of versions in which a package has a smell."""
    ws = Workspace(spark, data_dir)
    return audits.smell_lifespans(ws.smells, ws.raw.smell_reports, ws.versions)


def rebuild_version_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Java files of versions without a snapshot, from the commit history; writes ``rebuilt_files``."""
    ws = Workspace(spark, data_dir)
    files = audits.rebuild_version_files(ws.changes, ws.commits, ws.versions, ws.raw.source_files,
                                         code_ops.change_metrics(ws.raw.commit_export))
    return write_and_read(spark, files, "rebuilt_files")


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per project version (HyperLogLog++)."""
    ws = Workspace(spark, data_dir)
    return approx.approx_distinct_authors(ws.releases, ws.commits)


def approx_effort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate effort quartiles and 95th percentile per project."""
    return approx.approx_effort_quantiles(Workspace(spark, data_dir).issue_times)


def approx_hot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in at least 1% of their project's change rows."""
    return approx.approx_hot_files(Workspace(spark, data_dir).changes)


# --- staged extracts -------------------------------------------------------


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest staged extract per project and table."""
    return staged.latest_snapshot(Workspace(spark, data_dir).raw.staged_extracts)


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged extracts superseded by a newer one (listed, not deleted)."""
    return staged.stale_snapshots(Workspace(spark, data_dir).raw.staged_extracts)


def read_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every well-named staged extract, fields as text."""
    return staged.read_staged_csv(Workspace(spark, data_dir).raw.staged_extracts)


load_staged_extracts = dataset.load_staged_extracts
stage_extracts = dataset.stage_extracts

# --- stored dataset --------------------------------------------------------

build_dataset = dataset.build_dataset
build_chosen_tables = dataset.build_chosen_tables
build_project_dataset = dataset.build_project_dataset
refresh_dataset = dataset.refresh_dataset
resume_version_walk = dataset.resume_version_walk
upsert_issues = dataset.upsert_issues

# --- effort models ---------------------------------------------------------


def model_path(spark: SparkSession) -> str:
    return warehouse_dir(spark) + "/models/effort_classifier"


def labelled_features(ws: Workspace) -> DataFrame:
    """Selected features of every timed issue; those kept by the near-max trim are
    labelled by equal-frequency bins computed over the kept issues of each project.

    The rows are stored with a reliable checkpoint: fitting and scoring read
    them several times, and each read would otherwise recompute every feature
    table.
    """
    checkpoint_dir(ws.spark)
    kept = lab.trim_near_max(ws.issue_times)
    labels = lab.discretize_quantile(kept).select("project_name", "key", "label", "rank")
    return (feat.selected_feature_matrix(ws.issue_feature_matrix)
            .join(labels, ["project_name", "key"], "left").checkpoint())


def training_set(ws: Workspace) -> DataFrame:
    """The labelled issues of :func:`labelled_features`."""
    return labelled_features(ws).where(F.col("label").isNotNull())


def _stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issue feature matrix behind a reliable checkpoint, for jobs that read it twice."""
    checkpoint_dir(spark)
    return Workspace(spark, data_dir).issue_feature_matrix.checkpoint()


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issue feature matrix with every feature min-max scaled per project."""
    return models.scale_features(_stored_matrix(spark, data_dir), vocab.ISSUE_FEATURES)


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features with the highest ANOVA F across effort labels."""
    matrix = _stored_matrix(spark, data_dir)
    labels = lab.discretize_quantile(matrix.select("project_name", "key", "time_spent")) \
        .select("project_name", "key", "label")
    labelled = matrix.join(labels, ["project_name", "key"])
    return models.select_top_features(labelled, vocab.ISSUE_FEATURES, 20) \
        .select("feature", "f_value", "rank")


def train_effort_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the effort classifier; report per-label training counts and accuracy."""
    ws = Workspace(spark, data_dir)
    _, report = models.train_effort_classifier(training_set(ws), vocab.SELECTED_FEATURES,
                                               model_path(spark))
    return report


def predict_effort_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every issue of the selected feature matrix with the saved classifier.

    The classifier is trained and saved first when none is stored yet.
    """
    ws = Workspace(spark, data_dir)
    path = model_path(spark)
    if path_exists(spark, path):
        model = PipelineModel.load(path)
        rows = feat.selected_feature_matrix(ws.issue_feature_matrix)
    else:
        rows = labelled_features(ws)
        model, _ = models.train_effort_classifier(rows.where(F.col("label").isNotNull()), vocab.SELECTED_FEATURES, path)
    return models.predict_effort(model, rows).select(
        "project_name", "key", "predicted_label", "predicted_rank")


def effort_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validated confusion matrix of effort labels.

    Also saves a model trained on all labelled issues and writes the
    evaluation to ``{warehouse}/models/effort_evaluation``.
    """
    ws = Workspace(spark, data_dir)
    labelled = training_set(ws)
    models.train_effort_classifier(labelled, vocab.SELECTED_FEATURES, model_path(spark))
    confusion = models.cross_validated_confusion(labelled, vocab.SELECTED_FEATURES, 10)
    path = warehouse_dir(spark) + "/models/effort_evaluation"
    confusion.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rank_defect_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest packages of each project by the risk that the next version fixes a bug there.

    Saves the model as ``defect_risk`` and its evaluation as ``defect_risk_evaluation`` under ``{warehouse}/models``.
    """
    checkpoint_dir(spark)
    ws, folder = Workspace(spark, data_dir), warehouse_dir(spark) + "/models"
    history = forecasts.package_history(
        feat.package_metrics(ws.static_metrics), ws.versions, ws.releases, ws.changes, ws.links,
        ws.issue_kinds.where("type = 'Bug'"), ws.smells).checkpoint()
    model, ranked, quality = forecasts.rank_defect_risk(history)
    if model:
        model.write().overwrite().save(f"{folder}/defect_risk")
    quality.write.mode("overwrite").parquet(f"{folder}/defect_risk_evaluation")
    return ranked


def estimate_missing_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated effort in seconds of every issue without recorded time.

    Saves the model as ``missing_effort`` and its error as ``missing_effort_evaluation`` under ``{warehouse}/models``.
    """
    checkpoint_dir(spark)
    folder = warehouse_dir(spark) + "/models"
    reports = forecasts.report_words(
        Workspace(spark, data_dir).issues.select(*forecasts.REPORT_COLUMNS, "time_spent")).checkpoint()
    timed = F.coalesce("time_spent", F.lit(0)) != 0
    model, errors = forecasts.fit_effort_estimator(reports.where(timed))
    if model:
        model.write().overwrite().save(f"{folder}/missing_effort")
    errors.write.mode("overwrite").parquet(f"{folder}/missing_effort_evaluation")
    return forecasts.estimate_effort(model, reports.where(~timed))

# --- streaming -------------------------------------------------------------


def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Table and checkpoint folders of a streaming job, distinct per source folder."""
    import hashlib
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return (f"{warehouse_dir(spark)}/streaming/{tag}/{name}",
            f"{checkpoint_dir(spark).rstrip('/')}/streams/{tag}/{name}")


def stream_commit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming commit ingest over the folder until caught up; return the table."""
    from forgeline.sources.commits import COMMIT_COLUMNS
    table, ckpt = _stream_dirs(spark, data_dir, "commits")
    incremental.stream_commit_ingest(spark, data_dir, table, ckpt)
    return spark.read.parquet(table).select(*COMMIT_COLUMNS)


def stream_issue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming issue upsert over the folder until caught up; return the table."""
    table, ckpt = _stream_dirs(spark, data_dir, "issues")
    incremental.stream_issue_upsert(spark, data_dir, table, ckpt)
    return spark.read.parquet(table).select("project_name", "key", "update_date", "time_spent",
                                            "page_id")


def stream_issue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming linker over the folder until caught up; return the links."""
    table, ckpt = _stream_dirs(spark, data_dir, "links")
    incremental.stream_issue_links(spark, data_dir, table, ckpt)
    return spark.read.parquet(table).select("project_name", "key", "commit_hash")


def recover_change_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of changed Java files that only version snapshots hold, measured and with their methods."""
    ws = Workspace(spark, data_dir)
    return code_ops.recover_change_texts(ws.raw.commit_export, ws.commits, ws.versions, ws.raw.source_files)


def extract_method_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method names of each changed Java file, from its exported text or else from a version's snapshot."""
    key = ["project_name", "commit_hash", "file_seq"]
    exported = code_ops.changed_file_methods(Workspace(spark, data_dir).raw.commit_export)
    recovered = recover_change_texts(spark, data_dir).select(*key, F.col("methods").alias("held"))
    return exported.join(recovered, key, "left").withColumn("methods", F.coalesce("methods", "held")).drop("held")
