"""Every job returns one row per key on the odd tables (nulls, repeated rows and keys)."""

import os

import pytest

from forgeline.plans import jobs

KEYS = {
    "ingest_commits": ["project_name", "commit_hash"],
    "ingest_changes": ["project_name", "commit_hash", "file_seq"],
    "ingest_issues": ["project_name", "key"],
    "ingest_refactorings": ["project_name", "commit_hash", "ref_seq"],
    "ingest_smells": ["file_id", "line_no"],
    "tag_versions": ["project_name", "version"],
    "assign_releases": ["project_name", "commit_hash"],
    "assign_releases_traversal": ["project_name", "commit_hash"],
    "link_commits_to_issues": ["project_name", "key", "commit_hash"],
    "interval_versions": ["project_name", "version"],
    "version_history": ["project_name", "version"],
    "unlinked_commits": ["project_name", "commit_hash"],
    "quarantine_commit_records": ["project_name", "hash", "reason"],
    "validate_issue_pages": ["page_id", "row_no", "field"],
    "file_metrics": ["project_name", "version", "path"],
    "package_static_metrics": ["project_name", "version", "package"],
    "source_roots": ["project_name", "version", "source_root"],
    "assign_source_roots": ["project_name", "version", "path"],
    "changed_source_files": ["project_name", "version", "path"],
    "issue_packages": ["project_name", "key", "old_path", "version"],
    "issue_feature_matrix": ["project_name", "key"],
    "package_version_features": ["project_name", "version", "package"],
    "package_refactorings": ["project_name", "version", "package"],
    "discretize_quantile": ["project_name", "key"],
    "author_activity": ["project_name", "author"],
    "release_churn": ["project_name", "version"],
    "version_issue_effort": ["project_name", "version"],
    "smell_trend": ["project_name", "version", "smell"],
    "smell_density": ["project_name", "version", "package"],
    "hot_packages": ["project_name", "rank"],
    "top_changed_files": ["project_name", "rank"],
    "issue_link_coverage": ["project_name"],
    "project_summary": ["project_name"],
    "effort_by_issue_type": ["project_name", "type", "priority"],
    "issue_lead_time": ["project_name", "key"],
    "issue_key_gaps": ["project_name", "gap_start"],
    "refactoring_mix_by_version": ["project_name", "version", "refactoring"],
    "approx_effort_quantiles": ["project_name", "q"],
    "approx_hot_files": ["project_name", "path"],
    "latest_snapshot": ["project_name", "table_name"],
    "stale_snapshots": ["file_name"],
    "read_staged_csv": ["file_name", "record_no"],
    "load_staged_extracts": ["project_name", "commit_seq"],
    "package_churn": ["project_name", "version", "package"],
    "issue_version_span": ["project_name", "key"],
    "extract_method_names": ["project_name", "commit_hash", "file_seq"],
    "recover_change_texts": ["project_name", "commit_hash", "file_seq"],
    "rebuild_version_files": ["project_name", "version", "path"],
    "file_histories": ["project_name", "commit_hash", "file_seq"],
    "fault_inducing_commits": ["project_name", "key", "fix_commit", "path", "inducing_commit"],
    "co_changed_files": ["project_name", "path_a", "path_b"],
    "refactoring_smell_effect": ["refactoring"],
    "smell_lifespans": ["project_name", "package", "smell", "first_version"],
    "compare_fix_versions": ["project_name", "key", "version"],
    "audit_references": ["project_name", "reference"],
    "refresh_dataset": ["project_name", "table_name"],
    "upsert_issues": ["project_name", "key"],
    "rank_defect_risk": ["project_name", "version", "package"],
    "estimate_missing_effort": ["project_name", "key"],
    "resume_version_walk": ["project_name", "version"],
}


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_key(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    key = KEYS[name]
    n = df.count()
    assert n == df.select(*key).distinct().count()
