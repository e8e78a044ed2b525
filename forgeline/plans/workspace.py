"""The typed history tables of one folder of raw exports, as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forgeline.operators import code, features, linking, releases
from forgeline.plans.tables import read_table
from forgeline.session import HISTORY_CONF
from forgeline.sources import commits, issues, projects, refactorings, smells, tags
from forgeline.sources.code import scan_source_files
from forgeline.sources.raw import EmptyTables, RawTables


class Workspace:
    """Builds each history table once per instance from the raw folder.

    Properties return lazy DataFrames; nothing runs until an action.  The
    same DataFrame object is reused wherever a table is needed, so a plan
    that uses a table twice shares its exchange.  Jobs that read a table in
    several passes put it behind a reliable checkpoint themselves.

    Where the session names a folder of stored history tables
    (``spark.forgeline.history.dir``), these are read instead of parsing the
    exports again, unless ``exports_only`` is set.
    """

    def __init__(self, spark: SparkSession, data_dir: str, exports_only: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir)
        self.store = None if exports_only else spark.conf.get(HISTORY_CONF, None)

    def _table(self, name: str, build: Callable[[RawTables], DataFrame]) -> DataFrame:
        """A history table as it is stored, or built from the exports."""
        if not self.store:
            return build(self.raw)
        return read_table(self.spark, f"{self.store.rstrip('/')}/{name}", build(EmptyTables(self.spark)))

    @cached_property
    def catalog(self) -> DataFrame:
        return self._table("projects", lambda raw: projects.project_catalog(raw.projects))

    @cached_property
    def commits(self) -> DataFrame:
        return self._table("commits", lambda raw: commits.ingest_commits(raw.commit_export))

    @cached_property
    def changes(self) -> DataFrame:
        return self._table("changes", lambda raw: commits.ingest_changes(raw.commit_export))

    @cached_property
    def issues(self) -> DataFrame:
        return self._table("issues", lambda raw: issues.ingest_issues(raw.issue_pages))

    @cached_property
    def issue_keys(self) -> DataFrame:
        """Issues with only ``project_name``, ``key`` and ``time_spent`` (parsed alone)."""
        return self._some_issues(["project_name", "key", "time_spent"])

    @cached_property
    def issue_kinds(self) -> DataFrame:
        """Issues with only their ``type`` and ``priority``."""
        return self._some_issues(["project_name", "key", "type", "priority"])

    def _some_issues(self, columns: list[str]) -> DataFrame:
        if self.store:
            return self.issues.select(*columns)
        return issues.ingest_issues(self.raw.issue_pages, columns)

    @cached_property
    def versions(self) -> DataFrame:
        return self._table("versions", lambda raw: tags.tag_versions(raw.tag_log))

    @cached_property
    def releases(self) -> DataFrame:
        if self.store:
            return self._table("commit_releases", lambda raw: releases.assign_releases(
                commits.ingest_commits(raw.commit_export), tags.tag_versions(raw.tag_log)))
        return releases.assign_releases(self.commits, self.versions)

    @cached_property
    def links(self) -> DataFrame:
        if self.store:
            return self._table("commit_issues", lambda raw: linking.link_commits_to_issues(
                commits.ingest_commits(raw.commit_export), issues.ingest_issues(raw.issue_pages, ["project_name", "key"])))
        return linking.link_commits_to_issues(self.commits, self.issue_keys)

    @cached_property
    def refactorings(self) -> DataFrame:
        return self._table("refactorings", lambda raw: refactorings.ingest_refactorings(raw.refactoring_reports))

    @cached_property
    def smells(self) -> DataFrame:
        return self._table("smells", lambda raw: smells.ingest_smells(raw.smell_reports))

    @cached_property
    def scanned(self) -> DataFrame:
        return scan_source_files(self.raw.source_files)

    @cached_property
    def file_metrics(self) -> DataFrame:
        return code.file_metrics(self.raw.source_files)

    @cached_property
    def static_metrics(self) -> DataFrame:
        return self._table("static_metrics", lambda raw: code.package_static_metrics(code.file_metrics(raw.source_files)))

    @cached_property
    def issue_times(self) -> DataFrame:
        return features.issue_times(self.issue_keys)

    @cached_property
    def issue_packages(self) -> DataFrame:
        return features.issue_packages(self.releases, self.changes, self.links, self.issue_keys)

    @cached_property
    def package_smells(self) -> DataFrame:
        return features.package_smells(self.smells)

    @cached_property
    def issue_feature_matrix(self) -> DataFrame:
        return features.issue_feature_matrix(
            self.issue_times,
            features.issue_package_features(self.issue_packages, self.static_metrics,
                                            self.package_smells),
            features.issue_commit_metrics(self.links, self.releases, self.changes),
            features.issue_refactorings(self.refactorings, self.links, self.issue_keys))
