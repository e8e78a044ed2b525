"""Checks of the history tables against each other: dangling references, declared fixes, smell lifespans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.functions import feature_name, is_java
from forgeline.operators.ordered import commits_until_stops, number_stops
from forgeline.sources.smells import SMELL_REPORT_FILES


def dangling_references(commits: DataFrame, versions: DataFrame, issues: DataFrame, refactorings: DataFrame,
                        smells: DataFrame, static_metrics: DataFrame) -> DataFrame:
    """References between history tables: project_name, reference (its kind), value, n and whether it is dangling.

    Nothing enforces that a referenced commit or version exists in the same
    project.  Equal references are counted before they are looked up.
    """

    def kind(rows: DataFrame, name: str, value: Column, target: str) -> DataFrame:
        return rows.select("project_name", F.lit(name).alias("reference"), F.lit(target).alias("target"), value.alias("value"))

    references = reduce(DataFrame.unionByName, [
        kind(versions, "version_commit", F.col("commit_hash"), "commit"),
        kind(refactorings, "refactoring_commit", F.col("commit_hash"), "commit"),
        kind(commits, "parent_commit", F.explode("parents"), "commit"),
        kind(smells, "smell_version", F.col("version"), "version"),
        kind(static_metrics, "metrics_version", F.col("version"), "version"),
        kind(issues, "fix_version", F.explode("fix_versions"), "version")])
    counted = (references.where("value is not null").groupBy("project_name", "reference", "target", "value")
               .agg(F.count("*").alias("n")))
    known = (commits.select("project_name", F.lit("commit").alias("target"), F.col("commit_hash").alias("value"))
             .unionByName(versions.select("project_name", F.lit("version").alias("target"), F.col("version").alias("value")))
             .distinct().withColumn("known", F.lit(True)))
    return (counted.join(known, ["project_name", "target", "value"], "left")
            .select("project_name", "reference", "value", "n", F.col("known").isNull().alias("dangling")))


def reference_counts(references: DataFrame) -> DataFrame:
    """References per project and kind, and how many of them dangle."""
    return references.groupBy("project_name", "reference").agg(
        F.sum("n").alias("n_references"), F.sum(F.when(F.col("dangling"), F.col("n")).otherwise(0)).alias("n_dangling"))


def compare_fix_versions(issues: DataFrame, links: DataFrame, releases: DataFrame, versions: DataFrame) -> DataFrame:
    """Versions that fix an issue according to the tracker, its commits, or both."""
    key = ["project_name", "key", "version"]
    declared = issues.select("project_name", "key", F.explode(F.array_distinct("fix_versions")).alias("version"))
    shown = (links.join(releases.select("project_name", "commit_hash", "version"), ["project_name", "commit_hash"])
             .groupBy(*key).agg(F.count_distinct("commit_hash").alias("n_commits")))
    tagged = versions.select("project_name", "version").distinct().withColumn("tagged", F.lit(True))
    return (declared.where("version is not null").withColumn("declared", F.lit(True)).join(shown, key, "full")
            .join(tagged, ["project_name", "version"], "left")
            .select(*key, F.coalesce("declared", F.lit(False)).alias("declared"),
                    F.coalesce("n_commits", F.lit(0)).cast("long").alias("n_commits"),
                    F.coalesce("tagged", F.lit(False)).alias("is_tagged")))


def smell_lifespans(smells: DataFrame, smell_reports: DataFrame, versions: DataFrame) -> DataFrame:
    """Each unbroken run of examined versions in which a package has a smell, and the version that ended it.

    Examined are tagged versions with a smell report, even an empty one.  Windows
    hold a project's versions, or those in which one package has one smell.
    """
    project = Window.partitionBy("project_name").orderBy("version_seq")
    examined = (versions.select("project_name", "version", "version_seq")
                .join(smell_reports.where(F.col("file_name").isin(SMELL_REPORT_FILES)).select("project_name", "version").distinct(),
                      ["project_name", "version"])
                .select("project_name", "version", F.row_number().over(project).alias("place"),
                        F.lead("version").over(project).alias("next")))
    key = ["project_name", "package", "smell"]
    found = (smells.select("project_name", "version", "package", feature_name("smell").alias("smell")).distinct()
             .join(examined, ["project_name", "version"]))
    # Within a run, place and rank grow together.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*key).orderBy("place"))
    return (found.withColumn("run", run).groupBy(*key, "run")
            .agg(F.min_by("version", "place").alias("first_version"), F.max_by("version", "place").alias("last_version"),
                 F.count("*").alias("n_versions"), F.max_by("next", "place").alias("gone_in"))
            .drop("run"))


def rebuild_version_files(changes: DataFrame, commits: DataFrame, versions: DataFrame, source_files: DataFrame,
                          metrics: DataFrame) -> DataFrame:
    """Java files of tagged versions without a snapshot, as the changes up to the tagged commit left them.

    Changes between two such versions are first reduced to the latest per path;
    the few that are left are carried on to every later version.
    """
    key = ["project_name", "commit_hash"]
    sequence = commits.select(*key, "commit_seq")
    missing = number_stops(
        versions.select(*key, "version")
        .join(source_files.select("project_name", "version").distinct(), ["project_name", "version"], "left_anti")
        .join(sequence, key).select("project_name", "version", F.col("commit_seq").alias("stop")))
    latest = (changes.select(*key, "file_seq", "old_path", "new_path").join(commits_until_stops(sequence, missing), key)
              .select(*key, "file_seq", "commit_seq", "new_path", "place", "places",
                      F.explode(F.array_distinct(F.array("old_path", "new_path"))).alias("path"))
              .where(is_java("path"))
              .groupBy("project_name", "path", "place")
              .agg(F.max(F.struct("commit_seq", "file_seq", "commit_hash", "new_path")).alias("change"),
                   F.max("places").alias("places"))
              .select("project_name", "path", "place", "places", "change.*"))
    until = F.lead("place").over(Window.partitionBy("project_name", "path").orderBy("place"))
    held = (latest.withColumn("last", F.coalesce(until - 1, "places")).where("new_path = path")
            .select("project_name", "path", "commit_hash", "file_seq", F.explode(F.sequence("place", "last")).alias("place")))
    return (held.join(missing, ["project_name", "place"])
            .join(metrics.select(*key, "file_seq", "n_loc", "token_count", "complexity"), [*key, "file_seq"], "left")
            .select("project_name", "version", "path", "commit_hash", "file_seq", "n_loc", "token_count", "complexity"))
