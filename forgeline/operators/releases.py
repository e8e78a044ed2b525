"""Placing commits in versions: release assignment, interval versions, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.functions import local_day
from forgeline.operators.intervals import join_to_intervals
from forgeline.operators.ordered import exclusive_prefix_max
from forgeline.sources.tags import VERSIONS_SQL

RELEASE_COLUMNS = ["project_name", "commit_hash", "date", "version"]


def release_intervals(versions: DataFrame) -> DataFrame:
    """Each version's ``(lo, hi]`` date range.

    ``hi`` is the running maximum of version dates in ``version_seq`` order
    and ``lo`` the previous version's ``hi`` (NULL for the first).  The
    window holds one project's versions, which number in the hundreds.
    """
    w = Window.partitionBy("project_name").orderBy("version_seq")
    hi = F.max("author_date").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (versions.select("project_name", "version", "version_seq", hi.alias("hi"))
            .withColumn("lo", F.lag("hi").over(w)))


def assign_releases(commits: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign each commit to the first version whose running date is at or after it.

    A commit belongs to the version with ``lo < author_date <= hi``; commits
    after the last version (or in projects without versions) are dropped.
    """
    pts = commits.select("project_name", "commit_hash", F.col("author_date").alias("date"))
    iv = release_intervals(versions).select("project_name", "version", "lo", "hi")
    return join_to_intervals(pts, iv, ["project_name"], "date").select(*RELEASE_COLUMNS)


def assign_releases_traversal(commits: DataFrame, versions: DataFrame) -> DataFrame:
    """Traversal variant: each commit is placed by its predecessors' latest date.

    In ``commit_seq`` order, a commit's probe is the maximum author date of
    the commits before it; the commit goes to the version that
    :func:`assign_releases` gives a commit dated at the probe.  The first
    commit (no probe) goes to the first version.  Once the probe passes the
    last version, that commit and all later ones are dropped.
    """
    probed = exclusive_prefix_max(
        commits.select("project_name", "commit_hash", "commit_seq", "author_date"),
        ["project_name"], "commit_seq", F.col("author_date"), "probe")
    iv = release_intervals(versions).select("project_name", "version", "version_seq", "lo", "hi")
    placed = join_to_intervals(probed.where(F.col("probe").isNotNull()), iv.drop("version_seq"),
                               ["project_name"], "probe")
    first_version = (iv.groupBy("project_name")
                     .agg(F.min_by("version", "version_seq").alias("version")))
    unprobed = probed.where(F.col("probe").isNull()).join(first_version, "project_name", "inner")
    cols = ["project_name", "commit_hash", F.col("author_date").alias("date"), "version"]
    return placed.select(*cols).unionByName(unprobed.select(*cols))


def interval_versions(commits: DataFrame, days: int = 60) -> DataFrame:
    """Cut each project's history into versions of at least ``days`` days.

    Walking commits in ``commit_seq`` order, the first commit starts version
    ``'1'`` and anchors it at its local calendar date; the next version
    starts at the first later commit whose local date is strictly after the
    anchor plus ``days``.

    Only commits whose local date exceeds every earlier commit's (running
    records) can start a version, so the sequential walk runs over the
    records alone; they have strictly increasing dates, so a project has at
    most one per calendar day.  Records are found with a chunked prefix scan.
    """
    dated = commits.where(F.col("author_date").isNotNull()).select(
        "project_name", "commit_hash", "commit_seq", "author_date",
        local_day("author_date", "author_timezone").alias("day"))
    scanned = exclusive_prefix_max(dated, ["project_name"], "commit_seq", F.col("day"), "prev_max")
    records = scanned.where(F.col("prev_max").isNull() | (F.col("day") > F.col("prev_max")))
    packed = records.groupBy("project_name").agg(F.array_sort(F.collect_list(
        F.struct("commit_seq", "day", "commit_hash", "author_date"))).alias("recs"))
    fold = F.expr(f"""
        aggregate(recs,
          named_struct('anchor', cast(null as bigint), 'starts', slice(recs, 1, 0)),
          (acc, x) -> if(acc.anchor is null or x.day > acc.anchor + {int(days)},
                         named_struct('anchor', x.day, 'starts', concat(acc.starts, array(x))),
                         acc)).starts""")
    starts = packed.select("project_name", F.posexplode(fold).alias("pos", "s"))
    return starts.select(
        "project_name",
        (F.col("pos") + 1).cast("string").alias("version"),
        (F.col("pos") + 1).cast("long").alias("version_seq"),
        F.col("s.commit_hash").alias("commit_hash"),
        F.col("s.author_date").alias("author_date"),
        F.when(F.col("pos") > 0, F.col("pos").cast("string")).alias("previous_version"))


def exclude_versions(df: DataFrame, done: DataFrame) -> DataFrame:
    """Rows of versions not listed in ``done`` (project_name, version): an anti join.

    Rows without a version stay.
    """
    return df.join(done.select("project_name", "version"), ["project_name", "version"], "left_anti").select(df.columns)


def interval_history(intervals: DataFrame, releases: DataFrame, changes: DataFrame, refactorings: DataFrame,
                     links: DataFrame, issues: DataFrame) -> DataFrame:
    """Commits, changes, refactorings, issues and effort per version in ``intervals``.

    ``releases`` gives commits their version.  An issue's effort counts once
    in each version that has a commit linked to it.
    """
    version, commit = ["project_name", "version"], ["project_name", "commit_hash"]
    of_commit = releases.select(*commit, "version")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    parts = [
        of_commit.groupBy(version).agg(F.count("*").alias("n_commits")),
        changes.select(*commit, "lines_added", "lines_removed").join(of_commit, commit).groupBy(version)
        .agg(F.count("*").alias("n_file_changes"), total("lines_added"), total("lines_removed")),
        refactorings.select(commit).join(of_commit, commit).groupBy(version)
        .agg(F.count("*").alias("n_refactorings")),
        links.select(*commit, "key").join(of_commit, commit).select(*version, "key").distinct()
        .join(issues.select("project_name", "key", "time_spent"), ["project_name", "key"]).groupBy(version)
        .agg(F.count("*").alias("n_issues"), total("time_spent").alias("total_time_spent"))]
    out = intervals.select(*version, "version_seq", F.col("author_date").alias("start_date"))
    for part in parts:
        out = out.join(part, version, "left")
    return out.select(*out.columns[:4], *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in out.columns[4:]])


def version_history(versions: DataFrame, releases: DataFrame) -> DataFrame:
    """Versions that own at least one commit, with their 1-based position, oldest first."""
    owned = versions.join(releases.select("project_name", "version").distinct(),
                          ["project_name", "version"], "left_semi")
    w = Window.partitionBy("project_name").orderBy("version_seq")
    return owned.select("project_name", "version", "version_seq",
                        F.row_number().over(w).cast("long").alias("position"))


#: DuckDB SQL over the raw tables computing commit releases: a plain range
#: join of commits to each version's (lo, hi] window.
RELEASES_SQL = (r"""
WITH c AS (SELECT DISTINCT project_name, hash, author_date FROM commit_export),
pts AS (SELECT project_name, hash AS commit_hash,
          timezone('UTC', CAST(author_date AS TIMESTAMPTZ)) AS date FROM c),
v AS ({versions}),
h AS (SELECT project_name, version, version_seq,
        max(author_date) OVER (PARTITION BY project_name ORDER BY version_seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi FROM v),
iv AS (SELECT *, lag(hi) OVER (PARTITION BY project_name ORDER BY version_seq) AS lo FROM h)
SELECT pts.project_name, pts.commit_hash, pts.date, iv.version
FROM pts JOIN iv ON pts.project_name = iv.project_name
  AND (iv.lo IS NULL OR pts.date > iv.lo) AND pts.date <= iv.hi
""").replace("{versions}", VERSIONS_SQL)
