"""Per-issue and per-package feature tables.

Wide tables take their feature columns from :mod:`forgeline.vocab`; counts
are conditional sums written out per vocabulary entry, so the plan needs no
extra job to discover pivot values.  Where a table is keyed by issue, the
detail rows are first reduced per commit, so the shuffle to the issue key
carries one row per commit rather than one per change or refactoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline import vocab
from forgeline.functions import feature_name, is_java, package_of
from forgeline.operators.linking import LINKS_SQL
from forgeline.operators.releases import RELEASES_SQL
from forgeline.sources.commits import CHANGES_SQL


def _q(name: str) -> str:
    return f"`{name}`"


def issue_times(issues: DataFrame) -> DataFrame:
    """Each issue with a recorded, non-zero time spent (the effort target)."""
    return (issues.where(F.col("time_spent").isNotNull() & (F.col("time_spent") != 0))
            .select("project_name", "key", "time_spent"))


def timed_issues(issues: DataFrame) -> DataFrame:
    """Issues whose time spent is recorded (0 passes)."""
    return issues.where(F.col("time_spent").isNotNull()).select("project_name", "key", "time_spent")


def package_metrics(static_metrics: DataFrame) -> DataFrame:
    """The seven metrics per package and version, spelled as in :func:`issue_packages`."""
    return static_metrics.select("project_name", "package", "version", *vocab.PKG_METRICS)


def issue_packages(releases: DataFrame, changes: DataFrame, links: DataFrame,
                   issues: DataFrame) -> DataFrame:
    """One row per (issue, old path, version) of released Java changes of timed issues.

    Both paths must be present and non-empty and the new path must end in
    ``.java``.  ``package`` is the directory of the group's smallest new path;
    packages are not de-duplicated across old paths.
    """
    ch = changes.where(
        F.col("old_path").isNotNull() & (F.col("old_path") != "")
        & F.col("new_path").isNotNull() & (F.col("new_path") != "") & is_java("new_path")
    ).select("project_name", "commit_hash", "old_path", "new_path")
    rel = releases.select("project_name", "commit_hash", "version")
    joined = (ch.join(rel, ["project_name", "commit_hash"])
              .join(links.select("project_name", "key", "commit_hash"), ["project_name", "commit_hash"])
              .join(timed_issues(issues), ["project_name", "key"]))
    g = (joined.groupBy("project_name", "key", "old_path", "version")
         .agg(F.min("new_path").alias("_p"), F.max("time_spent").alias("time_spent")))
    return g.select("project_name", "key", "old_path", "version", "time_spent",
                    F.coalesce(package_of("_p"), F.lit("")).alias("package"))


def issue_commit_metrics(links: DataFrame, releases: DataFrame, changes: DataFrame) -> DataFrame:
    """Per issue: lines added, removed, net churn and number of released Java file changes.

    Changes are reduced per commit before the join, then summed per issue.
    """
    per_commit = (changes.where(is_java("new_path"))
                  .groupBy("project_name", "commit_hash")
                  .agg(F.sum("lines_added").alias("a"), F.sum("lines_removed").alias("r"),
                       F.count("*").alias("n")))
    rel = releases.select("project_name", "commit_hash")
    g = (links.select("project_name", "key", "commit_hash")
         .join(rel, ["project_name", "commit_hash"])
         .join(per_commit, ["project_name", "commit_hash"])
         .groupBy("project_name", "key")
         .agg(F.sum("a").alias("commits_loc_added"), F.sum("r").alias("commits_loc_removed"),
              F.sum("n").alias("n_commits")))
    return g.select("project_name", "key", "commits_loc_added", "commits_loc_removed",
                    (F.col("commits_loc_added") - F.col("commits_loc_removed")).alias("commits_code_churn"),
                    "n_commits")


def _sum_over(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.expr(f"CAST(sum({_q(c)}) AS DOUBLE) AS {_q(c)}") for c in columns])


def issue_package_metrics(packages: DataFrame, static_metrics: DataFrame) -> DataFrame:
    """Sum of the package metrics over every package version an issue touched.

    A missing package version counts as 0; averages are summed like counts.
    """
    m = static_metrics.select("project_name", "package", "version", *vocab.PKG_METRICS)
    j = packages.select("project_name", "key", "package", "version").join(
        m, ["project_name", "package", "version"], "left")
    return j.groupBy("project_name", "key").agg(*[
        F.expr(f"CAST(sum(coalesce(CAST({_q(c)} AS DOUBLE), 0.0)) AS DOUBLE) AS {_q(c)}")
        for c in vocab.PKG_METRICS])


def _type_counts(rows: DataFrame, keys: list[str], label_col: str, names: list[str],
                 weight=None) -> DataFrame:
    """Conditional counts of ``feature_name(label_col)`` per vocabulary name."""
    w = "1" if weight is None else weight
    labelled = rows.withColumn("_label", feature_name(label_col))
    return labelled.groupBy(*keys).agg(*[
        F.expr(f"CAST(sum(CASE WHEN _label = '{n}' THEN {w} ELSE 0 END) AS DOUBLE) AS {_q(n)}")
        for n in names])


def refactoring_counts_per_commit(refactorings: DataFrame,
                                  names: list[str] = vocab.ALL_REFACTORING_TYPES) -> DataFrame:
    """Refactoring counts by type per commit."""
    return _type_counts(refactorings, ["project_name", "commit_hash"], "refactoring_type", names)


def issue_refactorings(refactorings: DataFrame, links: DataFrame, issues: DataFrame,
                       names: list[str] = vocab.ALL_REFACTORING_TYPES) -> DataFrame:
    """Refactoring counts by type over each timed issue's linked commits.

    Time must be recorded (0 passes); no release is needed.  Issues without
    refactorings are absent.
    """
    per_commit = refactoring_counts_per_commit(refactorings, names)
    lk = links.select("project_name", "key", "commit_hash").join(
        timed_issues(issues).select("project_name", "key"), ["project_name", "key"], "left_semi")
    j = lk.join(per_commit, ["project_name", "commit_hash"])
    return _sum_over(j, ["project_name", "key"], names)


def package_refactorings(refactorings: DataFrame, releases: DataFrame, links: DataFrame,
                         issues: DataFrame, names: list[str] = vocab.ALL_REFACTORING_TYPES) -> DataFrame:
    """Refactoring counts by type per (package, version) of released, timed-issue commits.

    A commit linked to two timed issues counts twice; refactorings without a
    package are dropped.
    """
    multiplicity = (links.select("project_name", "key", "commit_hash")
                    .join(timed_issues(issues).select("project_name", "key"), ["project_name", "key"])
                    .groupBy("project_name", "commit_hash").agg(F.count("*").alias("_m")))
    refs = (refactorings.where(F.col("package").isNotNull())
            .select("project_name", "commit_hash", "package", "refactoring_type")
            .join(releases.select("project_name", "commit_hash", "version"),
                  ["project_name", "commit_hash"])
            .join(multiplicity, ["project_name", "commit_hash"]))
    return _type_counts(refs, ["project_name", "version", "package"], "refactoring_type", names,
                        weight="_m")


def package_smells(smells: DataFrame, names: list[str] = vocab.ALL_SMELL_TYPES) -> DataFrame:
    """Smell counts by type per (version, package), one column per known smell."""
    return _type_counts(smells.where(F.col("package").isNotNull()),
                        ["project_name", "version", "package"], "smell", names)


def issue_smells(packages: DataFrame, pkg_smells: DataFrame,
                 names: list[str] = vocab.ALL_SMELL_TYPES) -> DataFrame:
    """Sum of smell counts over every package version an issue touched (missing as 0)."""
    j = packages.select("project_name", "key", "package", "version").join(
        pkg_smells, ["project_name", "package", "version"], "left")
    return j.groupBy("project_name", "key").agg(*[
        F.expr(f"CAST(sum(coalesce({_q(c)}, 0.0)) AS DOUBLE) AS {_q(c)}") for c in names])


def issue_package_features(packages: DataFrame, static_metrics: DataFrame, pkg_smells: DataFrame,
                           smell_names: list[str] = vocab.ALL_SMELL_TYPES) -> DataFrame:
    """Package metric sums and smell sums per issue in one pass over the touched packages.

    Equal to :func:`issue_package_metrics` and :func:`issue_smells` side by
    side (issues without touched packages are absent); both left joins are
    keyed by (project, package, version), so one aggregation serves both.
    """
    m = static_metrics.select("project_name", "package", "version", *vocab.PKG_METRICS)
    j = (packages.select("project_name", "key", "package", "version")
         .join(m, ["project_name", "package", "version"], "left")
         .join(pkg_smells, ["project_name", "package", "version"], "left"))
    return j.groupBy("project_name", "key").agg(
        *[F.expr(f"CAST(sum(coalesce(CAST({_q(c)} AS DOUBLE), 0.0)) AS DOUBLE) AS {_q(c)}")
          for c in vocab.PKG_METRICS + list(smell_names)])


def standardize_columns(df: DataFrame, groups: list[list[str]], sort_groups: bool = False) -> DataFrame:
    """Align a frame to feature groups.

    A column is renamed to its feature name (lower case, spaces to ``_``)
    only when that name is in a group.  Group columns are cast to double,
    with NULL and missing columns as 0.  Other columns come first, unchanged
    and unfilled, then each group in order (optionally sorted).
    """
    wanted = {n for g in groups for n in g}
    renamed, others = {}, []
    for c in df.columns:
        fn = c.lower().replace(" ", "_")
        if fn in wanted:
            renamed.setdefault(fn, c)
        else:
            others.append(c)
    cols = [_q(c) for c in others]
    for g in groups:
        for n in (sorted(g) if sort_groups else g):
            src = f"CAST({_q(renamed[n])} AS DOUBLE)" if n in renamed else "CAST(NULL AS DOUBLE)"
            cols.append(f"coalesce({src}, 0.0) AS {_q(n)}")
    return df.selectExpr(*cols)


def select_features(df: DataFrame, group: list[str], mode: str = "keep",
                    id_columns: tuple = ("project_name", "key", "time_spent")) -> DataFrame:
    """Keep only (``keep``) or remove (``drop``) the features of ``group``."""
    if mode not in ("keep", "drop"):
        raise ValueError("mode must be 'keep' or 'drop'")
    g = set(group)
    if mode == "keep":
        cols = [c for c in df.columns if c in id_columns or c in g]
    else:
        cols = [c for c in df.columns if c not in g]
    return df.select(*[F.col(_q(c)) for c in cols])


def issue_feature_matrix(times: DataFrame, *parts: DataFrame) -> DataFrame:
    """One row per timed issue: target plus 124 zero-filled features.

    ``parts`` are per-issue feature tables keyed by (project_name, key), for
    example package metrics, commit metrics, refactoring and smell counts.
    """
    m = times.select("project_name", "key", "time_spent")
    for part in parts:
        m = m.join(part, ["project_name", "key"], "left")
    return standardize_columns(m, [vocab.PKG_METRICS, vocab.GIT_METRICS,
                                   vocab.ALL_REFACTORING_TYPES, vocab.ALL_SMELL_TYPES])


def selected_feature_matrix(matrix: DataFrame) -> DataFrame:
    """The feature matrix restricted to the 66 selected features."""
    return select_features(matrix, vocab.SELECTED_FEATURES)


def package_version_features(static_metrics: DataFrame, pkg_smells: DataFrame,
                             pkg_refactorings: DataFrame) -> DataFrame:
    """One wide row per (project, version, package) with metrics, smells and refactorings.

    Keys are those of any of the three tables; absent values are 0.
    """
    keys = ["project_name", "version", "package"]
    m = static_metrics.select(*keys, *vocab.PKG_METRICS)
    j = (m.join(pkg_smells, keys, "full_outer").join(pkg_refactorings, keys, "full_outer"))
    return standardize_columns(j, [vocab.PKG_METRICS, vocab.ALL_SMELL_TYPES,
                                   vocab.ALL_REFACTORING_TYPES])


#: DuckDB SQL over the raw ``issue_pages`` table: every issue's key and time
#: spent from its newest fetch.  Key and time cells are read by regular
#: expression and the newest fetch is picked with a window.
ISSUE_KEYS_TIMES_SQL = r"""
WITH r AS (SELECT project_name, page_id, fetched_at,
             unnest(regexp_extract_all(regexp_extract(html, '(?is)<tbody[^>]*>(.*?)</tbody>', 1),
                                       '(?is)<tr[^>]*>(.*?)</tr>', 1)) AS tr
           FROM issue_pages),
c AS (SELECT project_name, page_id, fetched_at,
        trim(regexp_replace(regexp_extract(tr, '(?is)<td class="issuekey">(.*?)</td>', 1),
                            '<[^>]*>', '', 'g')) AS key,
        trim(regexp_replace(regexp_extract(tr, '(?is)<td class="timespent">(.*?)</td>', 1),
                            '<[^>]*>', '', 'g')) AS ts
      FROM r),
n AS (SELECT *, row_number() OVER (PARTITION BY project_name, key
                                   ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM c WHERE key <> '')
SELECT project_name, key, TRY_CAST(ts AS BIGINT) AS time_spent FROM n WHERE rn = 1
"""

#: DuckDB SQL over the raw ``issue_pages`` table computing issue times.
ISSUE_TIMES_SQL = ("SELECT * FROM (" + ISSUE_KEYS_TIMES_SQL + ") AS i "
                   "WHERE time_spent IS NOT NULL AND time_spent <> 0")

#: DuckDB SQL over the raw tables computing per-issue commit metrics.
ISSUE_COMMIT_METRICS_SQL = (r"""
WITH l AS ({links}), r AS ({releases}), ch AS ({changes}),
j AS (SELECT l.project_name, l.key, ch.lines_added, ch.lines_removed
      FROM l JOIN r USING (project_name, commit_hash) JOIN ch USING (project_name, commit_hash)
      WHERE lower(ch.new_path) LIKE '%.java')
SELECT project_name, key, CAST(sum(lines_added) AS BIGINT) AS commits_loc_added,
  CAST(sum(lines_removed) AS BIGINT) AS commits_loc_removed,
  CAST(sum(lines_added) - sum(lines_removed) AS BIGINT) AS commits_code_churn,
  count(*) AS n_commits
FROM j GROUP BY ALL
""").replace("{links}", LINKS_SQL).replace("{releases}", RELEASES_SQL).replace("{changes}", CHANGES_SQL)

#: DuckDB SQL over the raw tables computing issue packages.
ISSUE_PACKAGES_SQL = (r"""
WITH iss AS ({issues}), l AS ({links}), r AS ({releases}), ch AS ({changes}),
j AS (SELECT l.project_name, l.key, ch.old_path, r.version, ch.new_path, iss.time_spent
      FROM ch JOIN r USING (project_name, commit_hash) JOIN l USING (project_name, commit_hash)
      JOIN iss USING (project_name, key)
      WHERE ch.old_path IS NOT NULL AND ch.old_path <> '' AND ch.new_path IS NOT NULL
        AND ch.new_path <> '' AND lower(ch.new_path) LIKE '%.java' AND iss.time_spent IS NOT NULL)
SELECT project_name, key, old_path, version, max(time_spent) AS time_spent,
  CASE WHEN contains(min(new_path), '/') THEN regexp_extract(min(new_path), '^(.*)/[^/]*$', 1)
       ELSE '' END AS package
FROM j GROUP BY project_name, key, old_path, version
""").replace("{issues}", ISSUE_KEYS_TIMES_SQL).replace("{links}", LINKS_SQL) \
    .replace("{releases}", RELEASES_SQL).replace("{changes}", CHANGES_SQL)
