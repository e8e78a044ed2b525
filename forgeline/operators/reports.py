"""Reports over the history tables: activity, churn, coverage, trends, top lists.

Detail rows are reduced per commit before they meet another table, and
group statistics come from aggregates joined back, so hot authors,
projects or issues are pre-aggregated in every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.functions import feature_name, is_java, issue_number, package_of
from forgeline.operators.ordered import exclusive_prefix_max
from forgeline.operators.releases import RELEASES_SQL
from forgeline.operators.topk import top_k_per_group
from forgeline.operators.features import ISSUE_KEYS_TIMES_SQL, ISSUE_PACKAGES_SQL
from forgeline.operators.linking import LINKS_SQL
from forgeline.sources.commits import CHANGES_SQL, COMMITS_SQL
from forgeline.sources.projects import CATALOG_SQL
from forgeline.sources.refactorings import REFACTORINGS_SQL
from forgeline.sources.smells import SMELLS_SQL
from forgeline.sources.tags import VERSIONS_SQL


def _per_commit_lines(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("project_name", "commit_hash")
            .agg(F.count("*").alias("_n"), F.sum("lines_added").alias("_a"),
                 F.sum("lines_removed").alias("_r")))


def author_activity(commits: DataFrame, changes: DataFrame, links: DataFrame) -> DataFrame:
    """Per (project, author as given): commits, distinct linked issues, lines, first and last."""
    c = commits.select("project_name", "commit_hash", "author", "author_date")
    base = (c.join(_per_commit_lines(changes), ["project_name", "commit_hash"], "left")
            .groupBy("project_name", "author")
            .agg(F.count("*").alias("n_commits"),
                 F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("lines_added"),
                 F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("lines_removed"),
                 F.min("author_date").alias("first_commit"),
                 F.max("author_date").alias("last_commit")))
    keys = (links.select("project_name", "commit_hash", "key")
            .join(c.select("project_name", "commit_hash", "author"), ["project_name", "commit_hash"])
            .select("project_name", "author", "key").distinct()
            .groupBy("project_name", "author").agg(F.count("*").alias("n_issues")))
    return (base.join(keys, ["project_name", "author"], "left")
            .select("project_name", "author", "n_commits",
                    F.coalesce("n_issues", F.lit(0)).cast("long").alias("n_issues"),
                    "lines_added", "lines_removed", "first_commit", "last_commit"))


def release_churn(releases: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Per project version: commits, file changes, lines and distinct authors."""
    rc = (releases.select("project_name", "commit_hash", "version")
          .join(commits.select("project_name", "commit_hash", "author"), ["project_name", "commit_hash"])
          .join(_per_commit_lines(changes), ["project_name", "commit_hash"], "left"))
    return rc.groupBy("project_name", "version").agg(
        F.count("*").alias("n_commits"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_file_changes"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("lines_added"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("lines_removed"),
        F.countDistinct("author").alias("n_authors"))


def version_issue_effort(releases: DataFrame, links: DataFrame, issues: DataFrame) -> DataFrame:
    """Per project version: distinct linked issues, timed ones, and their total time."""
    vk = (releases.select("project_name", "commit_hash", "version")
          .join(links.select("project_name", "commit_hash", "key"), ["project_name", "commit_hash"])
          .select("project_name", "version", "key").distinct()
          .join(issues.select("project_name", "key", "time_spent"), ["project_name", "key"], "left"))
    timed = F.col("time_spent").isNotNull() & (F.col("time_spent") != 0)
    return vk.groupBy("project_name", "version").agg(
        F.count("*").alias("n_issues"),
        F.count(F.when(timed, 1)).alias("n_timed"),
        F.sum(F.when(timed, F.col("time_spent"))).cast("long").alias("total_time_spent"))


def smell_trend(smells: DataFrame, versions: DataFrame) -> DataFrame:
    """Per project, version and smell: count, previous version's count, and the change.

    Rows cover every version with smell rows and every smell present in it
    or in its previous version; ``prev_n`` is 0 when the previous version
    lacks the smell and NULL when there is no previous version.
    """
    counts = (smells.select("project_name", "version", feature_name("smell").alias("smell"))
              .groupBy("project_name", "version", "smell").agg(F.count("*").alias("n")))
    chain = (counts.select("project_name", "version").distinct()
             .join(versions.select("project_name", "version", "previous_version"),
                   ["project_name", "version"], "left"))
    prev_counts = counts.select("project_name", F.col("version").alias("previous_version"),
                                "smell", F.col("n").alias("prev_n"))
    from_prev = chain.join(prev_counts, ["project_name", "previous_version"]).select(
        "project_name", "version", "smell")
    cells = counts.select("project_name", "version", "smell").unionByName(from_prev).distinct()
    j = (cells.join(chain, ["project_name", "version"])
         .join(counts, ["project_name", "version", "smell"], "left")
         .join(prev_counts, ["project_name", "previous_version", "smell"], "left"))
    prev_n = F.when(F.col("previous_version").isNull(), F.lit(None).cast("long")) \
        .otherwise(F.coalesce("prev_n", F.lit(0)).cast("long"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return j.select("project_name", "version", "smell", n.alias("n"), prev_n.alias("prev_n"),
                    (n - prev_n).alias("delta"))


def smell_density(smells: DataFrame, static_metrics: DataFrame) -> DataFrame:
    """Smells per thousand code lines for each package version with metrics."""
    counts = smells.groupBy("project_name", "version", "package").agg(F.count("*").alias("n_smells"))
    j = (static_metrics.select("project_name", "version", "package", "pkg_loc")
         .join(counts, ["project_name", "version", "package"], "left"))
    n = F.coalesce("n_smells", F.lit(0)).cast("long")
    return j.select("project_name", "version", "package", n.alias("n_smells"),
                    F.col("pkg_loc").cast("long").alias("pkg_loc"),
                    F.when(F.col("pkg_loc") != 0, n * 1000.0 / F.col("pkg_loc")).alias("smells_per_kloc"))


def hot_packages(packages: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` packages of each project by distinct timed issues that touched them."""
    counts = (packages.select("project_name", "package", "key").distinct()
              .groupBy("project_name", "package").agg(F.count("*").alias("n_issues")))
    top = top_k_per_group(counts, ["project_name"], [F.desc("n_issues"), F.asc("package")], k,
                          "package")
    return top.select("project_name", "rank", "package", "n_issues")


def change_path(changes: DataFrame) -> DataFrame:
    """Changes with ``path``: the new path, or the old one for deletions."""
    return changes.withColumn("path", F.coalesce("new_path", "old_path"))


def top_changed_files(changes: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` files of each project by distinct commits that changed them."""
    counts = (change_path(changes).where(F.col("path").isNotNull())
              .select("project_name", "path", "commit_hash").distinct()
              .groupBy("project_name", "path").agg(F.count("*").alias("n_commits")))
    top = top_k_per_group(counts, ["project_name"], [F.desc("n_commits"), F.asc("path")], k, "path")
    return top.select("project_name", "rank", "path", "n_commits")


def issue_link_coverage(issues: DataFrame, links: DataFrame) -> DataFrame:
    """Per project: issues, timed issues, linked issues, both, and the linked share of timed."""
    linked = links.select("project_name", "key").distinct().withColumn("_l", F.lit(True))
    j = issues.select("project_name", "key", "time_spent").join(linked, ["project_name", "key"], "left")
    timed = F.col("time_spent").isNotNull() & (F.col("time_spent") != 0)
    is_linked = F.col("_l").isNotNull()
    g = j.groupBy("project_name").agg(
        F.count("*").alias("n_issues"), F.count(F.when(timed, 1)).alias("n_timed"),
        F.count(F.when(is_linked, 1)).alias("n_linked"),
        F.count(F.when(timed & is_linked, 1)).alias("n_timed_linked"))
    return g.withColumn("linked_share", F.when(F.col("n_timed") > 0,
                                               F.col("n_timed_linked") / F.col("n_timed")))


def project_summary(catalog: DataFrame, commits: DataFrame, issues: DataFrame,
                    versions: DataFrame) -> DataFrame:
    """One overview row per declared project; counts are 0 when nothing exists."""
    c = commits.groupBy("project_name").agg(
        F.count("*").alias("n_commits"), F.count(F.when(F.col("merge"), 1)).alias("n_merges"),
        F.countDistinct("author").alias("n_authors"),
        F.min("author_date").alias("first_commit"), F.max("author_date").alias("last_commit"))
    i = issues.groupBy("project_name").agg(F.count("*").alias("n_issues"))
    v = versions.groupBy("project_name").agg(F.count("*").alias("n_versions"))
    j = (catalog.select("project_name").join(c, "project_name", "left")
         .join(i, "project_name", "left").join(v, "project_name", "left"))
    def z(col: str):
        return F.coalesce(col, F.lit(0)).cast("long").alias(col)

    return j.select("project_name", z("n_commits"), z("n_merges"), z("n_authors"), z("n_issues"),
                    z("n_versions"), "first_commit", "last_commit")


def effort_by_issue_type(times: DataFrame, issues: DataFrame) -> DataFrame:
    """Effort count, total, mean and exact median per project, type and priority."""
    j = times.select("project_name", "key", "time_spent").join(
        issues.select("project_name", "key", "type", "priority"), ["project_name", "key"])
    g = j.groupBy("project_name", "type", "priority").agg(
        F.count("*").alias("n"), F.sum("time_spent").cast("long").alias("total_time"),
        F.percentile(F.col("time_spent").cast("double"), F.lit(0.5)).alias("median_time"))
    return g.select("project_name", "type", "priority", "n", "total_time",
                    (F.col("total_time") / F.col("n")).alias("mean_time"), "median_time")


def issue_lead_time(issues: DataFrame) -> DataFrame:
    """Hours from creation to resolution of every resolved issue (negatives kept)."""
    r = issues.where(F.col("creation_date").isNotNull() & F.col("resolution_date").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("creation_date"), F.col("resolution_date"))
    return r.select("project_name", "key", "resolution", "type",
                    (micros / F.lit(3_600_000_000.0)).alias("lead_hours"))


def issue_key_gaps(issues: DataFrame) -> DataFrame:
    """Missing issue numbers of each project as ranges between exported numbers.

    The previous number is found with a chunked prefix scan, so a project
    with very many issues is not sorted in one task.
    """
    nums = (issues.select("project_name", issue_number("key").alias("num"))
            .where(F.col("num").isNotNull()).distinct())
    prev = exclusive_prefix_max(nums, ["project_name"], "num", F.col("num"), "prev")
    gaps = prev.where(F.col("prev").isNotNull() & (F.col("num") > F.col("prev") + 1))
    return gaps.select("project_name", (F.col("prev") + 1).alias("gap_start"),
                       (F.col("num") - 1).alias("gap_end"),
                       (F.col("num") - F.col("prev") - 1).alias("gap_size"))


def refactoring_mix_by_version(refactorings: DataFrame, releases: DataFrame) -> DataFrame:
    """Per project version: refactoring counts by feature name and each one's share."""
    j = (refactorings.select("project_name", "commit_hash",
                             feature_name("refactoring_type").alias("refactoring"))
         .join(releases.select("project_name", "commit_hash", "version"), ["project_name", "commit_hash"]))
    counts = j.groupBy("project_name", "version", "refactoring").agg(F.count("*").alias("n"))
    totals = counts.groupBy("project_name", "version").agg(F.sum("n").alias("_t"))
    return (counts.join(totals, ["project_name", "version"])
            .select("project_name", "version", "refactoring", "n",
                    (F.col("n") / F.col("_t")).alias("share")))


#: DuckDB SQL over the raw ``commit_export`` table computing the top changed files.
TOP_CHANGED_FILES_SQL = r"""
WITH r AS (SELECT DISTINCT project_name, hash, modified_files FROM commit_export),
f AS (SELECT project_name, hash, unnest(modified_files) AS m FROM r),
p AS (SELECT project_name, hash, replace(coalesce(m.new_path, m.old_path), '\', '/') AS path FROM f),
n AS (SELECT project_name, path, count(DISTINCT hash) AS n_commits FROM p
      WHERE path IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY n_commits DESC, path) AS rank
           FROM n)
SELECT project_name, CAST(rank AS INT) AS rank, path, n_commits FROM ranked WHERE rank <= 10
"""


def package_churn(releases: DataFrame, changes: DataFrame) -> DataFrame:
    """Per project, version and Java package: released file changes, commits and lines.

    A change belongs to the package of its slash-normalised new path (the
    old path for deletions); only ``.java`` paths count.
    """
    ch = (change_path(changes).where(F.col("path").isNotNull() & is_java("path"))
          .select("project_name", "commit_hash", package_of("path").alias("package"),
                  "lines_added", "lines_removed"))
    j = ch.join(releases.select("project_name", "commit_hash", "version"), ["project_name", "commit_hash"])
    return j.groupBy("project_name", "version", "package").agg(
        F.count("*").alias("n_file_changes"), F.countDistinct("commit_hash").alias("n_commits"),
        F.sum("lines_added").alias("lines_added"), F.sum("lines_removed").alias("lines_removed"),
        (F.sum("lines_added") - F.sum("lines_removed")).alias("net_churn"))


def issue_version_span(links: DataFrame, releases: DataFrame, versions: DataFrame) -> DataFrame:
    """Per linked issue: how many versions its released commits fall in, and the first and last.

    Issues whose work spreads over several releases show up with a span above 1.
    """
    j = (links.select("project_name", "key", "commit_hash")
         .join(releases.select("project_name", "commit_hash", "version"), ["project_name", "commit_hash"])
         .join(versions.select("project_name", "version", "version_seq"), ["project_name", "version"]))
    g = j.groupBy("project_name", "key").agg(
        F.countDistinct("version").alias("n_versions"),
        F.min_by("version", "version_seq").alias("first_version"),
        F.max_by("version", "version_seq").alias("last_version"),
        F.count("*").alias("n_released_commits"))
    return g


#: DuckDB SQL over the raw tables computing package churn.
PACKAGE_CHURN_SQL = (r"""
WITH rel AS ({releases}), ch AS ({changes}),
p AS (SELECT project_name, commit_hash, coalesce(new_path, old_path) AS path,
        lines_added, lines_removed FROM ch),
j AS (SELECT p.*, rel.version,
        CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS package
      FROM p JOIN rel USING (project_name, commit_hash)
      WHERE lower(path) LIKE '%.java')
SELECT project_name, version, package, count(*) AS n_file_changes,
  count(DISTINCT commit_hash) AS n_commits, CAST(sum(lines_added) AS BIGINT) AS lines_added,
  CAST(sum(lines_removed) AS BIGINT) AS lines_removed,
  CAST(sum(lines_added) - sum(lines_removed) AS BIGINT) AS net_churn
FROM j GROUP BY ALL
""").replace("{releases}", RELEASES_SQL).replace("{changes}", CHANGES_SQL)


#: DuckDB SQL over the raw tables computing release churn.
RELEASE_CHURN_SQL = (r"""
WITH r AS ({releases}), c AS ({commits}), ch AS ({changes}),
pc AS (SELECT project_name, commit_hash, count(*) AS n, sum(lines_added) AS a,
         sum(lines_removed) AS rm FROM ch GROUP BY ALL),
j AS (SELECT r.project_name, r.version, c.author, pc.n, pc.a, pc.rm
      FROM r JOIN c USING (project_name, commit_hash) LEFT JOIN pc USING (project_name, commit_hash))
SELECT project_name, version, count(*) AS n_commits, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_file_changes,
  CAST(coalesce(sum(a), 0) AS BIGINT) AS lines_added, CAST(coalesce(sum(rm), 0) AS BIGINT) AS lines_removed,
  count(DISTINCT author) AS n_authors
FROM j GROUP BY ALL
""").replace("{releases}", RELEASES_SQL).replace("{commits}", COMMITS_SQL).replace("{changes}", CHANGES_SQL)

#: DuckDB SQL over the raw tables computing the project overview.
PROJECT_SUMMARY_SQL = (r"""
WITH p AS ({catalog}), c AS ({commits}), i AS ({issues}), v AS ({versions}),
cs AS (SELECT project_name, count(*) AS n_commits, count(*) FILTER (WHERE merge) AS n_merges,
         count(DISTINCT author) AS n_authors, min(author_date) AS first_commit,
         max(author_date) AS last_commit FROM c GROUP BY ALL),
isum AS (SELECT project_name, count(*) AS n_issues FROM i GROUP BY ALL),
vs AS (SELECT project_name, count(*) AS n_versions FROM v GROUP BY ALL)
SELECT p.project_name, coalesce(n_commits, 0) AS n_commits, coalesce(n_merges, 0) AS n_merges,
  coalesce(n_authors, 0) AS n_authors, coalesce(n_issues, 0) AS n_issues,
  coalesce(n_versions, 0) AS n_versions, first_commit, last_commit
FROM p LEFT JOIN cs USING (project_name) LEFT JOIN isum USING (project_name)
  LEFT JOIN vs USING (project_name)
""").replace("{catalog}", CATALOG_SQL).replace("{commits}", COMMITS_SQL) \
    .replace("{issues}", ISSUE_KEYS_TIMES_SQL).replace("{versions}", VERSIONS_SQL)

#: DuckDB SQL over the raw tables computing issue link coverage.
ISSUE_LINK_COVERAGE_SQL = (r"""
WITH i AS ({issues}), l AS (SELECT DISTINCT project_name, key FROM ({links})),
j AS (SELECT i.*, l.key IS NOT NULL AS linked FROM i LEFT JOIN l USING (project_name, key)),
g AS (SELECT project_name, count(*) AS n_issues,
        count(*) FILTER (WHERE time_spent IS NOT NULL AND time_spent <> 0) AS n_timed,
        count(*) FILTER (WHERE linked) AS n_linked,
        count(*) FILTER (WHERE linked AND time_spent IS NOT NULL AND time_spent <> 0) AS n_timed_linked
      FROM j GROUP BY ALL)
SELECT *, CASE WHEN n_timed > 0 THEN n_timed_linked / n_timed END AS linked_share FROM g
""").replace("{issues}", ISSUE_KEYS_TIMES_SQL).replace("{links}", LINKS_SQL)

#: DuckDB SQL over the raw tables computing the refactoring mix per version.
REFACTORING_MIX_SQL = (r"""
WITH rf AS ({refactorings}), r AS ({releases}),
j AS (SELECT r.project_name, r.version, replace(lower(rf.refactoring_type), ' ', '_') AS refactoring
      FROM rf JOIN r USING (project_name, commit_hash)),
n AS (SELECT project_name, version, refactoring, count(*) AS n FROM j GROUP BY ALL)
SELECT project_name, version, refactoring, n,
  n / sum(n) OVER (PARTITION BY project_name, version) AS share FROM n
""").replace("{refactorings}", REFACTORINGS_SQL).replace("{releases}", RELEASES_SQL)

#: DuckDB SQL over the raw tables computing the top packages by timed issues.
HOT_PACKAGES_SQL = (r"""
WITH ip AS ({issue_packages}),
n AS (SELECT project_name, package, count(DISTINCT key) AS n_issues FROM ip GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY n_issues DESC, package) AS rank
      FROM n)
SELECT project_name, CAST(rank AS INT) AS rank, package, n_issues FROM k WHERE rank <= 10
""").replace("{issue_packages}", ISSUE_PACKAGES_SQL)

#: DuckDB SQL over the raw tables computing the versions that own commits.
VERSION_HISTORY_SQL = (r"""
WITH v AS ({versions}), r AS ({releases}),
o AS (SELECT * FROM v WHERE EXISTS (SELECT 1 FROM r WHERE r.project_name = v.project_name
                                    AND r.version = v.version))
SELECT project_name, version, version_seq,
  row_number() OVER (PARTITION BY project_name ORDER BY version_seq) AS position FROM o
""").replace("{versions}", VERSIONS_SQL).replace("{releases}", RELEASES_SQL)

#: DuckDB SQL over the raw ``issue_pages`` table computing missing issue-number ranges.
ISSUE_KEY_GAPS_SQL = (r"""
WITH i AS ({issues}),
n AS (SELECT DISTINCT project_name, TRY_CAST(regexp_extract(key, '^[^-]*-(.*)$', 1) AS BIGINT) AS num
      FROM i WHERE contains(key, '-')),
g AS (SELECT project_name, num, lag(num) OVER (PARTITION BY project_name ORDER BY num) AS prev
      FROM n WHERE num IS NOT NULL)
SELECT project_name, prev + 1 AS gap_start, num - 1 AS gap_end, num - prev - 1 AS gap_size
FROM g WHERE prev IS NOT NULL AND num > prev + 1
""").replace("{issues}", ISSUE_KEYS_TIMES_SQL)

#: DuckDB SQL over the raw tables computing author activity.
AUTHOR_ACTIVITY_SQL = (r"""
WITH c AS ({commits}), ch AS ({changes}), l AS ({links}),
pc AS (SELECT project_name, commit_hash, sum(lines_added) AS a, sum(lines_removed) AS r
       FROM ch GROUP BY ALL),
base AS (SELECT c.project_name, c.author, count(*) AS n_commits,
           CAST(coalesce(sum(pc.a), 0) AS BIGINT) AS lines_added,
           CAST(coalesce(sum(pc.r), 0) AS BIGINT) AS lines_removed,
           min(c.author_date) AS first_commit, max(c.author_date) AS last_commit
         FROM c LEFT JOIN pc USING (project_name, commit_hash) GROUP BY ALL),
k AS (SELECT c.project_name, c.author, count(DISTINCT l.key) AS n_issues
      FROM l JOIN c USING (project_name, commit_hash) GROUP BY ALL)
SELECT b.project_name, b.author, n_commits, coalesce(n_issues, 0) AS n_issues, lines_added,
  lines_removed, first_commit, last_commit
FROM base b LEFT JOIN k ON b.project_name = k.project_name AND b.author = k.author
""").replace("{commits}", COMMITS_SQL).replace("{changes}", CHANGES_SQL).replace("{links}", LINKS_SQL)

#: DuckDB SQL over the raw tables computing smell trends between versions.
SMELL_TREND_SQL = (r"""
WITH s AS ({smells}), v AS ({versions}),
c AS (SELECT project_name, version, replace(lower(smell), ' ', '_') AS smell, count(*) AS n
      FROM s GROUP BY ALL),
ch AS (SELECT DISTINCT c.project_name, c.version, v.previous_version
       FROM c LEFT JOIN v ON v.project_name = c.project_name AND v.version = c.version),
cells AS (SELECT project_name, version, smell FROM c
          UNION
          SELECT ch.project_name, ch.version, p.smell FROM ch
          JOIN c AS p ON p.project_name = ch.project_name AND p.version = ch.previous_version)
SELECT x.project_name, x.version, x.smell, coalesce(cur.n, 0) AS n,
  CASE WHEN ch.previous_version IS NULL THEN NULL ELSE coalesce(p.n, 0) END AS prev_n,
  coalesce(cur.n, 0) - CASE WHEN ch.previous_version IS NULL THEN NULL ELSE coalesce(p.n, 0) END AS delta
FROM cells AS x
JOIN ch ON ch.project_name = x.project_name AND ch.version = x.version
LEFT JOIN c AS cur ON cur.project_name = x.project_name AND cur.version = x.version AND cur.smell = x.smell
LEFT JOIN c AS p ON p.project_name = x.project_name AND p.version = ch.previous_version AND p.smell = x.smell
""").replace("{smells}", SMELLS_SQL).replace("{versions}", VERSIONS_SQL)

#: DuckDB SQL over the raw tables computing issue effort per version.
VERSION_ISSUE_EFFORT_SQL = (r"""
WITH r AS ({releases}), l AS ({links}), i AS ({issues}),
vk AS (SELECT DISTINCT r.project_name, r.version, l.key
       FROM r JOIN l ON l.project_name = r.project_name AND l.commit_hash = r.commit_hash),
j AS (SELECT vk.*, i.time_spent FROM vk LEFT JOIN i ON i.project_name = vk.project_name AND i.key = vk.key)
SELECT project_name, version, count(*) AS n_issues,
  count(*) FILTER (WHERE time_spent IS NOT NULL AND time_spent <> 0) AS n_timed,
  CAST(sum(time_spent) FILTER (WHERE time_spent IS NOT NULL AND time_spent <> 0) AS BIGINT)
    AS total_time_spent
FROM j GROUP BY ALL
""").replace("{releases}", RELEASES_SQL).replace("{links}", LINKS_SQL) \
    .replace("{issues}", ISSUE_KEYS_TIMES_SQL)

#: DuckDB SQL over the raw tables computing how many versions each issue spans.
ISSUE_VERSION_SPAN_SQL = (r"""
WITH l AS ({links}), r AS ({releases}), v AS ({versions}),
j AS (SELECT l.project_name, l.key, r.version, v.version_seq
      FROM l JOIN r ON r.project_name = l.project_name AND r.commit_hash = l.commit_hash
      JOIN v ON v.project_name = r.project_name AND v.version = r.version)
SELECT project_name, key, count(DISTINCT version) AS n_versions,
  arg_min(version, version_seq) AS first_version, arg_max(version, version_seq) AS last_version,
  count(*) AS n_released_commits
FROM j GROUP BY ALL
""").replace("{links}", LINKS_SQL).replace("{releases}", RELEASES_SQL).replace("{versions}", VERSIONS_SQL)

#: DuckDB SQL over the raw tables computing unlinked commits.
UNLINKED_COMMITS_SQL = (r"""
WITH c AS ({commits}), l AS (SELECT DISTINCT project_name, commit_hash FROM ({links}))
SELECT c.project_name, c.commit_hash,
  coalesce(regexp_matches(c.commit_message, '(^|[^\pL\pN_])\pL[\pL\pN_]*-\p{Nd}+($|[^\pL\pN_])'), false)
    AS mentions_key,
  c.merge AS is_merge
FROM c WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.project_name = c.project_name
                         AND l.commit_hash = c.commit_hash)
""").replace("{commits}", COMMITS_SQL).replace("{links}", LINKS_SQL)
