"""Linking commits to issues by the keys their messages name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key-shaped word: word characters, ``-``, digits, with no word character
#: directly before or after (Unicode sense).  Every occurrence of an issue key
#: that satisfies the whole-word rule is exactly one such match.
KEY_TOKEN = r"(?U)(?<!\w)(\w+-\d+)(?!\w)"
#: Something shaped like an issue key: a letter, then letters, digits or
#: underscores, ``-`` and digits, as a whole word.
KEY_SHAPE = r"(?U)(?<!\w)\p{L}\w*-\d+(?!\w)"


def message_keys(commits: DataFrame) -> DataFrame:
    """Distinct upper-cased key-shaped words of each commit message."""
    tokens = F.array_distinct(F.transform(
        F.regexp_extract_all(F.coalesce("commit_message", F.lit("")), F.lit(KEY_TOKEN), 1),
        F.upper))
    return commits.select("project_name", "commit_hash", F.explode(tokens).alias("_ukey"))


def link_commits_to_issues(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per (project_name, key, commit_hash) where the message names the key.

    Keys compare ignoring case and must stand as whole words.  This is an
    equi-join of extracted words against known keys, never a scan of every
    message per issue; a key named by very many commits is split by AQE's
    skew-join handling.
    """
    keys = issues.select("project_name", "key", F.upper("key").alias("_ukey"))
    return (message_keys(commits)
            .join(keys, ["project_name", "_ukey"], "inner")
            .select("project_name", "key", "commit_hash"))


def unlinked_commits(commits: DataFrame, links: DataFrame) -> DataFrame:
    """Commits with no link, flagged when the message still names a key-shaped word."""
    linked = links.select("project_name", "commit_hash")
    return (commits.join(linked, ["project_name", "commit_hash"], "left_anti")
            .select("project_name", "commit_hash",
                    F.coalesce(F.regexp_like("commit_message", F.lit(KEY_SHAPE)),
                               F.lit(False)).alias("mentions_key"),
                    F.col("merge").alias("is_merge")))


def search_commit_messages(commits: DataFrame, pattern: str) -> DataFrame:
    """Commits whose message matches ``pattern`` anywhere, ignoring case (Unicode)."""
    return commits.where(F.regexp_like("commit_message", F.lit("(?iu)" + pattern))) \
        .select("project_name", "commit_hash")


#: DuckDB SQL over the raw tables computing commit-issue links by a regex
#: theta join: every commit message of a project is tested against every
#: issue key of that project.  Issue keys are read from the key cells of the
#: pages' first table.
LINKS_SQL = r"""
WITH c AS (SELECT DISTINCT project_name, hash, msg FROM commit_export),
k AS (SELECT DISTINCT project_name,
        trim(regexp_replace(unnest(regexp_extract_all(
          regexp_extract(html, '(?is)<tbody[^>]*>(.*?)</tbody>', 1),
          '(?is)<td class="issuekey">(.*?)</td>', 1)), '<[^>]*>', '', 'g')) AS key
      FROM issue_pages)
SELECT k.project_name, k.key, c.hash AS commit_hash
FROM c JOIN k ON c.project_name = k.project_name
WHERE k.key <> '' AND regexp_matches(c.msg,
  '(?i)(^|[^\pL\pN_])' || k.key || '($|[^\pL\pN_])')
"""

#: DuckDB SQL over the raw ``commit_export`` table for the check pattern.
SEARCH_REVERT_SQL = r"""
SELECT DISTINCT project_name, hash AS commit_hash FROM commit_export
WHERE regexp_matches(msg, '(?i)revert|backport')
"""
