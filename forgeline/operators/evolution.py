"""How files, faults and smells develop over a project's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.functions import feature_name, is_java
from forgeline.operators.ordered import exclusive_prefix_max
from forgeline.session import checkpoint_dir

#: Files of a commit that one task pairs with all its files.
PAIR_FILES = 1000


def _origins(links: DataFrame) -> DataFrame:
    """Follow ``before`` links to their ends: id, origin (an id) and steps.

    Every round doubles the distance that each row has covered, so a chain of n
    links takes log n rounds.  Rows that have arrived are not joined again.
    """
    arrived = F.col("before").isNull()
    state = links.select("id", F.coalesce("before", "id").alias("at"), F.when(arrived, 0).otherwise(1).cast("long").alias("steps"),
                         arrived.alias("arrived")).checkpoint()
    while not state.where(~F.col("arrived")).isEmpty():
        ahead = state.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"),
                             F.col("arrived").alias("ends"))
        moved = (state.where(~F.col("arrived")).join(ahead, "at")
                 .select("id", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"),
                         F.col("ends").alias("arrived")))
        state = state.where("arrived").unionByName(moved).checkpoint()
    return state.select("id", F.col("at").alias("origin"), "steps")


def file_histories(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Origin and running number of every file change, followed through renames.

    A change continues the latest change of an earlier commit that left the
    file at its old path.  ``change_no`` is 1 for a change that continues none;
    ``origin_commit`` and ``origin_path`` name the one that its history began with.
    """
    checkpoint_dir(changes.sparkSession)
    keys = ["project_name", "commit_hash"]
    # Numbers given to rows hold only once the rows are stored.
    known = (changes.select(*keys, "file_seq", "old_path", "new_path")
             .join(commits.select(*keys, "commit_seq"), keys)
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    result = F.struct("commit_seq", "file_seq", "id")
    left_at = known.where("new_path is not null").select(
        "project_name", F.col("new_path").alias("path"), "commit_seq", result.alias("left"), F.lit(None).cast("long").alias("id"))
    found_at = known.where("old_path is not null").select(
        "project_name", F.col("old_path").alias("path"), "commit_seq",
        F.lit(None).cast(left_at.schema["left"].dataType).alias("left"), "id")
    links = (exclusive_prefix_max(left_at.unionByName(found_at), ["project_name", "path"], "commit_seq", F.col("left"), "last")
             .where("id is not null").select("id", F.col("last.id").alias("before")))
    first = known.where("old_path is null").select("id", F.lit(None).cast("long").alias("before"))
    origin = known.select(F.col("id").alias("origin"), F.col("commit_hash").alias("origin_commit"),
                          F.coalesce("new_path", "old_path").alias("origin_path"))
    return (known.select(*keys, "file_seq", "id").join(_origins(links.unionByName(first)), "id").join(origin, "origin")
            .select(*keys, "file_seq", "origin_commit", "origin_path", (F.col("steps") + 1).alias("change_no")))


def _diff_lines(diff: Column, sign: str) -> Column:
    """Lines that a diff adds (``+``) or removes (``-``), without the sign; blank ones are left out."""
    lines = F.filter(F.split(diff, "\n"), lambda x: x.startswith(sign) & ~x.startswith(3 * sign))
    return F.filter(F.transform(lines, lambda x: F.substring(x, 2, F.length(x))), lambda x: x.rlike(r"\S"))


def fault_inducing_commits(changes: DataFrame, commits: DataFrame, links: DataFrame, bugs: DataFrame) -> DataFrame:
    """Commits that introduced the Java lines which the fix of a bug removed.

    ``bugs`` has project_name and key.  A removed line comes from the latest
    earlier commit that added an equal line to the same path.  Lines are matched
    by path and text in one pass over both kinds; only lines that some fix
    removes take part.
    """
    keys = ["project_name", "commit_hash"]
    fixes = links.join(bugs.select("project_name", "key"), ["project_name", "key"], "left_semi").select(*keys, "key")
    lines = changes.select(*keys, "old_path", "new_path", "diff").join(commits.select(*keys, "commit_seq"), keys)
    place = ["project_name", "path", "line"]
    removed = (lines.where(is_java("old_path")).join(fixes.select(*keys).distinct(), keys, "left_semi")
               .select(*keys, "commit_seq", F.col("old_path").alias("path"), F.explode(_diff_lines(F.col("diff"), "-")).alias("line"))
               .groupBy(*place, "commit_hash", "commit_seq").agg(F.count("*").alias("n")))
    added = (lines.where(is_java("new_path"))
             .select(*keys, "commit_seq", F.col("new_path").alias("path"),
                     F.explode(F.array_distinct(_diff_lines(F.col("diff"), "+"))).alias("line"))
             .join(removed.select(*place).distinct(), place, "left_semi"))
    events = removed.unionByName(added, allowMissingColumns=True)
    adds = F.when(F.col("n").isNull(), F.struct("commit_seq", "commit_hash"))
    return (exclusive_prefix_max(events, place, "commit_seq", adds, "origin").where("n is not null and origin is not null")
            .groupBy(*keys, "path", F.col("origin.commit_hash").alias("inducing_commit")).agg(F.sum("n").alias("n_lines"))
            .join(fixes, keys)
            .select("project_name", "key", F.col("commit_hash").alias("fix_commit"), "path", "inducing_commit", "n_lines"))


def co_changed_files(changes: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of a project's files that at least ``least`` commits changed together.

    ``share_a`` and ``share_b`` are the shares of each file's commits that
    changed the other too.  Files with fewer commits than ``least`` can't be in
    a pair and are dropped before any are made.  A commit of very many files is
    paired in several tasks.
    """
    checkpoint_dir(changes.sparkSession)
    touched = (changes.select("project_name", "commit_hash", F.coalesce("new_path", "old_path").alias("path"))
               .where("path is not null").distinct())
    files = (touched.groupBy("project_name", "path").agg(F.count("*").alias("n")).where(F.col("n") >= least)
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    members = touched.join(files, ["project_name", "path"]).select("project_name", "commit_hash", "id")
    sizes = members.groupBy("project_name", "commit_hash").agg(F.ceil(F.count("*") / PAIR_FILES).alias("parts")).where(
        F.count("*") > 1)
    members = members.join(sizes, ["project_name", "commit_hash"])
    part = ["project_name", "commit_hash", "part"]
    ones = members.select(*part[:2], F.pmod("id", "parts").alias("part"), F.col("id").alias("id_a"))
    others = members.select(*part[:2], F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                            F.col("id").alias("id_b"))
    pairs = (ones.join(others, part).where("id_a < id_b").groupBy("id_a", "id_b").agg(F.count("*").alias("n_together"))
             .where(F.col("n_together") >= least))
    for side in "ab":
        pairs = pairs.join(files.select(F.col("id").alias(f"id_{side}"), F.struct("path", "n").alias(side),
                                        *(["project_name"] if side == "a" else [])), f"id_{side}")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select("project_name", low["path"].alias("path_a"), high["path"].alias("path_b"), "n_together",
                        (F.col("n_together") / low["n"]).alias("share_a"), (F.col("n_together") / high["n"]).alias("share_b"))


def refactoring_smell_effect(refactorings: DataFrame, releases: DataFrame, smells: DataFrame,
                             versions: DataFrame) -> DataFrame:
    """Change in the number of smells of refactored packages, by refactoring type, and of all others.

    Compares every version that has smell reports with the version before it,
    if that has some too.  Packages with smells in either version but without any
    refactoring make up the row whose type is null.
    """
    keys = ["project_name", "version"]
    counts = smells.groupBy(*keys, "package").agg(F.count("*").alias("n"))
    reported = counts.select(*keys).distinct()
    steps = (versions.select(*keys, "previous_version").join(reported, keys)
             .join(reported.withColumnRenamed("version", "previous_version"), ["project_name", "previous_version"]))
    before = (steps.join(counts.withColumnRenamed("version", "previous_version"), ["project_name", "previous_version"])
              .select(*keys, "package", (-F.col("n")).alias("n")))
    after = steps.join(counts, keys).select(*keys, "package", "n")
    change = before.unionByName(after).groupBy(*keys, "package").agg(F.sum("n").alias("change"))
    touched = (refactorings.where("package is not null")
               .select("project_name", "commit_hash", "package", feature_name("refactoring_type").alias("refactoring"))
               .join(releases.select("project_name", "commit_hash", "version"), ["project_name", "commit_hash"])
               .select(*keys, "package", "refactoring").distinct().join(steps.select(*keys), keys))
    packages = touched.join(change, [*keys, "package"], "left").unionByName(
        change.join(touched, [*keys, "package"], "left_anti"), allowMissingColumns=True)
    amount = F.coalesce("change", F.lit(0))
    return packages.groupBy("refactoring").agg(
        F.count("*").alias("n_packages"), F.count_if(amount < 0).alias("n_fewer"), F.count_if(amount > 0).alias("n_more"),
        F.avg(amount).alias("mean_change"))
