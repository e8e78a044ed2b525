"""Source-code operators: lexical file metrics, packages, source roots, snapshots."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.functions import is_java, normalize_path, package_of
from forgeline.operators.ordered import commits_until_stops, number_stops
from forgeline.sources.code import java_sources

# Lexical segments of Java text, in priority order: string literal, character
# literal, line comment, block comment (closed or running to the end), a run
# of ordinary text, or a lone quote or slash.  Possessive quantifiers keep
# long comments and literals from exhausting the JVM stack.
_STRING = r'"(?:[^"\\\n]++|\\.)*+"'
_CHAR = r"'(?:[^'\\\n]++|\\.)*+'"
_SEGMENT = (r"(?s)" + _STRING + "|" + _CHAR + r"|//[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/)?"
            r"|[^\"'/]++|[\"'/]")
_WORD = r"[\p{L}\p{Nd}_$]"
#: A token: a literal, a maximal run of letters, digits, ``_`` or ``$``, or one other character.
_TOKEN = _STRING + "|" + _CHAR + "|" + _WORD + r"++|\S"
#: Decision points counted by the complexity rule (outside literals).
_DECISION = (r"(?<!" + _WORD + r")(?:if|for|while|case|catch)(?!" + _WORD + r")|&&|\|\||\?")

FILE_METRIC_COLUMNS = ["project_name", "version", "path", "n_loc", "token_count", "complexity"]


def _is_comment(seg):
    return seg.startswith("//") | seg.startswith("/*")


def _is_literal(seg):
    return seg.rlike(r"^(?s)(?:" + _STRING + "|" + _CHAR + ")$")


def code_without_comments(content) -> "F.Column":
    """Text with every comment outside literals blanked (its line ends kept)."""
    segs = F.regexp_extract_all(content, F.lit(_SEGMENT), 0)
    return F.array_join(F.transform(segs, lambda s: F.when(
        _is_comment(s), F.regexp_replace(s, r"[^\n]+", " ")).otherwise(s)), "")


def code_without_literals(content) -> "F.Column":
    """Text with comments and literals blanked, for counting decision points."""
    segs = F.regexp_extract_all(content, F.lit(_SEGMENT), 0)
    return F.array_join(F.transform(segs, lambda s: F.when(
        _is_comment(s) | _is_literal(s), F.regexp_replace(s, r"[^\n]+", " ")).otherwise(s)), "")


def lexical_metrics(content) -> tuple:
    """``(n_loc, token_count, complexity)`` of Java text by the lexical rule.

    Comments outside literals are blanked first.  ``n_loc`` counts lines
    with a non-white-space character; ``token_count`` counts literals,
    maximal word runs and other single characters; ``complexity`` is 1 plus
    the ``if``/``for``/``while``/``case``/``catch`` words and ``&&``, ``||``
    and ``?`` outside literals.
    """
    code = code_without_comments(content)
    n_loc = F.regexp_count(code, F.lit(r"(?md)^[^\S\n]*+\S")).cast("long")
    tokens = F.regexp_count(code, F.lit(r"(?s)" + _TOKEN)).cast("long")
    bare = code_without_literals(content)
    complexity = (F.regexp_count(bare, F.lit(_DECISION)) + 1).cast("long")
    return n_loc, tokens, complexity


def file_metrics(source_files: DataFrame) -> DataFrame:
    """Code lines, tokens and complexity of each Java file (one row per file)."""
    files = java_sources(source_files)
    n_loc, tokens, cc = lexical_metrics(F.col("content"))
    return files.select("project_name", "version", "path", n_loc.alias("n_loc"),
                        tokens.alias("token_count"), cc.alias("complexity"))


def change_metrics(commit_export: DataFrame) -> DataFrame:
    """Code lines, tokens and complexity of every changed file as it stood after the commit.

    All three are null where the text wasn't exported.  They are counted
    before copies of a record are dropped, so no text is shuffled.
    """
    files = commit_export.select("project_name", F.col("hash").alias("commit_hash"),
                                 F.posexplode("modified_files").alias("file_seq", "file"))
    n_loc, tokens, cc = lexical_metrics(F.col("file.source_code"))
    return files.select(
        "project_name", "commit_hash", F.col("file_seq").cast("int").alias("file_seq"),
        normalize_path(F.col("file.new_path")).alias("new_path"), F.col("file.change_type").alias("change_type"),
        n_loc.alias("n_loc"), tokens.alias("token_count"), cc.alias("complexity"),
    ).dropDuplicates(["project_name", "commit_hash", "file_seq"])


def package_static_metrics(metrics: DataFrame) -> DataFrame:
    """Per (project, version, package): file count, sums and per-file means.

    A package is the directory holding the file; subdirectories are separate.
    """
    g = (metrics.withColumn("package", package_of("path"))
         .groupBy("project_name", "version", "package")
         .agg(F.count("*").alias("pkg_files"), F.sum("n_loc").alias("pkg_loc"),
              F.sum("token_count").alias("pkg_tokens"), F.sum("complexity").alias("pkg_cc")))
    return g.select(
        "project_name", "version", "package", "pkg_files", "pkg_loc", "pkg_tokens", "pkg_cc",
        (F.col("pkg_loc") / F.col("pkg_files")).alias("pkg_average_loc"),
        (F.col("pkg_cc") / F.col("pkg_files")).alias("pkg_average_cc"),
        (F.col("pkg_tokens") / F.col("pkg_files")).alias("pkg_average_tokens"))


def distinct_packages(scanned: DataFrame) -> DataFrame:
    """Directories that hold at least one Java file, per project and version."""
    return scanned.select("project_name", "version", "package").distinct()


def source_roots(scanned: DataFrame, marker: str = "org/") -> DataFrame:
    """Java source roots: directory prefixes up to the last ``/java/`` before ``marker``.

    A directory without ``/java/{marker}`` gives no root, so a file directly
    in ``.../java/org`` gives none.
    """
    root = F.regexp_extract("package", r"^(.*/java/)" + re.escape(marker), 1)
    return (scanned.where(F.col("package").contains("/java/" + marker))
            .select("project_name", "version", root.alias("source_root"))
            .where(F.col("source_root") != "").distinct())


def _dir_prefixes(directory):
    parts = F.split(directory, "/")
    return F.when(directory == "", F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def assign_source_roots(scanned: DataFrame, roots: DataFrame) -> DataFrame:
    """Each Java file with the deepest root of its version enclosing its directory.

    The file's directory prefixes are exploded and equi-joined to the roots,
    so no file is compared with every root.  NULL when no root encloses it.
    """
    files = scanned.select("project_name", "version", "path", "package")
    cand = files.select("project_name", "version", "path",
                        F.explode(_dir_prefixes(F.col("package"))).alias("source_root"))
    hits = (cand.join(roots.select("project_name", "version", "source_root").distinct(),
                      ["project_name", "version", "source_root"], "inner")
            .groupBy("project_name", "version", "path")
            .agg(F.max_by("source_root", F.length("source_root")).alias("source_root")))
    return files.drop("package").join(hits, ["project_name", "version", "path"], "left")


def changed_source_files(source_files: DataFrame, versions: DataFrame) -> DataFrame:
    """Per snapshotted version, each Java file's status against the previous snapshot.

    Snapshots are the versions present in ``source_files`` and in
    ``versions``, ordered by ``version_seq``.  Contents compare by SHA-256
    and length, so file texts are not shuffled.
    """
    snap = java_sources(source_files).select(
        "project_name", "version", "path",
        F.sha2(F.col("content"), 256).alias("h"), F.length("content").alias("n"))
    present = snap.select("project_name", "version").distinct().join(
        versions.select("project_name", "version", "version_seq"), ["project_name", "version"])
    w = Window.partitionBy("project_name").orderBy("version_seq")
    chain = present.select("project_name", "version", F.lag("version").over(w).alias("prev"))
    cur = snap.join(chain.select("project_name", "version"), ["project_name", "version"])
    before = (snap.withColumnRenamed("version", "prev")
              .join(chain.where(F.col("prev").isNotNull()), ["project_name", "prev"])
              .select("project_name", "version", "path",
                      F.col("h").alias("h0"), F.col("n").alias("n0")))
    both = cur.join(before, ["project_name", "version", "path"], "full_outer")
    status = (F.when(F.col("h0").isNull(), "added").when(F.col("h").isNull(), "deleted")
              .when((F.col("h") != F.col("h0")) | (F.col("n") != F.col("n0")), "modified")
              .otherwise("unchanged"))
    return both.select("project_name", "version", "path", status.alias("status"))


#: A method or constructor header: a type or modifier word, the name, a
#: parameter list (annotations may hold parentheses), optional ``throws``, then ``{``.
_METHOD_HEADER = (r"[\w$\]>](?<!\bnew)\s+([\p{L}_$][\w$]*)\s*\((?:[^(){};]|\([^()]*+\))*+\)\s*"
                  r"(?:throws\s+[\w$.,\s]+?)?\s*\{")
#: Words that the header pattern can catch but that do not name methods.
_NOT_METHODS = ["if", "for", "while", "switch", "catch", "synchronized", "return", "new",
                "else", "do", "try", "throw", "case"]


def method_names(content) -> "F.Column":
    """Names of the methods and constructors declared in Java text, in order.

    Works on the text with comments and literals blanked, so commented-out
    code and strings do not count.  A lexical rule, not a parser.
    """
    bare = code_without_literals(content)
    names = F.regexp_extract_all(bare, F.lit(_METHOD_HEADER), 1)
    stop = F.array(*[F.lit(w) for w in _NOT_METHODS])
    return F.filter(names, lambda n: ~F.array_contains(stop, n))


def changed_file_methods(commit_export: DataFrame) -> DataFrame:
    """Method names of each changed Java file, from the file text after the change.

    One row per modified Java file; ``methods`` is NULL where the text was
    not exported.  Names are taken before copies of a record are dropped, so no
    text is shuffled.
    """
    files = commit_export.select("project_name", F.col("hash").alias("commit_hash"),
                                 F.posexplode("modified_files").alias("file_seq", "file"))
    return (files.where(is_java("file.new_path"))
            .select("project_name", "commit_hash", F.col("file_seq").cast("int").alias("file_seq"),
                    normalize_path(F.col("file.new_path")).alias("path"), method_names(F.col("file.source_code")).alias("methods"))
            .dropDuplicates(["project_name", "commit_hash", "file_seq"]))


def snapshots_of_changes(changes: DataFrame, commits: DataFrame, versions: DataFrame,
                         source_files: DataFrame) -> DataFrame:
    """For each change, the first snapshot that still holds the file as the change left it.

    ``changes`` has project_name, commit_hash, file_seq, old_path and new_path.
    A snapshot shows the project after its version's tagged commit, so it holds
    the text of the latest change up to there that names the path.  Changes
    between two snapshots are first reduced to the latest one per path; what is
    left per path has at most a row per version and is put in order.
    Returns the key of the change, new_path, version and file_id.
    """
    key = ["project_name", "commit_hash"]
    sequence = commits.select(*key, "commit_seq")
    tagged = number_stops(
        versions.select("project_name", "version", "version_seq", "commit_hash")
        .join(source_files.select("project_name", "version").distinct(), ["project_name", "version"])
        .join(sequence, key).select("project_name", "version", "version_seq", F.col("commit_seq").alias("stop")))
    # The first snapshot that a change can be in; later changes are in none.
    touched = (changes.join(commits_until_stops(sequence, tagged), key)
               .select(*key, "file_seq", "commit_seq", "new_path", "place",
                       F.explode(F.array_distinct(F.array("old_path", "new_path"))).alias("path"))
               .where("path is not null"))
    latest = touched.groupBy("project_name", "path", "place").agg(
        F.max(F.struct("commit_seq", "file_seq", "commit_hash", "new_path")).alias("change"))
    files = (source_files.select("project_name", "version", "path", "file_id").join(tagged, ["project_name", "version"])
             .select("project_name", "path", "place",
                     F.struct("place", "version_seq", "file_id", "version").alias("file")))
    # At an equal place the change comes first: the snapshot was taken after it.
    order = Window.partitionBy("project_name", "path").orderBy("place", F.col("file").isNotNull())
    held = (latest.unionByName(files, allowMissingColumns=True)
            .withColumn("change", F.last("change", ignorenulls=True).over(order))
            .where("file is not null and change.new_path = path"))
    return (held.groupBy("project_name", "change").agg(F.min("file").alias("file"))
            .select("project_name", "change.commit_hash", "change.file_seq", "change.new_path", "file.version", "file.file_id"))


def recover_change_texts(commit_export: DataFrame, commits: DataFrame, versions: DataFrame,
                         source_files: DataFrame) -> DataFrame:
    """Metrics and method names of changed Java files whose text only a version's snapshot holds."""
    key = ["project_name", "commit_hash", "file_seq"]
    changes = (commit_export.select("project_name", F.col("hash").alias("commit_hash"),
                                    F.posexplode("modified_files").alias("file_seq", "file"))
               .select("project_name", "commit_hash", F.col("file_seq").cast("int").alias("file_seq"),
                       normalize_path(F.col("file.old_path")).alias("old_path"),
                       normalize_path(F.col("file.new_path")).alias("new_path"),
                       F.col("file.source_code").isNull().alias("wanted"))
               .dropDuplicates(key))
    found = (snapshots_of_changes(changes, commits, versions, source_files)
             .join(changes.where(F.col("wanted") & is_java("new_path")).select(*key), key, "left_semi"))
    n_loc, tokens, cc = lexical_metrics(F.col("content"))
    # Read off before the join, so that no text is shuffled.
    texts = source_files.where(is_java("path")).select(
        "file_id", n_loc.alias("n_loc"), tokens.alias("token_count"), cc.alias("complexity"),
        method_names(F.col("content")).alias("methods"))
    return found.join(texts, "file_id").select(*key, "new_path", "version", "file_id", "n_loc", "token_count", "complexity", "methods")
