"""Checked-out source files: Java file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.functions import file_name_of, is_java, package_of


def scan_source_files(source_files: DataFrame) -> DataFrame:
    """Java files of each checked-out version (suffix ``.java`` in any case).

    ``package`` is the directory ('' for a file at the top) and ``file_name``
    the last path segment.  File contents are not read.
    """
    return source_files.where(is_java("path")).select(
        "project_name", "version", "path",
        package_of("path").alias("package"), file_name_of("path").alias("file_name"))


def read_checkout_tree(spark, root: str, suffix: str = "*.java") -> DataFrame:
    """Source files of checked-out versions laid out as ``{root}/{project}/{version}/{path}``.

    Reads the files with the binary-file source (recursively, filtered by
    ``suffix``), decodes them as UTF-8 and takes project, version and the
    repo-relative path from the file location.  The result has the
    ``source_files`` columns except ``file_id``.
    """
    marker = "/" + root.strip("/").split("/")[-1] + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", suffix).load(root))
    rel = F.substr(F.col("path"), F.instr(F.col("path"), marker) + len(marker))
    parts = F.split(rel, "/", 3)
    return files.select(F.get(parts, 0).alias("project_name"), F.get(parts, 1).alias("version"),
                        F.get(parts, 2).alias("path"), F.decode("content", "utf-8").alias("content"))


def java_sources(source_files: DataFrame) -> DataFrame:
    """Java files with their contents (for metrics and method names)."""
    return source_files.where(is_java("path")).select(
        "project_name", "version", "path", package_of("path").alias("package"), "content")


#: DuckDB SQL over the raw ``source_files`` table listing Java files.
JAVA_FILES_SQL = r"""
SELECT project_name, version, path,
  CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS package,
  regexp_extract(path, '([^/]*)$', 1) AS file_name
FROM source_files WHERE lower(path) LIKE '%.java'
"""

#: DuckDB SQL over the raw ``source_files`` table: Java source roots per version.
SOURCE_ROOTS_SQL = r"""
WITH f AS (""" + JAVA_FILES_SQL + r""")
SELECT DISTINCT project_name, version, regexp_extract(package, '^(.*/java/)org/', 1) AS source_root
FROM f WHERE contains(package, '/java/org/')
"""
