"""Declared schemas of the raw exports and a reader for a folder of them.

Every raw table is read with its schema declared, never inferred, so a
missing or mistyped column fails at once and Parquet scans read only the
columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _location():
    return T.StructType([
        T.StructField("filePath", _S), T.StructField("startLine", T.IntegerType()),
        T.StructField("endLine", T.IntegerType()), T.StructField("codeElementType", _S)])


MODIFIED_FILE = T.StructType([
    T.StructField("old_path", _S), T.StructField("new_path", _S),
    T.StructField("change_type", _S), T.StructField("diff", _S),
    T.StructField("source_code", _S), T.StructField("methods", T.ArrayType(_S)),
])

REFACTORING = T.StructType([
    T.StructField("type", _S), T.StructField("description", _S),
    T.StructField("leftSideLocations", T.ArrayType(_location())),
    T.StructField("rightSideLocations", T.ArrayType(_location())),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "projects": T.StructType([
        T.StructField("project_name", _S), T.StructField("repo_link", _S),
        T.StructField("jira_link", _S), T.StructField("repo_owner", _S),
        T.StructField("repo_main_branch", _S)]),
    "commit_export": T.StructType([
        T.StructField("hash", _S), T.StructField("project_name", _S),
        T.StructField("commit_seq", _L), T.StructField("msg", _S),
        T.StructField("author", _S), T.StructField("author_date", _S),
        T.StructField("committer", _S), T.StructField("committer_date", _S),
        T.StructField("in_main_branch", T.BooleanType()),
        T.StructField("parents", T.ArrayType(_S)),
        T.StructField("modified_files", T.ArrayType(MODIFIED_FILE))]),
    "tag_log": T.StructType([
        T.StructField("line_id", _L), T.StructField("project_name", _S),
        T.StructField("line_no", _L), T.StructField("line", _S)]),
    "issue_pages": T.StructType([
        T.StructField("page_id", _L), T.StructField("project_name", _S),
        T.StructField("start_at", _L), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", _S)]),
    "refactoring_reports": T.StructType([
        T.StructField("report_id", _L), T.StructField("project_name", _S),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("commits", T.ArrayType(T.StructType([
            T.StructField("repository", _S), T.StructField("sha1", _S),
            T.StructField("url", _S),
            T.StructField("refactorings", T.ArrayType(REFACTORING))])))]),
    "smell_reports": T.StructType([
        T.StructField("file_id", _L), T.StructField("project_name", _S),
        T.StructField("version", _S), T.StructField("root_no", T.IntegerType()),
        T.StructField("source_root", _S), T.StructField("file_name", _S),
        T.StructField("content", _S)]),
    "source_files": T.StructType([
        T.StructField("file_id", _L), T.StructField("project_name", _S),
        T.StructField("version", _S), T.StructField("path", _S),
        T.StructField("content", _S)]),
    "staged_extracts": T.StructType([
        T.StructField("file_id", _L), T.StructField("file_name", _S),
        T.StructField("content", _S)]),
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``{data_dir}/{name}.parquet``."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy accessor for the raw tables of one folder: ``raw.commit_export``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)


class EmptyTables:
    """The raw tables without rows, for the schemas of what is built from them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.spark.createDataFrame([], RAW_SCHEMAS[name])
        raise AttributeError(name)
