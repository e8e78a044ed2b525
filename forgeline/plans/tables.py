"""Writing and reading the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgeline.session import table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = "project_name",
                whole: bool = True) -> None:
    """Write ``df`` as Parquet, replacing the whole table.

    With ``whole`` false only the partitions that ``df`` holds are replaced,
    and projects absent from it keep their data.  A rebalance on the partition column gathers each
    project's rows into few tasks, so a project gets a few files rather
    than one per task, while AQE splits an oversized project over several
    tasks.
    """
    partition_by = [partition_by] if isinstance(partition_by, str) else partition_by or []
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def clear_projects(spark: SparkSession, path: str, names: DataFrame, like: DataFrame) -> None:
    """Replace the stored rows of the projects in ``names`` by none; other projects keep theirs.

    Only projects that have rows in the table are touched, each by an empty
    overwrite of its partition.
    """
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    empty = like.drop("project_name").limit(0)
    held = read_table(spark, path, like).select("project_name").distinct()
    for row in held.join(names, "project_name", "left_semi").collect():
        empty.write.mode("overwrite").parquet(f"{path}/project_name={escape(row.project_name)}")


def read_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by :func:`write_table` with ``like``'s schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_and_read(spark: SparkSession, df: DataFrame, name: str,
                   partition_by: str | None = "project_name") -> DataFrame:
    """Write ``df`` as table ``name`` under the warehouse folder and read it back.

    Reading back cuts the lineage: later steps start from the stored table.
    """
    path = table_path(spark, name)
    write_table(df, path, partition_by)
    return read_table(spark, path, df)
