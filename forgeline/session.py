"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings that the jobs are written for.  AQE re-plans joins at run time
#: (broadcast when a side turns out small, split skewed partitions), and the
#: session time zone is UTC so that instants print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WAREHOUSE_CONF = "spark.forgeline.warehouse.dir"
#: Folder of stored history tables that reports read instead of the exports.
HISTORY_CONF = "spark.forgeline.history.dir"


def build_session(master: str | None = None, app_name: str = "forgeline",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context).  Only a local-mode session without one gets a fresh private
    folder, so tests can run; a cluster session without one is an error,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    local = tempfile.mkdtemp(prefix="forgeline-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def warehouse_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.forgeline.warehouse.dir`` wins; otherwise a ``warehouse`` folder
    beside the checkpoint folder's contents is used.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return base + "/forgeline-warehouse"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"
