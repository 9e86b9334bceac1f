"""Spark session settings and the shared output folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# A task sorts its whole share of a table, so a larger table gets more tasks, not larger ones.
# Adaptive execution joins small partitions again. With over 200 of them, tasks would also
# hold the rows that they send.
TASK_SIZES = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and exact (ANSI) arithmetic guarded by try_* functions.
SESSION_DEFAULTS = {
    **TASK_SIZES,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Static settings applied when this module builds the session.
BUILD_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "loanlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BUILD_DEFAULTS, **SESSION_DEFAULTS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_settings(spark)
    return spark


def apply_sql_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def apply_task_sizes(spark: SparkSession) -> None:
    """Set only what bounds a task's share of a table on an existing session."""
    for key, value in TASK_SIZES.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh folder of its
    own; on a cluster the setting is required, since a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster session"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-checkpoints-"))
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one written table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tables/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one delivered table (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")
