"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that keep tables between steps (marts, reloaded source tables, stream
checkpoints) write them below the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "ordermill", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE with skew handling,
    and a RocksDB state store for the streaming counts."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoints go when nothing refers to them any more, so that repeated runs don't fill shared storage.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Window-count state lives in RocksDB on local disk instead of the
        # executor heap, so a long-running complete-mode stream (whose state
        # is never evicted) does not run executors out of memory.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, because executors cannot share a
    machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors cost no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "ordermill", f"{label}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
