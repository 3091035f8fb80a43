"""Session helpers: building a session, locating tables and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "corpusflow") -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no UI.

    Streaming state lives in RocksDB, so per-key state (running counts, first copies of
    lines) is kept on local disk with a bounded memory footprint and checkpointed
    incrementally.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set (it has to be visible to every executor).
    Only a local-mode session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="corpusflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for job outputs and stream state."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/corpusflow-{label}-{uuid.uuid4().hex[:12]}"


# Rows in a partition of a compacted table. It is meant for rows of ids, keys and numbers, of about 100 bytes at most.
COMPACT_ROWS = 100_000


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    The rows are cached while the checkpoint is written, so they are computed once. With
    ``compact`` a small table of short rows is stored in few partitions, so that steps which follow
    don't start a task and write files for each of many nearly empty ones. Row order is then not kept.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        rows = cached.coalesce(1 + cached.count() // COMPACT_ROWS) if compact else cached
        return rows.checkpoint(eager=True)
    finally:
        cached.unpersist()
