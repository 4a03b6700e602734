"""Session settings and the scratch/warehouse folders a job writes to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock time zone, adaptive execution with
# skew handling, and no web UI for batch runs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen keys, per-user picks) can outgrow memory; keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "clickledger",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session. Only when it is unset in a local
    session (tests, single-machine runs) is a fresh folder made and registered
    as the checkpoint folder; on a cluster an unset setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        # A single-machine session: a local folder is shared by every task.
        configured = tempfile.mkdtemp(prefix="clickledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/clickledger/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used by local-only tools."""
    return path[len("file:"):] if path.startswith("file:") else path
