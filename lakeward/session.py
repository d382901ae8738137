"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every lakeward job relies on: UTC timestamps and adaptive execution
# (runtime broadcast of small sides, skew-join splitting, partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams remember every key they have seen; RocksDB keeps these on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

WORK_DIR_CONF = "spark.lakeward.workDir"


def build_session(master: str | None = None, app_name: str = "lakeward",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the lakeward defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for lake roots and intermediate tables.

    Taken from ``spark.lakeward.workDir``, else from the cluster's checkpoint
    folder.  Jobs that must write somewhere refuse to guess a machine-local
    path: configure one of the two settings.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or "
            f"{WORK_DIR_CONF} on the session")
    return base.rstrip("/") + "/lakeward"


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it is unset."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    spark.sparkContext.setCheckpointDir(os.path.join(work_dir(spark), "checkpoints"))
