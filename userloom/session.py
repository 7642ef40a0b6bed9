"""Spark session and scratch-location helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive query execution with
# partition coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "userloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent, a local session (tests, a laptop) gets a fresh
    temporary folder; a cluster session must be configured, because a
    machine-local folder is not visible to the other executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder for this cluster")
            root = tempfile.mkdtemp(prefix="userloom-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str, fmt: str = "parquet") -> DataFrame:
    """``df`` stored in the session's shared scratch folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, label)
    df.write.format(fmt).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


# Age of landed files up to which a file stream reads them: all of them, also a
# file much older than the newest one.
EVERY_FILE = "36500d"

# Session setting with the number of partitions to deal an input table out to.
# Useful where a small table is one file split; unset, tables are read as stored.
INPUT_PARTITIONS = "spark.userloom.inputPartitions"


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session's ``INPUT_PARTITIONS`` asks for."""
    count = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(count)) if count else df
