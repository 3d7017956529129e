"""Session settings and working folders.

The library never creates a SparkSession; callers own it.  ``tune`` applies the
runtime SQL settings every job relies on, and ``work_dir`` hands out fresh
folders under the cluster's shared checkpoint directory for stream
checkpoints, sinks and lineage cuts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Event time, windows and calendar days are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed
    # join partitions and switch to broadcast joins from measured sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # A task that writes into two folders keeps both open instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Join and window state of streams stays off the JVM heap; each batch commits a
    # changelog instead of a whole snapshot.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A join of two streams keeps its rows in one store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


# Whether streams report how many rows their state holds.
STATE_ROW_COUNTS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# How many bytes Python functions take at once. At the largest value only the number of rows counts.
PYTHON_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
NO_BYTE_LIMIT = str(2**31 - 1)


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume, leaving others untouched."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Raises when neither is set, so a job
    never falls back to a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return root.rstrip("/")
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster"
    )


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
