"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. Repeated JSON fields must parse (the last one wins),
# and AQE re-plans joins and coalesces shuffle partitions at runtime.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Settings recommended for large clusters; these are sizing choices left to the deployment.
RECOMMENDED_CLUSTER_CONF = {
    # Shuffle partitions are coalesced at runtime by AQE; start high enough that no task
    # holds more than ~200 MB of shuffle input at the largest expected batch.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scan splits: large enough to amortize Parquet footers, small enough to spread decoding.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only sides that AQE measured below this size at runtime.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Streaming state (order state, dedupe, windows) in RocksDB rather than the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Write Parquet that readers can prune: offsets and partitions in row-group statistics.
    "spark.sql.parquet.compression.codec": "zstd",
    # Remove checkpointed intermediate results once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's ``spark.checkpoint.dir``.

    A cluster must name one, since its executors share no local disk; without it this raises.
    A session in local mode has one machine only and gets a new temporary folder, which it
    keeps for its lifetime.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables or intermediate results "
            "need a folder that the driver and every executor can reach"
        )
    return _local_root(spark.sparkContext.applicationId)


@functools.cache
def _local_root(application: str) -> str:
    return tempfile.mkdtemp(prefix=f"tidemark-{application}-")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder, unique to one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then start from a table that survives lost executors, and the planner knows
    its true size. The folder is left for the deployment to expire.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
