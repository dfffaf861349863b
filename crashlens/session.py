"""Session-level helpers: the shared work folder and recommended settings.

Jobs that write tables, checkpoints or streaming progress need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; without that setting, the helpers below use a folder
in the warehouse (``spark.sql.warehouse.dir``), which executors share too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; callers building their own session can
# apply them with ``recommended_conf``.
RECOMMENDED_CONF = {
    # Re-plan at runtime: merge small shuffle partitions, split skewed join
    # partitions, and turn joins into broadcasts only after measuring sides.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (rows already seen, crashes counted per day) can grow
    # large; RocksDB keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


# Settings that only take effect when the session starts: remove checkpoint
# files once the DataFrames that wrote them are garbage-collected, so the
# shared folder does not fill up with intermediate tables.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder: the configured one, or one in the warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs assume (AQE, skew joins, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
