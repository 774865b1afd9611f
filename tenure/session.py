"""Session settings for running the jobs at scale.

``CLUSTER_CONF`` is what the jobs are designed for: adaptive execution (to
coalesce small shuffle partitions, turn joins with a small measured side into
broadcasts, and split skewed join partitions), input splits sized for wide
scans, and a RocksDB state store so streaming state (seen log rows, running
totals) lives on local disk with checkpointed changes instead of executor
heap. ``spark.checkpoint.dir`` must name a shared folder (HDFS, S3, ...):
jobs write their tables, models and stream checkpoints below it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
}


def build_session(app: str = "tenure", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the cluster settings, or small local ones when
    ``master`` is ``local[...]``; ``conf`` overrides either."""
    builder = SparkSession.builder.appName(app)
    base = dict(CLUSTER_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            base.update(LOCAL_CONF)
    for k, v in {**base, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
