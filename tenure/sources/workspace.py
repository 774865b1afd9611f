"""Where jobs write their tables, models and streaming checkpoints.

Everything goes under the shared folder named by the session setting
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), which on
a cluster is a distributed file system every executor can reach. Only a local
session without that setting gets a fresh private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating one for
    local sessions that have none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)"
            )
        root = tempfile.mkdtemp(prefix="tenure-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_root(spark)}/tenure/{name}-{uuid.uuid4().hex[:12]}"
