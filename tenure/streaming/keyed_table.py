"""A keyed table on plain Parquet, updated once per micro-batch.

Each epoch writes its changed rows to ``<path>/epoch=<n>/`` (optionally
partitioned further, e.g. by day), replacing whatever an earlier attempt of
the same epoch wrote. The current table is, for every key, the row of the
highest epoch. ``compact`` rewrites the latest rows as one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


def epoch_path(path: str, epoch_id: int) -> str:
    return f"{path}/{EPOCH}={epoch_id:012d}"


def write_epoch(batch: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows one epoch changed; idempotent for a replayed epoch."""
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(epoch_path(path, epoch_id))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def read_versions(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All written versions; with ``schema``, an empty table when no batch has
    written anything yet (for example a stream over no data)."""
    if schema is not None and not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, {EPOCH} bigint")
    return spark.read.parquet(path)


def latest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the highest epoch."""
    values = [c for c in versions.columns if c not in keys and c != EPOCH]
    newest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    return latest(read_versions(spark, path, schema), keys)


def compact(spark: SparkSession, path: str, keys: list[str], out: str) -> DataFrame:
    """Write the current rows of the table at ``path`` as a snapshot ``out``."""
    read_latest(spark, path, keys).write.parquet(out)
    return spark.read.parquet(out)
