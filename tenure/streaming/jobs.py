"""Streaming jobs over arriving log and transaction files.

Each ``start_*`` function wires a stream to its sink and returns the running
query; ``run_until_caught_up`` drains what has arrived (an available-now
trigger) so the same code serves continuous and scheduled runs. The
``streaming_*`` jobs stream a table folder to completion under a fresh
checkpoint and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tenure import schemas
from tenure.functions.dates import parse_ymd, week_start
from tenure.operators import history as H
from tenure.operators.history import ORDER_FIELDS, LATEST_COLUMNS
from tenure.plans.history_reports import LATEST_TRANSACTION_SQL
from tenure.plans.sql_common import INTERVAL_COLUMNS, INTERVALS_CTES
from tenure.plans.usage_reports import (
    DAILY_ACTIVITY_SQL,
    LOG_DEDUP_SQL,
    USAGE_TOTALS_SQL,
    WINDOWED_LISTENING_SQL,
)
from tenure.sources import tables, workspace
from tenure.streaming import keyed_table
from tenure.streaming.source import read_stream

LOG_COLUMNS = ["msno", "date", "num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]


def run_until_caught_up(query) -> None:
    """Wait for available-now queries (one or several) to drain their input,
    surfacing errors."""
    for q in query if isinstance(query, (list, tuple)) else [query]:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(str(err))


def _start(updates: DataFrame, mode: str, sink, checkpoint: str, continuous: bool) -> StreamingQuery:
    w = updates.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime="10 seconds") if continuous else w.trigger(availableNow=True)
    return w.start()


def _dated_logs(logs: DataFrame) -> DataFrame:
    return logs.withColumn("log_date", parse_ymd("date")).where(F.col("log_date").isNotNull())


# -- running usage totals ---------------------------------------------------


def start_usage_totals(logs: DataFrame, root: str, continuous: bool = False) -> StreamingQuery:
    """Running total seconds and row count per member, upserted per batch."""
    updates = logs.groupBy("msno").agg(
        F.sum("total_secs").alias("total_secs"), F.count(F.lit(1)).alias("log_rows")
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        keyed_table.write_epoch(batch, f"{root}/table", epoch)

    return _start(updates, "update", sink, f"{root}/checkpoint", continuous)


def usage_totals_table(spark: SparkSession, root: str) -> DataFrame:
    schema = "msno string, total_secs double, log_rows bigint"
    return keyed_table.read_latest(spark, f"{root}/table", ["msno"], schema)


# -- per-day activity -------------------------------------------------------


def start_daily_activity(logs: DataFrame, root: str, continuous: bool = False) -> list[StreamingQuery]:
    """Rows, distinct members and seconds per log day, from two stateful
    queries over the same stream.

    One keeps per-day row counts and seconds; the other drops repeated
    (day, member) pairs and counts the remaining pairs per day, so distinct
    members are exact and all state lives in Spark's checkpointed state store.
    Each writes the days it updated once per micro-batch, so a late row
    updates its own day.
    """
    dated = _dated_logs(logs)
    volume = dated.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_secs").alias("total_secs")
    )
    members = (
        dated.dropDuplicates(["log_date", "msno"])
        .groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("members"))
    )

    def sink_to(path):
        def sink(batch: DataFrame, epoch: int) -> None:
            keyed_table.write_epoch(batch.coalesce(1), path, epoch)

        return sink

    return [
        _start(volume, "update", sink_to(f"{root}/volume"), f"{root}/checkpoint_volume", continuous),
        _start(members, "update", sink_to(f"{root}/members"), f"{root}/checkpoint_members", continuous),
    ]


def daily_activity_table(spark: SparkSession, root: str) -> DataFrame:
    volume = keyed_table.read_latest(
        spark, f"{root}/volume", ["log_date"], "log_date date, rows bigint, total_secs double"
    )
    members = keyed_table.read_latest(spark, f"{root}/members", ["log_date"], "log_date date, members bigint")
    out = volume.join(members, "log_date")
    return out.select("log_date", F.col("rows").cast("bigint"), F.col("members").cast("bigint"), "total_secs")


# -- seven-day windows ------------------------------------------------------


def start_windowed_listening(logs: DataFrame, root: str, continuous: bool = False) -> StreamingQuery:
    """Rows and seconds per member per Monday-to-Sunday week of log dates.

    No watermark: a late row still lands in its own week, whatever its arrival.
    """
    updates = (
        _dated_logs(logs)
        .withColumn("window_start", week_start("log_date"))
        .groupBy("msno", "window_start")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_secs").alias("total_secs"))
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        keyed_table.write_epoch(batch, f"{root}/table", epoch)

    return _start(updates, "update", sink, f"{root}/checkpoint", continuous)


def windowed_listening_table(spark: SparkSession, root: str) -> DataFrame:
    schema = "msno string, window_start date, rows bigint, total_secs double"
    return keyed_table.read_latest(spark, f"{root}/table", ["msno", "window_start"], schema)


# -- re-delivery dedup ------------------------------------------------------


def start_log_dedup(logs: DataFrame, root: str, continuous: bool = False) -> StreamingQuery:
    """Drop rows equal in all columns to a row seen before, in any batch.

    The rows seen are the table written so far. A batch is compared with those
    of its own range of dates, which Parquet finds without reading the others.
    Each batch writes its own folder, so a restart never emits a row twice.
    """
    path = f"{root}/table"

    def sink(batch: DataFrame, epoch: int) -> None:
        new = batch.distinct()
        if epoch > 0 and keyed_table.exists(batch.sparkSession, path):
            first, last = batch.agg(F.min("date"), F.max("date")).first()
            in_range = F.col("date").isNull() | F.col("date").between(first, last)
            seen = batch.sparkSession.read.schema(T.StructType([*schemas.USER_LOGS, T.StructField(keyed_table.EPOCH, T.LongType())])).parquet(path)
            seen = seen.where((F.col(keyed_table.EPOCH) < epoch) & in_range).drop(keyed_table.EPOCH).alias("seen")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in LOG_COLUMNS]
            new = new.alias("new").join(seen, same, "left_anti")
        keyed_table.write_epoch(new, path, epoch)

    return _start(logs.select(*LOG_COLUMNS), "append", sink, f"{root}/checkpoint", continuous)


def log_dedup_table(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/table"
    if not keyed_table.exists(spark, path):
        return spark.createDataFrame([], schemas.USER_LOGS)
    return spark.read.schema(schemas.USER_LOGS).parquet(path).select(*LOG_COLUMNS)


# -- latest transaction -----------------------------------------------------


def start_latest_transaction(tx: DataFrame, root: str, continuous: bool = False) -> StreamingQuery:
    """Keep each member's newest transaction in the history order."""
    updates = H.dated(tx).groupBy("msno").agg(F.max(F.struct(*ORDER_FIELDS)).alias("t"))
    flat = [F.col(f"t.{c}").alias(c) for c in LATEST_COLUMNS[1:]]

    def sink(batch: DataFrame, epoch: int) -> None:
        keyed_table.write_epoch(batch.select("msno", *flat), f"{root}/table", epoch)

    return _start(updates, "update", sink, f"{root}/checkpoint", continuous)


def latest_transaction_table(spark: SparkSession, root: str) -> DataFrame:
    schema = (
        "msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
        "is_auto_renew int, transaction_date date, membership_expire_date date, is_cancel int"
    )
    return keyed_table.read_latest(spark, f"{root}/table", ["msno"], schema).select(*LATEST_COLUMNS)


# -- interval features, recomputed for touched members ----------------------

UPSERT_COLUMNS = [
    f"{s}_{stat}" for s in ("renewal", "suspension", "early_renewal") for stat in ("last", "mean", "spread", "std")
]


def start_feature_upsert(tx: DataFrame, root: str, continuous: bool = False) -> StreamingQuery:
    """Append each batch of transactions to the received-rows log, recompute
    the interval features of the members it touched over all their rows so
    far, and upsert them. The checkpoint records which batches are done."""
    rows_path, feat_path = f"{root}/rows", f"{root}/features"

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        keyed_table.write_epoch(batch, rows_path, epoch)
        touched = batch.select("msno").distinct()
        received = spark.read.parquet(rows_path).drop(keyed_table.EPOCH)
        history = received.join(touched, "msno", "left_semi")
        feats = H.interval_features(history).select("msno", *UPSERT_COLUMNS)
        keyed_table.write_epoch(feats, feat_path, epoch)
        batch.unpersist()

    w = tx.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    w = w.trigger(processingTime="10 seconds") if continuous else w.trigger(availableNow=True)
    return w.start()


def feature_upsert_table(spark: SparkSession, root: str) -> DataFrame:
    schema = "msno string, " + ", ".join(f"{c} double" for c in UPSERT_COLUMNS)
    return keyed_table.read_latest(spark, f"{root}/features", ["msno"], schema).select("msno", *UPSERT_COLUMNS)


# -- jobs over a table folder ------------------------------------------------

BYTES_PER_STATE_PARTITION = 256 * 1024 * 1024
#: Batches that are compared with earlier rows hold all rows of a partition at once.
BYTES_PER_BATCH_PARTITION = 16 * 1024 * 1024
#: Whole histories take many times the memory of their rows in a file.
BYTES_PER_HISTORY_PARTITION = 4 * 1024 * 1024


def _stream_session(
    spark: SparkSession, data_dir: str, name: str, partition_bytes: int = BYTES_PER_STATE_PARTITION
) -> SparkSession:
    """A child session whose shuffle (and so state-store) partitions match the
    size of the table streamed, so that a task's share does not grow with it.
    Stateful queries keep that number for their lifetime, and a few megabytes
    spread over hundreds of state partitions is mostly overhead.
    """
    import math

    path, _ = tables.table_path(spark, data_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    size = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(max(1, math.ceil(size / partition_bytes))))
    return child


def streaming_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs into running per-member totals; return the final table."""
    spark = _stream_session(spark, data_dir, "user_logs")
    root = workspace.fresh_dir(spark, "stream_usage_totals")
    run_until_caught_up(start_usage_totals(read_stream(spark, data_dir, "user_logs"), root))
    return usage_totals_table(spark, root)


def streaming_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs into per-day rows, members and seconds."""
    spark = _stream_session(spark, data_dir, "user_logs")
    root = workspace.fresh_dir(spark, "stream_daily_activity")
    run_until_caught_up(start_daily_activity(read_stream(spark, data_dir, "user_logs"), root))
    return daily_activity_table(spark, root)


def streaming_windowed_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs into seconds per member per week."""
    spark = _stream_session(spark, data_dir, "user_logs")
    root = workspace.fresh_dir(spark, "stream_windowed_listening")
    run_until_caught_up(start_windowed_listening(read_stream(spark, data_dir, "user_logs"), root))
    return windowed_listening_table(spark, root)


def streaming_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs without re-delivered copies."""
    spark = _stream_session(spark, data_dir, "user_logs", BYTES_PER_BATCH_PARTITION)
    root = workspace.fresh_dir(spark, "stream_log_dedup")
    run_until_caught_up(start_log_dedup(read_stream(spark, data_dir, "user_logs"), root))
    return log_dedup_table(spark, root)


def streaming_latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into a table of each member's newest row."""
    spark = _stream_session(spark, data_dir, "transactions")
    root = workspace.fresh_dir(spark, "stream_latest_transaction")
    run_until_caught_up(start_latest_transaction(read_stream(spark, data_dir, "transactions"), root))
    return latest_transaction_table(spark, root)


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions and keep the interval-feature table current."""
    spark = _stream_session(spark, data_dir, "transactions", BYTES_PER_HISTORY_PARTITION)
    root = workspace.fresh_dir(spark, "feature_upsert")
    run_until_caught_up(start_feature_upsert(read_stream(spark, data_dir, "transactions"), root))
    return feature_upsert_table(spark, root)


# Plain SQL (DuckDB over the raw tables) for the final tables; the tests compare
# each job with it.

STREAMING_USAGE_TOTALS_SQL = USAGE_TOTALS_SQL
STREAMING_DAILY_ACTIVITY_SQL = DAILY_ACTIVITY_SQL
STREAMING_WINDOWED_LISTENING_SQL = WINDOWED_LISTENING_SQL
STREAMING_LOG_DEDUP_SQL = LOG_DEDUP_SQL
STREAMING_LATEST_TRANSACTION_SQL = LATEST_TRANSACTION_SQL
FEATURE_TABLE_UPSERT_SQL = f"""
WITH RECURSIVE {INTERVALS_CTES}
SELECT msno, {INTERVAL_COLUMNS} FROM intervals"""
