"""Ingest jobs: raw tables in, typed tables and quarantined rows out.

Each job reads with the explicit raw schema, types the columns, sends rows it
cannot type to a quarantine folder (kept unchanged, so valid plus quarantined
rows equal the input) and writes the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.functions.dates import parse_ymd

LOG_MEASURES = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]


def typed_members(raw: DataFrame) -> DataFrame:
    return raw.select(
        "msno", "city", "bd", "gender", "registered_via",
        parse_ymd("registration_init_time").alias("registration_date"),
    )


def split_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with two real dates, raw rows with a bad date)."""
    tx = parse_ymd("transaction_date")
    exp = parse_ymd("membership_expire_date")
    ok = tx.isNotNull() & exp.isNotNull()
    typed = raw.where(ok).select(
        "msno", "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
        "is_auto_renew", tx.alias("transaction_date"), exp.alias("membership_expire_date"), "is_cancel",
    )
    return typed, raw.where(~ok)


def split_user_logs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    d = parse_ymd("date")
    typed = raw.where(d.isNotNull()).select("msno", d.alias("log_date"), *LOG_MEASURES)
    return typed, raw.where(d.isNull())


def split_labels(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = F.coalesce(F.col("is_churn").isin(0, 1), F.lit(False))
    return raw.where(ok), raw.where(~ok)


def write_members(raw: DataFrame, out: str) -> None:
    typed_members(raw).write.parquet(f"{out}/members")


def write_transactions(raw: DataFrame, out: str) -> None:
    typed, bad = split_transactions(raw)
    typed.write.parquet(f"{out}/transactions")
    bad.write.parquet(f"{out}/quarantine/transactions")


def write_user_logs(raw: DataFrame, out: str) -> None:
    """Typed logs partitioned by day. Rows are sorted by day inside each task
    (no shuffle), so a task keeps one file open at a time and writes one
    file per day it holds; logs arrive mostly in date order."""
    typed, bad = split_user_logs(raw)
    typed.sortWithinPartitions("log_date").write.partitionBy("log_date").parquet(
        f"{out}/user_logs"
    )
    bad.write.parquet(f"{out}/quarantine/user_logs")


def write_labels(raw: DataFrame, out: str) -> None:
    ok, bad = split_labels(raw)
    ok.write.parquet(f"{out}/train")
    bad.write.parquet(f"{out}/quarantine/train")


def read_typed(spark: SparkSession, out: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{out}/{name}")
    if name == "user_logs":
        return df.select("msno", "log_date", *LOG_MEASURES)
    return df
