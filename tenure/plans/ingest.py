"""Ingest jobs over a raw table folder; typed tables go to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.plans.sql_common import ymd
from tenure.sources import ingest, tables, workspace


def ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed members with the registration date parsed."""
    out = workspace.fresh_dir(spark, "ingest")
    ingest.write_members(tables.members(spark, data_dir), out)
    return ingest.read_typed(spark, out, "members")


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions; rows with a bad date are quarantined."""
    out = workspace.fresh_dir(spark, "ingest")
    ingest.write_transactions(tables.transactions(spark, data_dir), out)
    return ingest.read_typed(spark, out, "transactions")


def ingest_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed logs partitioned by day; rows with a bad date are quarantined."""
    out = workspace.fresh_dir(spark, "ingest")
    ingest.write_user_logs(tables.user_logs(spark, data_dir), out)
    return ingest.read_typed(spark, out, "user_logs")


def ingest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed churn labels; labels other than 0 and 1 are quarantined."""
    out = workspace.fresh_dir(spark, "ingest")
    ingest.write_labels(tables.labels(spark, data_dir), out)
    return ingest.read_typed(spark, out, "train")


# Plain SQL (DuckDB over the raw tables) stating what each job returns; the tests
# compare each job with it.

INGEST_MEMBERS_SQL = f"""
SELECT msno, city, bd, gender, registered_via, {ymd('registration_init_time')} AS registration_date
FROM members"""

INGEST_TRANSACTIONS_SQL = f"""
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
       {ymd('transaction_date')} AS transaction_date, {ymd('membership_expire_date')} AS membership_expire_date,
       is_cancel
FROM transactions
WHERE ({ymd('transaction_date')}) IS NOT NULL AND ({ymd('membership_expire_date')}) IS NOT NULL"""

INGEST_USER_LOGS_SQL = f"""
SELECT msno, {ymd('date')} AS log_date, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs
FROM user_logs WHERE ({ymd('date')}) IS NOT NULL"""

INGEST_LABELS_SQL = "SELECT msno, is_churn FROM train WHERE is_churn IN (0, 1)"
