"""Jobs over each member's transaction history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import history as H
from tenure.operators import labels as L
from tenure.plans.sql_common import HISTORY_CTES, INTERVALS_CTES, SERIES_CTES, ymd
from tenure.sources import tables


def transaction_history_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's transactions numbered newest first under the total order."""
    return H.order_history(tables.transactions(spark, data_dir))


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction flagged as renewal or suspension."""
    return H.classify_transactions(tables.transactions(spark, data_dir))


def latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's newest transaction, cancellations included."""
    return H.latest_transaction(tables.transactions(spark, data_dir))


def renewal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between successive renewals, newest first."""
    return H.renewal_gaps(tables.transactions(spark, data_dir))


def suspension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between successive suspensions, newest first."""
    return H.suspension_gaps(tables.transactions(spark, data_dir))


def early_renewal_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days left on an older renewal when a later transaction was made."""
    return H.early_renewal_days(tables.transactions(spark, data_dir))


def subscription_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each member's newest transaction to the expiry it set."""
    return H.subscription_length(H.latest_transaction(tables.transactions(spark, data_dir)))


def expiry_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month in which each member's newest membership expires."""
    return H.expiry_month(H.latest_transaction(tables.transactions(spark, data_dir)))


def suspension_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean length of the lapses between expiry and next payment."""
    return H.suspension_length(tables.transactions(spark, data_dir))


def membership_span_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days each transaction's membership runs."""
    return H.membership_span_days(tables.transactions(spark, data_dir))


def invalid_date_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose transaction or expiry date is not a real date."""
    return H.invalid_date_transactions(tables.transactions(spark, data_dir))


def transactions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, members, cancellations, auto-renewals and paid per month."""
    return H.transactions_by_month(tables.transactions(spark, data_dir))


def churn_label_from_history(
    spark: SparkSession, data_dir: str, cutoff: dt.date = L.CUTOFF, grace: int = L.GRACE_DAYS
) -> DataFrame:
    """Churn labels derived from the transactions up to a cut-off date."""
    return L.churn_labels(tables.transactions(spark, data_dir), cutoff, grace)


# Plain SQL (DuckDB over the raw tables) stating what each job returns; the tests
# compare each job with it.

TRANSACTION_HISTORY_ORDER_SQL = f"""
WITH {HISTORY_CTES}
SELECT msno, CAST(rn AS INTEGER) AS rn, transaction_date, membership_expire_date, is_auto_renew, is_cancel,
       payment_method_id, payment_plan_days, plan_list_price
FROM hist"""

CLASSIFY_TRANSACTIONS_SQL = """
SELECT msno, transaction_date, membership_expire_date, is_auto_renew, is_cancel,
       (is_auto_renew = 1 AND is_cancel = 0) AS is_renewal,
       (is_auto_renew = 0 OR is_cancel = 1) AS is_suspension
FROM transactions"""

LATEST_TRANSACTION_SQL = f"""
WITH {HISTORY_CTES}
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, is_auto_renew,
       transaction_date, membership_expire_date, is_cancel
FROM latest"""

RENEWAL_GAPS_SQL = f"""
WITH {HISTORY_CTES}, {SERIES_CTES}
SELECT msno, seq, v AS gap_days FROM renewal"""

SUSPENSION_GAPS_SQL = f"""
WITH {HISTORY_CTES}, {SERIES_CTES}
SELECT msno, seq, v AS gap_days FROM suspension"""

EARLY_RENEWAL_DAYS_SQL = f"""
WITH RECURSIVE {HISTORY_CTES}, {SERIES_CTES}
SELECT msno, seq, v AS days_left FROM early"""

SUBSCRIPTION_LENGTH_SQL = f"""
WITH {HISTORY_CTES}
SELECT msno, CAST(membership_expire_date - transaction_date AS INTEGER) AS length_days FROM latest"""

EXPIRY_MONTH_SQL = f"""
WITH {HISTORY_CTES}
SELECT msno, CAST(month(membership_expire_date) AS INTEGER) AS expire_month FROM latest"""

SUSPENSION_LENGTH_SQL = f"""
WITH {HISTORY_CTES},
pairs AS (
  SELECT a.msno, a.transaction_date - b.membership_expire_date AS lapse
  FROM hist a JOIN hist b ON b.msno = a.msno AND b.rn = a.rn + 1)
SELECT l.msno,
       CAST(count(p.lapse) FILTER (WHERE p.lapse > 0) AS BIGINT) AS lapses,
       coalesce(avg(p.lapse) FILTER (WHERE p.lapse > 0), 0.0) AS mean_lapse_days
FROM latest l LEFT JOIN pairs p ON p.msno = l.msno
GROUP BY l.msno"""

MEMBERSHIP_SPAN_DAYS_SQL = f"""
SELECT msno, transaction_date, membership_expire_date, payment_plan_days,
       CAST(({ymd('membership_expire_date')}) - ({ymd('transaction_date')}) AS INTEGER) AS span_days
FROM transactions"""

INVALID_DATE_TRANSACTIONS_SQL = f"""
WITH f AS (
  SELECT *, ({ymd('transaction_date')}) IS NULL AS bad_tx, ({ymd('membership_expire_date')}) IS NULL AS bad_exp
  FROM transactions)
SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew,
       transaction_date, membership_expire_date, is_cancel,
       CASE WHEN bad_tx AND bad_exp THEN 'both' WHEN bad_tx THEN 'transaction_date'
            ELSE 'membership_expire_date' END AS bad_column
FROM f WHERE bad_tx OR bad_exp"""

TRANSACTIONS_BY_MONTH_SQL = f"""
WITH {HISTORY_CTES}
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       count(*) AS transactions, count(DISTINCT msno) AS members,
       count(*) FILTER (WHERE is_cancel = 1) AS cancels,
       count(*) FILTER (WHERE is_auto_renew = 1) AS auto_renews,
       CAST(sum(actual_amount_paid) AS BIGINT) AS paid
FROM hist GROUP BY 1"""

CHURN_LABEL_FROM_HISTORY_SQL = f"""
WITH {HISTORY_CTES},
anchor AS (
  SELECT msno, transaction_date AS anchor_date, membership_expire_date AS expire_date,
         row_number() OVER (PARTITION BY msno ORDER BY rn) AS k
  FROM hist WHERE transaction_date <= DATE '2017-02-28')
SELECT a.msno, a.anchor_date, a.expire_date,
       CASE WHEN EXISTS (
         SELECT 1 FROM hist h
         WHERE h.msno = a.msno AND h.is_cancel = 0 AND h.transaction_date > a.anchor_date
           AND h.transaction_date <= a.expire_date + INTERVAL 30 DAY) THEN 0 ELSE 1 END AS is_churn
FROM anchor a WHERE a.k = 1"""

INTERVAL_SUMMARIES_SQL = f"""
WITH RECURSIVE {INTERVALS_CTES}
SELECT * FROM intervals"""
