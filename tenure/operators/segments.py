"""Churn rates and class comparisons over labelled members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("is_churn") == 1).alias("churners"))
        .withColumn("churn_rate", F.col("churners") / F.col("members"))
    )


def churn_rate_by_latest_flags(labels: DataFrame, latest: DataFrame) -> DataFrame:
    """Churn rate by the auto-renew and cancel flags of the latest transaction."""
    j = labels.join(latest.select("msno", "is_auto_renew", "is_cancel"), "msno")
    return _rates(j, ["is_auto_renew", "is_cancel"])


SEGMENT_DIMENSIONS = ("city", "registered_via", "payment_method_id", "payment_plan_days")


def churn_rate_by_segment(labels: DataFrame, members: DataFrame, latest: DataFrame) -> DataFrame:
    """Churn rate per raw code of city, channel, payment method and plan days."""
    pop = (
        labels.select("msno", "is_churn")
        .join(members.select("msno", "city", "registered_via"), "msno")
        .join(latest.select("msno", "payment_method_id", "payment_plan_days"), "msno")
    )
    long = pop.unpivot(["msno", "is_churn"], list(SEGMENT_DIMENSIONS), "dimension", "value")
    return _rates(long, ["dimension", "value"])


def usage_by_churn_class(labels: DataFrame, totals: DataFrame) -> DataFrame:
    """Members, mean total seconds and mean log rows per churn class."""
    j = labels.select("msno", "is_churn").join(totals, "msno")
    return j.groupBy("is_churn").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("total_secs").alias("avg_total_secs"),
        F.avg("log_rows").alias("avg_log_rows"),
    )


def interval_features_by_churn(labels: DataFrame, intervals: DataFrame) -> DataFrame:
    """Mean interval features of churners and of stayers."""
    j = labels.select("msno", "is_churn").join(intervals, "msno")
    cols = ["renewal_last", "renewal_mean", "suspension_last", "suspension_mean", "early_renewal_last", "early_renewal_mean"]
    return j.groupBy("is_churn").agg(
        F.count(F.lit(1)).alias("members"), *[F.avg(c).alias(f"avg_{c}") for c in cols]
    )


def last_listen_gap(labels: DataFrame, latest: DataFrame, last_dates: DataFrame) -> DataFrame:
    """Days from each labelled member's last log day to its latest expiry."""
    j = (
        labels.select("msno", "is_churn")
        .join(latest.select("msno", F.col("membership_expire_date").alias("expire_date")), "msno")
        .join(last_dates.select("msno", F.col("last_date").alias("last_log_date")), "msno")
    )
    return j.select(
        "msno",
        "is_churn",
        "last_log_date",
        "expire_date",
        F.datediff("expire_date", "last_log_date").alias("gap_days"),
    )


def member_activity_summary(
    members: DataFrame, labels: DataFrame, history: DataFrame, totals: DataFrame
) -> DataFrame:
    """One row per member, keeping members missing from the other inputs."""
    h = history.select(
        "msno",
        F.col("transaction_date").alias("latest_transaction_date"),
        "is_cancel",
        "renewal_mean",
        "suspension_mean",
    )
    j = (
        members.select("msno", "city", "bd")
        .join(labels.select("msno", "is_churn"), "msno", "left")
        .join(h, "msno", "left")
        .join(totals, "msno", "left")
    )
    return j.select(
        "msno",
        "city",
        "bd",
        "is_churn",
        "latest_transaction_date",
        "is_cancel",
        "renewal_mean",
        "suspension_mean",
        "total_secs",
        F.coalesce(F.col("log_rows"), F.lit(0)).cast("bigint").alias("log_rows"),
    )


def churn_rate_by_usage_decile(labels: DataFrame, recent_totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Churn rate per decile of recent listening seconds.

    Decile edges come from an approximate percentile (nine numbers, a bounded
    aggregate), so no global sort or unpartitioned window is needed; members
    are then bucketed with a plain expression and counted per bucket.
    """
    j = labels.select("msno", "is_churn").join(recent_totals, "msno")
    edges = j.select(
        F.percentile_approx("recent_secs", [k / 10 for k in range(1, 10)], accuracy).alias("e")
    ).scalar()
    decile = F.lit(1)
    for k in range(9):
        decile = decile + (F.col("recent_secs") > F.element_at(edges, k + 1)).cast("int")
    return (
        j.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if(F.col("is_churn") == 1).alias("churners"),
            F.min("recent_secs").alias("min_secs"),
            F.max("recent_secs").alias("max_secs"),
        )
        .withColumn("churn_rate", F.col("churners") / F.col("members"))
    )
