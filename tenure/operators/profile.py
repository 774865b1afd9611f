"""Profiles and data-quality reports of the raw tables.

Each table is scanned once per report: all the counts of a table come from one
aggregate of conditional counts, and reports are stacked into long
(metric, value) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGE_LO = 3
AGE_HI = 120


def valid_age(lo: int = AGE_LO, hi: int = AGE_HI) -> Column:
    return F.col("bd").between(lo, hi)


def valid_age_members(members: DataFrame, lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """Members whose stated age lies in ``[lo, hi]``; NULL ages are dropped."""
    return members.where(valid_age(lo, hi))


def segment_filter(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces count)."""
    return df.where(F.col(column) == F.lit(value))


def _stack(df: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of numeric columns into (metric, value) rows."""
    return df.select(
        *[F.col(n).cast("double").alias(n) for n in names]
    ).unpivot([], names, "metric", "value")


def member_profile(members: DataFrame) -> DataFrame:
    """Row count, age validity, gender split, mean age by gender and code
    domain sizes of the members table, as (metric, value) rows."""
    ok = valid_age()
    g = F.col("gender")
    row = members.agg(
        F.count(F.lit(1)).alias("member_rows"),
        F.count_if(ok).alias("valid_age_members"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("invalid_age_members"),
        F.count_if(g == "male").alias("male"),
        F.count_if(g == "female").alias("female"),
        F.count_if(~F.coalesce(g.isin("male", "female"), F.lit(False))).alias("unknown_gender"),
        F.avg(F.when(ok & (g == "male"), F.col("bd"))).alias("male_mean_age"),
        F.avg(F.when(ok & (g == "female"), F.col("bd"))).alias("female_mean_age"),
        F.countDistinct("city").alias("distinct_cities"),
        F.countDistinct("registered_via").alias("distinct_channels"),
    )
    return _stack(row, [c for c in row.columns])


def data_profile(train: DataFrame, tx: DataFrame, logs: DataFrame, members: DataFrame) -> DataFrame:
    """The full profile of the four tables as (metric, value) rows."""
    parts = [
        _stack(train.agg(F.count(F.lit(1)).alias("train_rows")), ["train_rows"]),
        _stack(
            tx.agg(
                F.count(F.lit(1)).alias("transaction_rows"),
                F.countDistinct("payment_method_id").alias("distinct_payment_methods"),
            ),
            ["transaction_rows", "distinct_payment_methods"],
        ),
        _stack(logs.agg(F.count(F.lit(1)).alias("user_log_rows")), ["user_log_rows"]),
        member_profile(members),
    ]
    return reduce(DataFrame.unionByName, parts)


def distinct_code_values(members: DataFrame, tx: DataFrame) -> DataFrame:
    """Every non-null city, channel and payment-method code with its row count."""
    m = members.select(F.col("city").alias("c1"), F.col("registered_via").alias("c2")).unpivot(
        [], ["c1", "c2"], "code", "value"
    )
    m = m.withColumn("code", F.when(F.col("code") == "c1", "city").otherwise("registered_via"))
    t = tx.select(F.lit("payment_method_id").alias("code"), F.col("payment_method_id").alias("value"))
    return (
        m.unionByName(t)
        .where(F.col("value").isNotNull())
        .groupBy("code", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Total, distinct and repeated rows of one table (NULLs compare equal)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def orphan_ids(df: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Rows and distinct ids of ``df`` whose ``msno`` is not a member.

    Rows are first counted per id (a partial aggregate, so a hot id costs
    nothing extra), and only the per-id counts meet the member ids.
    """
    per_id = df.groupBy("msno").agg(F.count(F.lit(1)).alias("n"))
    known = members.select("msno").distinct().withColumn("known", F.lit(True))
    joined = per_id.join(known, "msno", "left")
    orphan = F.col("known").isNull()
    return joined.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan & F.col("msno").isNotNull()).alias("orphan_ids"),
    )


def approx_distinct_ids(df: DataFrame, name: str, rsd: float = 0.0066) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct ``msno`` of a table.

    The default relative standard error keeps three standard errors inside a
    2% bound.
    """
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("msno", rsd).cast("double").alias("distinct_ids"),
    )
