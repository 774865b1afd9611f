"""Profiles and data-quality reports of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import profile as P
from tenure.sources import tables, workspace

TABLE_NAMES = ("members", "transactions", "user_logs", "train")


def data_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, age validity, gender split, mean ages and code domains,
    written as one metrics table."""
    report = P.data_profile(
        tables.labels(spark, data_dir),
        tables.transactions(spark, data_dir),
        tables.user_logs(spark, data_dir),
        tables.members(spark, data_dir),
    )
    out = workspace.fresh_dir(spark, "data_profile")
    report.coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in each raw table."""
    parts = [P.duplicate_rows(tables.read_raw(spark, data_dir, t), t) for t in TABLE_NAMES]
    return reduce(DataFrame.unionByName, parts)


def orphan_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and ids of transactions, logs and labels that are not members."""
    members = tables.members(spark, data_dir)
    parts = [
        P.orphan_ids(tables.read_raw(spark, data_dir, t), members, t)
        for t in ("transactions", "user_logs", "train")
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct member ids of each raw table."""
    parts = [P.approx_distinct_ids(tables.read_raw(spark, data_dir, t), t) for t in TABLE_NAMES]
    return reduce(DataFrame.unionByName, parts)


def distinct_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values and counts of city, channel and payment method codes."""
    return P.distinct_code_values(tables.members(spark, data_dir), tables.transactions(spark, data_dir))


def valid_age_members(spark: SparkSession, data_dir: str, lo: int = P.AGE_LO, hi: int = P.AGE_HI) -> DataFrame:
    """Members with a plausible stated age."""
    return P.valid_age_members(tables.members(spark, data_dir), lo, hi)


def gender_segment_members(spark: SparkSession, data_dir: str, value: str = "female") -> DataFrame:
    """Members of one stated gender, matched exactly as written."""
    m = tables.members(spark, data_dir)
    return P.segment_filter(m, "gender", value).select("msno", "city", "bd", "gender", "registered_via")


# Plain SQL (DuckDB over the raw tables) stating what each job returns; the tests
# compare each job with it.

DATA_PROFILE_REPORT_SQL = """
WITH m AS (
  SELECT count(*) AS member_rows,
         count(*) FILTER (WHERE bd BETWEEN 3 AND 120) AS valid_age_members,
         count(*) FILTER (WHERE NOT coalesce(bd BETWEEN 3 AND 120, false)) AS invalid_age_members,
         count(*) FILTER (WHERE gender = 'male') AS male,
         count(*) FILTER (WHERE gender = 'female') AS female,
         count(*) FILTER (WHERE NOT coalesce(gender IN ('male', 'female'), false)) AS unknown_gender,
         avg(bd) FILTER (WHERE bd BETWEEN 3 AND 120 AND gender = 'male') AS male_mean_age,
         avg(bd) FILTER (WHERE bd BETWEEN 3 AND 120 AND gender = 'female') AS female_mean_age,
         count(DISTINCT city) AS distinct_cities,
         count(DISTINCT registered_via) AS distinct_channels
  FROM members)
SELECT 'train_rows' AS metric, CAST((SELECT count(*) FROM train) AS DOUBLE) AS value
UNION ALL SELECT 'transaction_rows', CAST((SELECT count(*) FROM transactions) AS DOUBLE)
UNION ALL SELECT 'distinct_payment_methods', CAST((SELECT count(DISTINCT payment_method_id) FROM transactions) AS DOUBLE)
UNION ALL SELECT 'user_log_rows', CAST((SELECT count(*) FROM user_logs) AS DOUBLE)
UNION ALL SELECT 'member_rows', CAST(member_rows AS DOUBLE) FROM m
UNION ALL SELECT 'valid_age_members', CAST(valid_age_members AS DOUBLE) FROM m
UNION ALL SELECT 'invalid_age_members', CAST(invalid_age_members AS DOUBLE) FROM m
UNION ALL SELECT 'male', CAST(male AS DOUBLE) FROM m
UNION ALL SELECT 'female', CAST(female AS DOUBLE) FROM m
UNION ALL SELECT 'unknown_gender', CAST(unknown_gender AS DOUBLE) FROM m
UNION ALL SELECT 'male_mean_age', male_mean_age FROM m
UNION ALL SELECT 'female_mean_age', female_mean_age FROM m
UNION ALL SELECT 'distinct_cities', CAST(distinct_cities AS DOUBLE) FROM m
UNION ALL SELECT 'distinct_channels', CAST(distinct_channels AS DOUBLE) FROM m"""

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in TABLE_NAMES
)

ORPHAN_ID_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE m.msno IS NULL) AS orphan_rows, "
    f"count(DISTINCT x.msno) FILTER (WHERE m.msno IS NULL) AS orphan_ids "
    f"FROM {t} x LEFT JOIN members m ON m.msno = x.msno"
    for t in ("transactions", "user_logs", "train")
)

DISTINCT_CODE_VALUES_SQL = """
SELECT 'city' AS code, city AS value, count(*) AS rows FROM members WHERE city IS NOT NULL GROUP BY city
UNION ALL
SELECT 'registered_via', registered_via, count(*) FROM members WHERE registered_via IS NOT NULL GROUP BY registered_via
UNION ALL
SELECT 'payment_method_id', payment_method_id, count(*) FROM transactions
WHERE payment_method_id IS NOT NULL GROUP BY payment_method_id"""

VALID_AGE_MEMBERS_SQL = "SELECT * FROM members WHERE bd BETWEEN 3 AND 120"

GENDER_SEGMENT_MEMBERS_SQL = """
SELECT msno, city, bd, gender, registered_via FROM members WHERE gender = 'female'"""
