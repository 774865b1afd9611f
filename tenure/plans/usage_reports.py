"""Jobs over the listening logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import usage as U
from tenure.plans.sql_common import LOGS_DATED_CTE
from tenure.sources import tables


def usage_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of all seven measures and row counts per member."""
    return U.usage_sums(tables.user_logs(spark, data_dir))


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total seconds and log rows per member (the vector's usage slots)."""
    return U.usage_totals(tables.user_logs(spark, data_dir))


def usage_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure per log row, per member."""
    return U.usage_means(tables.user_logs(spark, data_dir))


def recent_usage(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Each member's rows of its last ``days`` days of listening."""
    return U.recent_usage(tables.user_logs(spark, data_dir), days)


def usage_window_stats(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Mean and deviation of each measure over the member's recent window."""
    return U.usage_window_stats(U.recent_days(tables.user_logs(spark, data_dir), days))


def usage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope per day of each measure, per member."""
    return U.usage_trends(tables.user_logs(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct listeners per day."""
    return U.daily_listeners(tables.user_logs(spark, data_dir))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of seconds per log row, overall and by class."""
    return U.usage_quantiles(tables.user_logs(spark, data_dir), tables.labels(spark, data_dir))


def heavy_listener_skew_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The members with most log rows and their share of all rows."""
    return U.heavy_listeners(tables.user_logs(spark, data_dir), n)


def sampled_usage_profile(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Mean seconds and songs per log row estimated from a 1% sample."""
    return U.sampled_usage_profile(tables.user_logs(spark, data_dir), fraction)


# Plain SQL (DuckDB over the raw tables) stating what each job returns; the tests
# compare each job with it.


_MEASURES = [("num_25", "25"), ("num_50", "50"), ("num_75", "75"), ("num_985", "985"),
             ("num_100", "100"), ("num_unq", "unq"), ("total_secs", "secs")]

USAGE_SUMS_SQL = "SELECT msno, " + ", ".join(
    f"CAST(sum({c}) AS {'DOUBLE' if s == 'secs' else 'BIGINT'}) AS sum_{s}" for c, s in _MEASURES
) + ", count(*) AS log_rows FROM user_logs GROUP BY msno"

USAGE_TOTALS_SQL = """
SELECT msno, sum(total_secs) AS total_secs, count(*) AS log_rows FROM user_logs GROUP BY msno"""

USAGE_MEANS_SQL = "SELECT msno, " + ", ".join(
    f"avg({c}) AS avg_{s}" for c, s in _MEASURES
) + " FROM user_logs GROUP BY msno"

RECENT_USAGE_SQL = f"""
WITH {LOGS_DATED_CTE},
last AS (SELECT msno, max(log_date) AS last_date FROM dlogs GROUP BY msno)
SELECT d.msno, d.log_date, d.num_25, d.num_50, d.num_75, d.num_985, d.num_100, d.num_unq, d.total_secs
FROM dlogs d JOIN last l ON l.msno = d.msno
WHERE l.last_date - d.log_date < 60"""

USAGE_WINDOW_STATS_SQL = f"""
WITH {LOGS_DATED_CTE},
last AS (SELECT msno, max(log_date) AS last_date FROM dlogs GROUP BY msno),
recent AS (SELECT d.* FROM dlogs d JOIN last l ON l.msno = d.msno WHERE l.last_date - d.log_date < 60)
SELECT msno, """ + ", ".join(
    f"avg({c}) AS avg_{s}, coalesce(stddev_pop({c}), 0.0) AS std_{s}" for c, s in _MEASURES
) + " FROM recent GROUP BY msno"

USAGE_TRENDS_SQL = f"""
WITH {LOGS_DATED_CTE},
pts AS (SELECT *, CAST(log_date - DATE '1970-01-01' AS DOUBLE) AS x FROM dlogs)
SELECT msno, """ + ", ".join(
    f"CASE WHEN min(x) = max(x) THEN 0.0 ELSE coalesce(regr_slope(CAST({c} AS DOUBLE), x), 0.0) END AS trend_{s}"
    for c, s in _MEASURES
) + " FROM pts GROUP BY msno"

HEAVY_LISTENER_SKEW_REPORT_SQL = """
WITH c AS (SELECT msno, count(*) AS log_rows FROM user_logs GROUP BY msno)
SELECT CAST(row_number() OVER (ORDER BY log_rows DESC, msno) AS INTEGER) AS rank, msno, log_rows,
       log_rows / (SELECT CAST(count(*) AS DOUBLE) FROM user_logs) AS share
FROM c ORDER BY log_rows DESC, msno LIMIT 10"""

DAILY_ACTIVITY_SQL = f"""
WITH {LOGS_DATED_CTE}
SELECT log_date, count(*) AS rows, count(DISTINCT msno) AS members, sum(total_secs) AS total_secs
FROM dlogs GROUP BY log_date"""

WINDOWED_LISTENING_SQL = f"""
WITH {LOGS_DATED_CTE}
SELECT msno, CAST(date_trunc('week', log_date) AS DATE) AS window_start, count(*) AS rows,
       sum(total_secs) AS total_secs
FROM dlogs GROUP BY 1, 2"""

LOG_DEDUP_SQL = "SELECT DISTINCT * FROM user_logs"
