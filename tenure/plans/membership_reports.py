"""How memberships run over time: monthly training panel, survival, cohorts,
listening before expiry and churn by tenure.

Transactions are first reduced to one row per member and day, on the map side
too, so the walks along a member's days stay short however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.functions.dates import days_between, month_start, parse_ymd
from tenure.operators import history as H
from tenure.plans.sql_common import HISTORY_CTES, ymd
from tenure.schemas import USAGE_MEASURES
from tenure.sources import tables, workspace

GRACE_DAYS = 30
LISTENING_DAYS = 60
SONGS = [name for name, _ in USAGE_MEASURES if name.startswith("num_") and name != "num_unq"]


def member_days(tx: DataFrame) -> DataFrame:
    """``msno, day, newest, n, paid``: the first row of each day in history
    order, the day's rows, and whether one of them is no cancellation; with
    ``next_day``, the member's next day with rows."""
    days = H.dated(tx).groupBy("msno", F.col("transaction_date").alias("day")).agg(
        F.max(F.struct(*H.ORDER_FIELDS)).alias("newest"), F.count("*").alias("n"), F.bool_or(F.col("is_cancel") == 0).alias("paid")
    )
    return days.withColumn("next_day", F.lead("day").over(Window.partitionBy("msno").orderBy("day")))


def _written(spark: SparkSession, rows: DataFrame, name: str, by: str | None = None) -> DataFrame:
    path = workspace.fresh_dir(spark, name)
    writer = rows.write.partitionBy(by) if by else rows.write
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def expiry_panel(tx: DataFrame, logs: DataFrame, grace: int = GRACE_DAYS, listening_days: int = LISTENING_DAYS) -> DataFrame:
    """One row per member and month in which its membership was due to expire.

    What counts as known is the newest row before the month; a later payment
    up to ``grace`` days after the expiry means that the member stayed. Months
    whose grace period is not over yet give no rows.
    """
    days = member_days(tx)
    last_day = H.dated(tx).agg(F.max("transaction_date")).first()[0]
    newest_first = Window.partitionBy("msno").orderBy(F.desc("day"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    up_to_now = Window.partitionBy("msno").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    month = month_start("newest.membership_expire_date")
    due = (
        days.withColumns({
            "month": month,
            # later days come first here, so the smallest paid one is the next
            "next_paid": F.min(F.when(F.col("paid"), F.col("day"))).over(later),
            "transactions": F.sum("n").over(up_to_now),
        })
        .where((F.col("day") < F.col("month")) & (F.col("next_day").isNull() | (F.col("next_day") >= F.col("month"))))
        .where(F.date_add(F.last_day("month"), grace) <= F.lit(last_day))
    )
    stayed = F.col("next_paid") <= F.date_add("newest.membership_expire_date", grace)
    heard = F.to_date(parse_ymd("date"))
    months = F.sequence(F.add_months(month_start(heard), 1), month_start(F.date_add(heard, listening_days)), F.expr("interval 1 month"))
    # a log row counts for the one to three months that begin within the next days
    listened = (
        logs.where(heard.isNotNull() & (F.date_add(heard, listening_days) >= F.add_months(month_start(heard), 1)))
        .select("msno", "total_secs", F.explode(months).alias("month"))
        .groupBy("msno", "month").agg(F.count("*").alias("log_rows"), F.sum("total_secs").alias("total_secs"))
    )
    return due.join(listened, ["msno", "month"], "left").select(
        "msno", "month", F.col("newest.membership_expire_date").alias("expire_date"),
        F.when(stayed, 0).otherwise(1).alias("is_churn"),
        "newest.is_auto_renew", "newest.is_cancel", "newest.payment_plan_days", "transactions",
        F.coalesce("log_rows", F.lit(0)).alias("log_rows"), F.coalesce("total_secs", F.lit(0.0)).alias("total_secs"),
    )


def monthly_expiry_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows for every past month, written as a table by month."""
    panel = expiry_panel(tables.transactions(spark, data_dir), tables.user_logs(spark, data_dir))
    return _written(spark, panel, "monthly_expiry_panel", by="month")


def membership_spells(tx: DataFrame, grace: int = GRACE_DAYS) -> DataFrame:
    """``msno, first_day, last_day, ended``: stretches of paid membership with
    gaps of at most ``grace`` days. The newest ones may still be open."""
    payments = (
        H.dated(tx).where((F.col("is_cancel") == 0) & (F.col("membership_expire_date") >= F.col("transaction_date")))
        .groupBy("msno", F.col("transaction_date").alias("day")).agg(F.max("membership_expire_date").alias("expiry"))
    )
    by_day = Window.partitionBy("msno").orderBy("day")
    # a spell begins after all earlier expiries, so the greatest so far is always its own
    covered = F.max("expiry").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(days_between("day", covered) > grace, F.lit(True)).cast("int")
    last_day = payments.agg(F.max("day")).first()[0]
    return (
        payments.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(by_day))
        .groupBy("msno", "spell").agg(F.min("day").alias("first_day"), F.max("expiry").alias("last_day"))
        .select("msno", "first_day", "last_day", (F.date_add("last_day", grace) <= F.lit(last_day)).alias("ended"))
    )


def survival_curve(spells: DataFrame) -> DataFrame:
    """Share of memberships that last longer than each number of days, spells
    still open counting as long as they have lasted.

    There is one row per length, so the lengths bound what one task orders.
    """
    lengths = spells.groupBy(days_between("last_day", "first_day").alias("days")).agg(
        F.count("*").alias("spells"), F.count_if("ended").alias("ended")
    )
    longest_first = Window.orderBy(F.desc("days"))
    risk = lengths.withColumn("at_risk", F.sum("spells").over(longest_first)).where("ended > 0")
    stays = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("days"))
    return risk.select("days", "at_risk", "ended", stays.alias("survival"))


def membership_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long memberships last; the spells are written as a table."""
    return survival_curve(_written(spark, membership_spells(tables.transactions(spark, data_dir)), "membership_spells"))


def _month_number(day: Column) -> Column:
    return 12 * F.year(day) + F.month(day)


def retention(tx: DataFrame) -> DataFrame:
    """Members active on the last day of each month, by month of first transaction.

    A member's newest row makes it active on the month ends up to its expiry or
    its next row. Only the first such month and the one after the last are
    counted, and summed up along the calendar.
    """
    days = member_days(tx)
    first_day = F.min("day").over(Window.partitionBy("msno"))
    until = F.least("newest.membership_expire_date", F.date_sub("next_day", 1))
    known = days.select(
        "msno", "day", month_start(first_day).alias("cohort_month"),
        _month_number(F.col("day")).alias("begin"), _month_number(F.date_add(until, 1)).alias("end"),
        F.col("newest.membership_expire_date").isNotNull().alias("dated"),
    )
    last = _month_number(F.lit(H.dated(tx).agg(F.max("transaction_date")).first()[0]))
    changes = (
        known.where("dated and begin < end")
        .select("cohort_month", F.inline(F.array(
            F.struct(F.col("begin").alias("month"), F.lit(1).alias("change")), F.struct(F.col("end").alias("month"), F.lit(-1).alias("change"))
        )))
        .groupBy("cohort_month", "month").agg(F.sum("change").alias("change"))
    )
    cohorts = known.groupBy("cohort_month").agg(F.count_distinct("msno").alias("members"))
    calendar = cohorts.select("cohort_month", "members", F.explode(F.sequence(_month_number(F.col("cohort_month")), last)).alias("month"))
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    active = F.sum(F.coalesce("change", F.lit(0))).over(so_far)
    return calendar.join(changes, ["cohort_month", "month"], "left").select(
        "cohort_month", (F.col("month") - _month_number(F.col("cohort_month"))).alias("months_since"), "members", active.alias("active")
    ).withColumn("retention", F.col("active") / F.col("members"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new subscribers still subscribed after each further month."""
    return retention(tables.transactions(spark, data_dir))


def listening_by_day_left(labels: DataFrame, tx: DataFrame, logs: DataFrame, days: int = LISTENING_DAYS) -> DataFrame:
    """Listeners and songs of churners and stayers on each of the last ``days``
    days before their own expiry, days without listening included."""
    expiry = H.latest_transaction(tx).where("membership_expire_date is not null").select("msno", F.col("membership_expire_date").alias("expiry"))
    population = labels.join(expiry, "msno")
    heard = logs.groupBy("msno", parse_ymd("date").alias("day")).agg(F.sum(sum(F.col(c) for c in SONGS)).alias("songs"))
    listened = (
        heard.join(population, "msno").withColumn("days_before", days_between("expiry", "day"))
        .where(F.col("days_before").between(1, days))
        .groupBy("is_churn", "days_before").agg(F.count("*").alias("listeners"), F.sum("songs").alias("songs"))
    )
    calendar = population.groupBy("is_churn").agg(F.count("*").alias("members")).withColumn(
        "days_before", F.explode(F.sequence(F.lit(1), F.lit(days)))
    )
    return calendar.join(listened, ["is_churn", "days_before"], "left").fillna(0, ["listeners", "songs"]).select(
        "is_churn", "days_before", "members", "listeners",
        (F.col("listeners") / F.col("members")).alias("listening_share"), (F.col("songs") / F.col("members")).alias("avg_songs"),
    )


def listening_before_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """How churners and stayers listen in the 60 days before their membership expires."""
    return listening_by_day_left(
        tables.labels(spark, data_dir), tables.transactions(spark, data_dir), tables.user_logs(spark, data_dir)
    )


def churn_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of labelled members by whole months from registration to latest expiry."""
    since, until = parse_ymd("registration_init_time"), F.col("membership_expire_date")
    months = _month_number(until) - _month_number(since) - (F.dayofmonth(until) < F.dayofmonth(since)).cast("int")
    members = tables.members(spark, data_dir).select("msno", "registration_init_time")
    known = tables.labels(spark, data_dir).join(members, "msno").join(H.latest_transaction(tables.transactions(spark, data_dir)), "msno")
    return (
        known.groupBy(F.when(until >= since, months).alias("tenure_months"))
        .agg(F.count("*").alias("members"), F.count_if(F.col("is_churn") == 1).alias("churners"))
        .withColumn("churn_rate", F.col("churners") / F.col("members"))
    )


# Plain SQL (DuckDB over the raw tables) stating what each job returns.

_LOG_DAYS = f"heard AS (SELECT *, {ymd('date')} AS day FROM user_logs)"

MONTHLY_EXPIRY_PANEL_SQL = f"""
WITH {HISTORY_CTES}, {_LOG_DAYS},
months AS (SELECT CAST(m AS DATE) AS month FROM (
  SELECT unnest(generate_series(date_trunc('month', min(transaction_date)), max(transaction_date) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m FROM hist)),
known AS (SELECT h.*, m.month, row_number() OVER (PARTITION BY h.msno, m.month ORDER BY h.rn) AS place,
                 count(*) OVER (PARTITION BY h.msno, m.month) AS transactions
          FROM hist h JOIN months m ON h.transaction_date < m.month),
due AS (SELECT * FROM known WHERE place = 1 AND date_trunc('month', membership_expire_date) = month
        AND month + INTERVAL 1 MONTH - INTERVAL 1 DAY + INTERVAL 30 DAY <= (SELECT max(transaction_date) FROM hist))
SELECT d.msno, d.month, d.membership_expire_date AS expire_date,
       CASE WHEN EXISTS (SELECT 1 FROM hist p WHERE p.msno = d.msno AND p.is_cancel = 0 AND p.transaction_date >= d.month
                         AND p.transaction_date <= d.membership_expire_date + INTERVAL 30 DAY) THEN 0 ELSE 1 END AS is_churn,
       d.is_auto_renew, d.is_cancel, d.payment_plan_days, d.transactions,
       (SELECT count(*) FROM heard l WHERE l.msno = d.msno AND l.day < d.month AND l.day >= d.month - INTERVAL 60 DAY) AS log_rows,
       coalesce((SELECT sum(total_secs) FROM heard l WHERE l.msno = d.msno AND l.day < d.month AND l.day >= d.month - INTERVAL 60 DAY), 0) AS total_secs
FROM due d"""

LISTENING_BEFORE_EXPIRY_SQL = f"""
WITH {HISTORY_CTES}, {_LOG_DAYS},
population AS (SELECT t.msno, t.is_churn, l.membership_expire_date AS expiry FROM train t JOIN latest l ON l.msno = t.msno
               WHERE l.membership_expire_date IS NOT NULL),
classes AS (SELECT is_churn, count(*) AS members FROM population GROUP BY is_churn),
rows AS (SELECT p.is_churn, p.msno, CAST(p.expiry - h.day AS INTEGER) AS days_before, num_25 + num_50 + num_75 + num_985 + num_100 AS songs
         FROM population p JOIN heard h ON h.msno = p.msno WHERE h.day IS NOT NULL),
sums AS (SELECT is_churn, days_before, count(DISTINCT msno) AS listeners, sum(songs) AS songs FROM rows GROUP BY ALL)
SELECT c.is_churn, CAST(d.d AS INTEGER) AS days_before, c.members, coalesce(s.listeners, 0) AS listeners,
       coalesce(s.listeners, 0) / c.members AS listening_share, coalesce(s.songs, 0) / c.members AS avg_songs
FROM classes c CROSS JOIN (SELECT unnest(range(1, 61)) AS d) d
LEFT JOIN sums s ON s.is_churn = c.is_churn AND s.days_before = d.d"""

CHURN_RATE_BY_TENURE_SQL = f"""
WITH {HISTORY_CTES},
known AS (SELECT t.is_churn, {ymd('m.registration_init_time')} AS since, l.membership_expire_date AS until
          FROM train t JOIN members m ON m.msno = t.msno JOIN latest l ON l.msno = t.msno),
tenure AS (SELECT is_churn, CASE WHEN until >= since THEN
             12 * (year(until) - year(since)) + month(until) - month(since) - CASE WHEN day(until) < day(since) THEN 1 ELSE 0 END END AS tenure_months
           FROM known)
SELECT CAST(tenure_months AS INTEGER) AS tenure_months, count(*) AS members, count(*) FILTER (is_churn = 1) AS churners,
       count(*) FILTER (is_churn = 1) / count(*) AS churn_rate
FROM tenure GROUP BY tenure_months"""

COHORT_RETENTION_SQL = f"""
WITH {HISTORY_CTES},
members_of AS (SELECT msno, date_trunc('month', min(transaction_date)) AS cohort_month FROM hist GROUP BY msno),
cohorts AS (SELECT cohort_month, count(*) AS members FROM members_of GROUP BY cohort_month),
months AS (SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end FROM (
  SELECT unnest(generate_series(date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH)) AS m FROM hist)),
newest AS (SELECT h.msno, h.membership_expire_date, m.month, m.month_end,
                  row_number() OVER (PARTITION BY h.msno, m.month ORDER BY h.rn) AS place
           FROM hist h JOIN months m ON h.transaction_date <= m.month_end),
active AS (SELECT o.cohort_month, n.month, count(*) AS active FROM newest n JOIN members_of o ON o.msno = n.msno
           WHERE place = 1 AND membership_expire_date >= month_end GROUP BY ALL)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       12 * (year(m.month) - year(c.cohort_month)) + month(m.month) - month(c.cohort_month) AS months_since,
       c.members, coalesce(a.active, 0) AS active, coalesce(a.active, 0) / c.members AS retention
FROM cohorts c JOIN months m ON m.month >= c.cohort_month
LEFT JOIN active a ON a.cohort_month = c.cohort_month AND a.month = m.month"""
