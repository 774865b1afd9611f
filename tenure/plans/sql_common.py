"""Shared building blocks of the plain SQL that states each job's result.

The tests compare every deterministic job with its statement. The SQL is
DuckDB over the raw tables registered as views (members, transactions,
user_logs, train) and states each result directly, without the array walks
the Spark jobs use."""

from __future__ import annotations


def ymd(column: str) -> str:
    """A ``yyyyMMdd`` text column as DATE; NULL unless eight digits naming a
    real day."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({column}, '%Y%m%d') AS DATE) END"
    )


def unit_hash(salt: str, column: str = "msno") -> str:
    """First eight hex digits of md5(salt || id) over 2^32."""
    return f"(CAST('0x' || substr(md5('{salt}' || {column}), 1, 8) AS BIGINT) / 4294967296.0)"


HISTORY_ORDER = (
    "transaction_date DESC, membership_expire_date DESC NULLS LAST, is_cancel DESC, "
    "is_auto_renew DESC, payment_method_id DESC, payment_plan_days DESC, plan_list_price DESC"
)

# tx: transactions with parsed dates; hist: rows with a real transaction date
# numbered newest first; latest: each member's rn = 1 row.
HISTORY_CTES = f"""
tx AS (
  SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
         is_auto_renew, is_cancel,
         {ymd('transaction_date')} AS transaction_date,
         {ymd('membership_expire_date')} AS membership_expire_date
  FROM transactions),
hist AS (
  SELECT *, row_number() OVER (PARTITION BY msno ORDER BY {HISTORY_ORDER}) AS rn
  FROM tx WHERE transaction_date IS NOT NULL),
latest AS (SELECT * FROM hist WHERE rn = 1)"""


def anchored_gaps_cte(name: str, predicate: str) -> str:
    """Gaps between successive anchors: rn 1 and every older row matching
    ``predicate``; columns msno, seq, v."""
    return f"""
{name}_kept AS (
  SELECT msno, rn, transaction_date,
         row_number() OVER (PARTITION BY msno ORDER BY rn) AS k,
         lag(transaction_date) OVER (PARTITION BY msno ORDER BY rn) AS prev
  FROM hist WHERE rn = 1 OR ({predicate})),
{name} AS (SELECT msno, CAST(k - 1 AS INTEGER) AS seq, CAST(prev - transaction_date AS INTEGER) AS v
           FROM {name}_kept WHERE k > 1)"""


RENEWAL = "is_auto_renew = 1 AND is_cancel = 0"
SUSPENSION = "is_auto_renew = 0 OR is_cancel = 1"

# Early renewal: walk the rows in rn order, carrying the anchor; a renewal
# whose expiry lies d > 0 days after the anchor's date emits d and becomes
# the anchor.
EARLY_CTE = f"""
early_walk AS (
  SELECT msno, rn, transaction_date AS anchor, 0 AS seq, CAST(NULL AS INTEGER) AS v FROM hist WHERE rn = 1
  UNION ALL
  SELECT w.msno, h.rn,
         CASE WHEN ({RENEWAL.replace('is_', 'h.is_')}) AND h.membership_expire_date - w.anchor > 0
              THEN h.transaction_date ELSE w.anchor END,
         w.seq + CASE WHEN ({RENEWAL.replace('is_', 'h.is_')}) AND h.membership_expire_date - w.anchor > 0
              THEN 1 ELSE 0 END,
         CASE WHEN ({RENEWAL.replace('is_', 'h.is_')}) AND h.membership_expire_date - w.anchor > 0
              THEN CAST(h.membership_expire_date - w.anchor AS INTEGER) END
  FROM early_walk w JOIN hist h ON h.msno = w.msno AND h.rn = w.rn + 1),
early AS (SELECT msno, CAST(seq AS INTEGER) AS seq, v FROM early_walk WHERE v IS NOT NULL)"""

SERIES_CTES = (
    anchored_gaps_cte("renewal", RENEWAL)
    + ","
    + anchored_gaps_cte("suspension", SUSPENSION)
    + ","
    + EARLY_CTE
)


def _summary(name: str) -> str:
    return f"""
{name}_s AS (
  SELECT msno, CAST(max(CASE WHEN seq = 1 THEN v END) AS DOUBLE) AS last,
         avg(v) AS mean, stddev_pop(v) AS std
  FROM {name} GROUP BY msno)"""


def _cols(name: str, series: str) -> str:
    return (
        f"coalesce({name}.last, 0.0) AS {series}_last, "
        f"coalesce({name}.mean, 0.0) AS {series}_mean, "
        f"sqrt(coalesce({name}.mean, 0.0)) AS {series}_spread, "
        f"coalesce({name}.std, 0.0) AS {series}_std"
    )


# intervals: one row per member with a history and the twelve summaries.
INTERVALS_CTES = (
    HISTORY_CTES
    + ","
    + SERIES_CTES
    + ","
    + _summary("renewal")
    + ","
    + _summary("suspension")
    + ","
    + _summary("early")
    + f""",
intervals AS (
  SELECT l.msno, {_cols('r', 'renewal')}, {_cols('s', 'suspension')}, {_cols('e', 'early_renewal')}
  FROM latest l
  LEFT JOIN renewal_s r ON r.msno = l.msno
  LEFT JOIN suspension_s s ON s.msno = l.msno
  LEFT JOIN early_s e ON e.msno = l.msno)"""
)

INTERVAL_COLUMNS = ", ".join(
    f"{s}_{stat}" for s in ("renewal", "suspension", "early_renewal") for stat in ("last", "mean", "spread", "std")
)


def one_hot(index_expr: str, width: int) -> str:
    return f"list_transform(range({width}), lambda i: CASE WHEN i = ({index_expr}) THEN 1.0 ELSE 0.0 END::DOUBLE)"


CHANNEL_INDEX = (
    "CASE registered_via WHEN 9 THEN 0 WHEN 3 THEN 1 WHEN 4 THEN 2 WHEN 7 THEN 3 "
    "WHEN 16 THEN 4 WHEN 13 THEN 5 WHEN 10 THEN 6 ELSE 7 END"
)

USAGE_TOTALS_CTE = """
usage AS (SELECT msno, sum(total_secs) AS total_secs, count(*) AS log_rows FROM user_logs GROUP BY msno)"""

# feat: the labelled 105-slot vectors, one per member in all four inputs.
FEATURE_CTES = (
    INTERVALS_CTES
    + ","
    + USAGE_TOTALS_CTE
    + f""",
feat AS (
  SELECT t.msno, CAST(t.is_churn AS DOUBLE) AS label,
         {one_hot('m.city - 1', 22)}
         || [CAST(m.bd AS DOUBLE)]
         || {one_hot(CHANNEL_INDEX.replace('registered_via', 'm.registered_via'), 8)}
         || {one_hot('l.payment_method_id - 1', 42)}
         || [CAST(l.payment_plan_days AS DOUBLE), CAST(l.plan_list_price AS DOUBLE),
             CAST(l.is_auto_renew AS DOUBLE), CAST(l.is_cancel AS DOUBLE)]
         || {one_hot('month(l.transaction_date) - 1', 12)}
         || [i.renewal_last, i.renewal_mean, i.renewal_std,
             i.suspension_last, i.suspension_mean, i.suspension_std,
             i.early_renewal_last, i.early_renewal_mean, i.early_renewal_std]
         || [CAST(u.total_secs AS DOUBLE), CAST(u.log_rows AS DOUBLE)]
         || [0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE] AS features
  FROM train t
  JOIN members m ON m.msno = t.msno
  JOIN latest l ON l.msno = t.msno
  JOIN intervals i ON i.msno = t.msno
  JOIN usage u ON u.msno = t.msno)"""
)

# kept: downsampled rows; stats and scaled: per-slot moments and the
# standardised vectors; ts: the training set with its split.
TRAINING_CTES = (
    FEATURE_CTES
    + f""",
kept AS (SELECT * FROM feat WHERE label = 1 OR (label = 0 AND {unit_hash('sample:')} < 0.07)),
slots AS (SELECT k.msno, s.i AS slot, k.features[s.i + 1] AS x FROM kept k CROSS JOIN unnest(range(105)) AS s(i)),
stats AS (SELECT slot, avg(x) AS m, stddev_samp(x) AS sd FROM slots GROUP BY slot),
scaled AS (
  SELECT sl.msno,
         list(CASE WHEN coalesce(st.sd, 0) = 0 THEN 0.0 ELSE (sl.x - st.m) / st.sd END ORDER BY sl.slot) AS features
  FROM slots sl JOIN stats st ON st.slot = sl.slot GROUP BY sl.msno),
ts AS (
  SELECT k.msno, k.label,
         CASE WHEN {unit_hash('split:', 'k.msno')} < 0.7 THEN 'train' ELSE 'test' END AS split,
         sc.features
  FROM kept k JOIN scaled sc ON sc.msno = k.msno)"""
)

LOGS_DATED_CTE = f"""
logs AS (
  SELECT msno, {ymd('date')} AS log_date, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs
  FROM user_logs),
dlogs AS (SELECT * FROM logs WHERE log_date IS NOT NULL)"""
