"""Explicit schemas of the raw tables and of the derived feature folders.

Raw dates stay text (``yyyyMMdd``) so that a bad date never fails a read; the
jobs parse them with :func:`tenure.functions.dates.parse_ymd`.
"""

from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("bd", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.IntegerType()),
    T.StructField("registration_init_time", T.StringType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("payment_method_id", T.IntegerType()),
    T.StructField("payment_plan_days", T.IntegerType()),
    T.StructField("plan_list_price", T.IntegerType()),
    T.StructField("actual_amount_paid", T.IntegerType()),
    T.StructField("is_auto_renew", T.IntegerType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("membership_expire_date", T.StringType()),
    T.StructField("is_cancel", T.IntegerType()),
])

USER_LOGS = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("num_25", T.IntegerType()),
    T.StructField("num_50", T.IntegerType()),
    T.StructField("num_75", T.IntegerType()),
    T.StructField("num_985", T.IntegerType()),
    T.StructField("num_100", T.IntegerType()),
    T.StructField("num_unq", T.IntegerType()),
    T.StructField("total_secs", T.DoubleType()),
])

TRAIN = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
])

RAW = {
    "members": MEMBERS,
    "transactions": TRANSACTIONS,
    "user_logs": USER_LOGS,
    "train": TRAIN,
    "train_next": TRAIN,
}

# The seven listening measures of user_logs and the suffix used for each in
# derived column names (sum_25, avg_secs, trend_unq, ...).
USAGE_MEASURES = [
    ("num_25", "25"),
    ("num_50", "50"),
    ("num_75", "75"),
    ("num_985", "985"),
    ("num_100", "100"),
    ("num_unq", "unq"),
    ("total_secs", "secs"),
]

# The three interval series and the summaries kept for each.
INTERVAL_SERIES = ["renewal", "suspension", "early_renewal"]
INTERVAL_STATS = ["last", "mean", "spread", "std"]

# Layout of the headerless interval-feature folder: member id, then last,
# mean and spread of each series.
INTERVAL_FOLDER = T.StructType(
    [T.StructField("msno", T.StringType())]
    + [
        T.StructField(f"{series}_{stat}", T.DoubleType())
        for series in INTERVAL_SERIES
        for stat in ("last", "mean", "spread")
    ]
)

FEATURE_WIDTH = 105
