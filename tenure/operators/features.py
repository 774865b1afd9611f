"""The 105-slot churn feature vector.

Slots, in order: 0-21 city one-hot (city - 1), 22 raw age, 23-30 registration
channel one-hot, 31-72 payment method one-hot (method - 1), 73 plan days,
74 list price, 75 auto-renew, 76 cancel, 77-88 month of the latest
transaction one-hot, 89-97 last / mean / deviation of the renewal, suspension
and early-renewal series, 98 total seconds played, 99 number of log rows and
100-104 zeros kept so the slot numbers stay stable. A code outside its range
gives an all-zero block.

Every input is reduced to one row per member before the joins (latest row and
interval summaries from one shuffle of transactions, usage from a partial
aggregate of the logs), and only then encoded, so the joins move a few
columns per member and the one-hot arrays are built once per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.functions.encoding import (
    CHANNEL_WIDTH,
    CITY_WIDTH,
    METHOD_WIDTH,
    MONTH_WIDTH,
    one_hot,
    recode_channel,
    zeros,
)

INTERVAL_SLOTS = [
    f"{s}_{stat}" for s in ("renewal", "suspension", "early_renewal") for stat in ("last", "mean", "std")
]
INTERVAL_SLOT_RANGE = (89, 98)
PADDING = 5


def member_block(members: DataFrame) -> DataFrame:
    """City one-hot, raw age and registration channel one-hot per member."""
    return members.select(
        "msno",
        one_hot(F.col("city") - 1, CITY_WIDTH).alias("city_onehot"),
        "bd",
        recode_channel("registered_via").alias("channel_index"),
    ).withColumn("channel_onehot", one_hot("channel_index", CHANNEL_WIDTH))


def transaction_block(latest: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Payment method one-hot, plan, price, flags and month one-hot of the
    latest transaction of each member; ``carry`` columns pass through."""
    return latest.select(
        "msno",
        one_hot(F.col("payment_method_id") - 1, METHOD_WIDTH).alias("method_onehot"),
        "payment_plan_days",
        "plan_list_price",
        "is_auto_renew",
        "is_cancel",
        F.month("transaction_date").alias("month"),
        *carry,
    ).withColumn("month_onehot", one_hot(F.col("month") - 1, MONTH_WIDTH))


def _d(c) -> F.Column:
    return F.col(c).cast("double")


def assemble(df: DataFrame) -> DataFrame:
    """Concatenate the blocks of a joined member row into ``features``."""
    features = F.concat(
        F.col("city_onehot"),
        F.array(_d("bd")),
        F.col("channel_onehot"),
        F.col("method_onehot"),
        F.array(_d("payment_plan_days"), _d("plan_list_price"), _d("is_auto_renew"), _d("is_cancel")),
        F.col("month_onehot"),
        F.array(*[_d(c) for c in INTERVAL_SLOTS]),
        F.array(_d("total_secs"), _d("log_rows")),
        zeros(PADDING),
    )
    return df.select("msno", F.col("is_churn").cast("double").alias("label"), features.alias("features"))


def churn_feature_table(
    labels: DataFrame, members: DataFrame, history: DataFrame, totals: DataFrame, spread: str = "std"
) -> DataFrame:
    """One labelled vector per member present in all four inputs.

    ``history`` is the output of :func:`tenure.operators.history.history_features`
    and ``totals`` that of :func:`tenure.operators.usage.usage_totals`. The
    third slot of each interval series is its population deviation, or with
    ``spread="sqrt_mean"`` the square root of its mean.
    """
    if spread not in ("std", "sqrt_mean"):
        raise ValueError(f"spread is 'std' or 'sqrt_mean', not {spread!r}")
    if spread == "sqrt_mean":
        history = history.withColumns({c: F.col(c.replace("_std", "_spread")) for c in INTERVAL_SLOTS if c.endswith("_std")})
    tx = transaction_block(history, tuple(INTERVAL_SLOTS))
    j = (
        labels.select("msno", "is_churn")
        .join(member_block(members), "msno")
        .join(tx, "msno")
        .join(totals, "msno")
    )
    return assemble(j)


def drop_slots(features, start: int, stop: int) -> F.Column:
    """The feature array without slots ``start`` to ``stop - 1``."""
    f = F.col(features) if isinstance(features, str) else features
    return F.filter(f, lambda x, i: (i < start) | (i >= stop))


USAGE_EXTRA_SLOTS = [
    f"{stat}_{s}" for s in ("25", "50", "75", "985", "100", "unq", "secs") for stat in ("avg", "std")
] + [f"trend_{s}" for s in ("25", "50", "75", "985", "100", "unq", "secs")]


def extend_with_usage(features: DataFrame, window_stats: DataFrame, trends: DataFrame) -> DataFrame:
    """Append the recent-window means and deviations (14 slots, 105-118) and
    the per-day trends (7 slots, 119-125) of the listening measures to each
    vector; a member without dated logs gets zeros there."""
    j = features.join(window_stats, "msno", "left").join(trends, "msno", "left")
    extra = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in USAGE_EXTRA_SLOTS])
    return j.select("msno", "label", F.concat(F.col("features"), extra).alias("features"))


def slot_names(width: int = 126) -> list[str]:
    """A readable name for each slot of the vector (and of its extension with
    the listening slots), in slot order."""
    from tenure.functions.encoding import CHANNEL_ORDER

    names = [f"city_{c}" for c in range(1, CITY_WIDTH + 1)]
    names += ["bd"]
    names += [f"channel_{c}" for c in CHANNEL_ORDER] + ["channel_other"]
    names += [f"payment_method_{m}" for m in range(1, METHOD_WIDTH + 1)]
    names += ["payment_plan_days", "plan_list_price", "is_auto_renew", "is_cancel"]
    names += [f"month_{m}" for m in range(1, MONTH_WIDTH + 1)]
    names += INTERVAL_SLOTS + ["total_secs", "log_rows"]
    names += [f"zero_{i}" for i in range(1, PADDING + 1)]
    names += USAGE_EXTRA_SLOTS
    return names[:width]
