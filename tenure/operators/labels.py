"""Churn labels derived from the transaction history itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.history import ORDER_FIELDS, dated

CUTOFF = dt.date(2017, 2, 28)
GRACE_DAYS = 30


def churn_labels(tx: DataFrame, cutoff: dt.date = CUTOFF, grace: int = GRACE_DAYS) -> DataFrame:
    """Label each member from its own history.

    The anchor is the newest history row dated on or before ``cutoff``. The
    member stayed (0) when a non-cancel transaction follows the anchor no
    later than its expiry plus ``grace`` days; otherwise, or when the expiry
    is not a real date, it churned (1). Members with no row up to the cut-off
    get no label.

    Rows that follow the anchor are those after the cut-off, so the earliest
    of them decides, and one aggregate finds both.
    """
    before = F.col("transaction_date") <= F.lit(cutoff)
    return (
        dated(tx)
        .groupBy("msno")
        .agg(
            F.max(F.when(before, F.struct(*ORDER_FIELDS))).alias("anchor"),
            F.min(F.when(~before & (F.col("is_cancel") == 0), F.col("transaction_date"))).alias("renewed"),
        )
        .where(F.col("anchor").isNotNull())
        .select(
            "msno",
            F.col("anchor.transaction_date").alias("anchor_date"),
            F.col("anchor.membership_expire_date").alias("expire_date"),
            F.when(F.col("renewed") <= F.date_add(F.col("anchor.membership_expire_date"), grace), 0).otherwise(1).alias("is_churn"),
        )
    )
