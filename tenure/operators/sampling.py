"""Reproducible downsampling, standardisation and the train/test split.

Draws come from :func:`tenure.functions.hashing.unit_hash` of the member id,
so every step gives the same rows under any partitioning or rerun, and the
split needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.functions.hashing import SAMPLE_SALT, SPLIT_SALT, unit_hash

SAMPLE_RATE = 0.07
TRAIN_FRACTION = 0.7


def downsample_majority(df: DataFrame, rate: float | Column = SAMPLE_RATE, label: str = "label") -> DataFrame:
    """Keep every churner and the non-churners whose draw is below ``rate``;
    any other label value is not kept."""
    return df.where((F.col(label) == 1) | ((F.col(label) == 0) & (unit_hash(SAMPLE_SALT) < rate)))


def assign_split(df: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: 'train' when the member's draw is below the fraction."""
    return df.withColumn(
        "split", F.when(unit_hash(SPLIT_SALT) < train_fraction, F.lit("train")).otherwise(F.lit("test"))
    )


def slot_moments(df: DataFrame, width: int, col: str = "features") -> tuple[list, list]:
    """Mean and sample standard deviation of every slot.

    One tree aggregate over the vectors (Spark ML's ``Summarizer``) gives all
    slots at once, without a shuffle. The result has ``2 * width`` numbers
    whatever the number of rows, so it is brought to the driver like any
    fitted scaler. No rows give NULL moments (every slot then scales to 0).
    """
    summary = Summarizer.metrics("mean", "std", "count").summary(array_to_vector(col)).alias("s")
    row = df.select(summary).first()["s"]
    if row is None or not row["count"]:
        return [None] * width, [None] * width
    means = [float(v) for v in row["mean"].toArray()]
    stds = [float(v) for v in row["std"].toArray()]
    return means, stds


def apply_standardization(df: DataFrame, means: list, stds: list, col: str = "features") -> DataFrame:
    """``(x - mean) / deviation`` per slot; a slot with no deviation is 0."""
    m = F.array(*[F.lit(float(v or 0.0)) for v in means])
    s = F.array(*[F.lit(float(v or 0.0)) for v in stds])

    def scale(x, i):
        sd = F.element_at(s, i + 1)
        return F.when(sd == 0.0, F.lit(0.0)).otherwise((x - F.element_at(m, i + 1)) / sd)

    return df.withColumn(col, F.transform(F.col(col), scale))


def standardize(df: DataFrame, width: int = 105, col: str = "features") -> DataFrame:
    """Centre and scale every slot over all rows of ``df``."""
    means, stds = slot_moments(df, width, col)
    return apply_standardization(df, means, stds, col)


def training_set(
    features: DataFrame,
    rate: float = SAMPLE_RATE,
    train_fraction: float = TRAIN_FRACTION,
    width: int = 105,
    balance: str = "all",
) -> DataFrame:
    """Downsample, standardise the ``width`` slots over the kept rows and
    split 70/30.

    ``balance="train"`` downsamples the train split only, so that errors on
    the test split are those at the true churn rate.
    """
    if balance not in ("all", "train"):
        raise ValueError(f"balance is 'all' or 'train', not {balance!r}")
    split = assign_split(features, train_fraction)
    kept_share = F.when(F.col("split") == "test", 1.0).otherwise(rate) if balance == "train" else rate
    return standardize(downsample_majority(split, kept_share), width).select("msno", "label", "split", "features")


def class_balance(joined: DataFrame, sampled: DataFrame, split: DataFrame) -> DataFrame:
    """Rows per (stage, label) plus a total per stage (label NULL)."""
    stages = (
        joined.select(F.lit("joined").alias("stage"), "label")
        .unionByName(sampled.select(F.lit("sampled").alias("stage"), "label"))
        .unionByName(split.select(F.col("split").alias("stage"), "label"))
    )
    out = stages.rollup("stage", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("gid")
    )
    return out.where(F.col("gid") < 3).select("stage", "label", "rows")
