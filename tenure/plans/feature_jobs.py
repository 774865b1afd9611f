"""Jobs that build, persist and reload the feature tables and training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure.operators import features as X
from tenure.operators import history as H
from tenure.operators import sampling as S
from tenure.operators import usage as U
from tenure.plans.sql_common import (
    FEATURE_CTES,
    INTERVAL_COLUMNS,
    INTERVALS_CTES,
    LOGS_DATED_CTE,
    TRAINING_CTES,
)
from tenure.schemas import FEATURE_WIDTH
from tenure.sources import feature_folder, libsvm, tables, workspace


def interval_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each member's renewal, suspension and early-renewal gaps and
    write the headerless feature folder; returns all summaries, including the
    population deviation of each series that the folder does not carry."""
    intervals = H.interval_features(tables.transactions(spark, data_dir))
    out = workspace.fresh_dir(spark, "interval_features")
    full = f"{out}/summaries"
    intervals.write.parquet(full)
    stored = spark.read.parquet(full)
    feature_folder.write_interval_folder(stored, f"{out}/folder")
    return stored


def interval_features_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interval-feature folder, then read it back with its schema."""
    intervals = H.interval_features(tables.transactions(spark, data_dir))
    path = workspace.fresh_dir(spark, "interval_folder")
    feature_folder.write_interval_folder(intervals, path)
    return feature_folder.read_interval_folder(spark, path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled 105-slot vectors, not yet persisted."""
    hist = H.history_features(tables.transactions(spark, data_dir))
    totals = U.usage_totals(tables.user_logs(spark, data_dir))
    return X.churn_feature_table(
        tables.labels(spark, data_dir), tables.members(spark, data_dir), hist, totals
    )


def write_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the labelled vectors, write them (to ``path`` or a fresh folder
    under the shared checkpoint folder) and return the written table."""
    path = path or workspace.fresh_dir(spark, "feature_table")
    build_feature_table(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def churn_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled feature vector per member, written as a table."""
    return write_feature_table(spark, data_dir)


def write_training_set(
    spark: SparkSession,
    features: DataFrame,
    path: str | None = None,
    rate: float = S.SAMPLE_RATE,
    train_fraction: float = S.TRAIN_FRACTION,
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    path = path or workspace.fresh_dir(spark, "training_set")
    S.training_set(features, rate, train_fraction, width).write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("msno", "label", "split", "features")


def churn_training_set(
    spark: SparkSession, data_dir: str, rate: float = S.SAMPLE_RATE, train_fraction: float = S.TRAIN_FRACTION
) -> DataFrame:
    """Balanced, standardised rows split 70/30, written as train and test sets."""
    return write_training_set(spark, write_feature_table(spark, data_dir), rate=rate, train_fraction=train_fraction)


def downsample_majority(spark: SparkSession, data_dir: str, rate: float = S.SAMPLE_RATE) -> DataFrame:
    """All churners and a reproducible share of the other feature rows."""
    return S.downsample_majority(build_feature_table(spark, data_dir), rate)


def train_test_split(spark: SparkSession, data_dir: str, train_fraction: float = S.TRAIN_FRACTION) -> DataFrame:
    """The downsampled rows assigned to train or test."""
    kept = S.downsample_majority(build_feature_table(spark, data_dir))
    return S.assign_split(kept, train_fraction).select("msno", "label", "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The downsampled rows with every slot centred and scaled."""
    kept = S.downsample_majority(write_feature_table(spark, data_dir))
    return S.standardize(kept, FEATURE_WIDTH)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners and others after joining, downsampling and splitting."""
    joined = write_feature_table(spark, data_dir)
    kept = S.downsample_majority(joined)
    return S.class_balance(joined, kept, S.assign_split(kept))


def feature_preview(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The first ``n`` feature rows in member-id order."""
    return build_feature_table(spark, data_dir).orderBy("msno").limit(n)


def libsvm_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set as libsvm text and read it back."""
    ts = churn_training_set(spark, data_dir)
    path = workspace.fresh_dir(spark, "libsvm")
    libsvm.write_libsvm(ts, path)
    return libsvm.read_libsvm(spark, path, FEATURE_WIDTH)


# Plain SQL (DuckDB over the raw tables) stating what each job returns; the tests
# compare each job with it.

INTERVAL_FEATURE_JOB_SQL = f"""
WITH RECURSIVE {INTERVALS_CTES}
SELECT msno, {INTERVAL_COLUMNS} FROM intervals"""

INTERVAL_FEATURES_RELOAD_SQL = f"""
WITH RECURSIVE {INTERVALS_CTES}
SELECT msno, renewal_last, renewal_mean, renewal_spread, suspension_last, suspension_mean, suspension_spread,
       early_renewal_last, early_renewal_mean, early_renewal_spread
FROM intervals"""

CHURN_FEATURE_TABLE_SQL = f"""
WITH RECURSIVE {FEATURE_CTES}
SELECT msno, label, features FROM feat"""

FEATURE_PREVIEW_SQL = CHURN_FEATURE_TABLE_SQL + "\nORDER BY msno LIMIT 25"

DOWNSAMPLE_MAJORITY_SQL = f"""
WITH RECURSIVE {TRAINING_CTES}
SELECT msno, label, features FROM kept"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH RECURSIVE {TRAINING_CTES}
SELECT msno, label, split FROM ts"""

STANDARDIZE_FEATURES_SQL = f"""
WITH RECURSIVE {TRAINING_CTES}
SELECT msno, label, features FROM ts"""

CHURN_TRAINING_SET_SQL = f"""
WITH RECURSIVE {TRAINING_CTES}
SELECT msno, label, split, features FROM ts"""

LIBSVM_EXPORT_ROUNDTRIP_SQL = f"""
WITH RECURSIVE {TRAINING_CTES}
SELECT label, features FROM ts"""

CLASS_BALANCE_SQL = f"""
WITH RECURSIVE {TRAINING_CTES},
st AS (
  SELECT 'joined' AS stage, label FROM feat
  UNION ALL SELECT 'sampled', label FROM kept
  UNION ALL SELECT split, label FROM ts)
SELECT stage, label, count(*) AS rows FROM st GROUP BY stage, label
UNION ALL
SELECT stage, CAST(NULL AS DOUBLE), count(*) FROM st GROUP BY stage"""


def usage_feature_table(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """The 105-slot vectors extended with 21 listening slots: the means and
    deviations of the seven measures over each member's last ``days`` days,
    then their per-day trends over the whole history; written as a table.

    Most members have no label, and their logs are not aggregated for this."""
    logs = U.logs_of_members(tables.user_logs(spark, data_dir), tables.labels(spark, data_dir))
    extended = X.extend_with_usage(
        build_feature_table(spark, data_dir),
        U.usage_window_stats(U.recent_days(logs, days)),
        U.usage_trends(logs),
    )
    path = workspace.fresh_dir(spark, "usage_feature_table")
    extended.write.parquet(path)
    return spark.read.parquet(path)


_USAGE_MEASURES = [("num_25", "25"), ("num_50", "50"), ("num_75", "75"), ("num_985", "985"),
                   ("num_100", "100"), ("num_unq", "unq"), ("total_secs", "secs")]

USAGE_FEATURE_TABLE_SQL = f"""
WITH RECURSIVE {FEATURE_CTES}, {LOGS_DATED_CTE},
last AS (SELECT msno, max(log_date) AS last_date FROM dlogs GROUP BY msno),
recent AS (SELECT d.* FROM dlogs d JOIN last l ON l.msno = d.msno WHERE l.last_date - d.log_date < 60),
win AS (SELECT msno, """ + ", ".join(
    f"avg({c}) AS avg_{s}, coalesce(stddev_pop({c}), 0.0) AS std_{s}" for c, s in _USAGE_MEASURES
) + """ FROM recent GROUP BY msno),
pts AS (SELECT *, CAST(log_date - DATE '1970-01-01' AS DOUBLE) AS x FROM dlogs),
trend AS (SELECT msno, """ + ", ".join(
    f"CASE WHEN min(x) = max(x) THEN 0.0 ELSE coalesce(regr_slope(CAST({c} AS DOUBLE), x), 0.0) END AS trend_{s}"
    for c, s in _USAGE_MEASURES
) + """ FROM pts GROUP BY msno)
SELECT f.msno, f.label, f.features || [""" + ", ".join(
    f"coalesce(CAST(w.avg_{s} AS DOUBLE), 0.0), coalesce(w.std_{s}, 0.0)" for _, s in _USAGE_MEASURES
) + ", " + ", ".join(f"coalesce(t.trend_{s}, 0.0)" for _, s in _USAGE_MEASURES) + """] AS features
FROM feat f LEFT JOIN win w ON w.msno = f.msno LEFT JOIN trend t ON t.msno = f.msno"""


def feature_table_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled vectors with the interval slots read back from the stored
    folder, whose spread is the square root of the mean; written as a table."""
    tx = tables.transactions(spark, data_dir)
    root = workspace.fresh_dir(spark, "features_from_folder")
    feature_folder.write_interval_folder(H.interval_features(tx), f"{root}/folder")
    stored = feature_folder.read_interval_folder(spark, f"{root}/folder")
    vectors = X.churn_feature_table(
        tables.labels(spark, data_dir), tables.members(spark, data_dir), H.latest_transaction(tx).join(stored, "msno"),
        U.usage_totals(tables.user_logs(spark, data_dir)), spread="sqrt_mean",
    )
    vectors.write.parquet(f"{root}/features")
    return spark.read.parquet(f"{root}/features")
