"""Models judged as they would be used: on members left unbalanced, on the
next month, and as a saved model that scores members without a label.

The scaler is fitted on the rows that the models are fitted on, and the models
see other rows only after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.functions.dates import parse_ymd
from tenure.models import churn_models as CM
from tenure.operators import features as X
from tenure.operators import history as H
from tenure.operators import metrics as M
from tenure.operators import sampling as S
from tenure.operators import usage as U
from tenure.plans import feature_jobs
from tenure.schemas import FEATURE_WIDTH
from tenure.sources import tables, workspace

#: The last day whose rows may be known to each label set.
CUTOFFS = {"train": dt.date(2017, 1, 31), "train_next": dt.date(2017, 2, 28)}
MODELS = ("decision_tree", "random_forest", "linear_svm")
DECILES = 10


def features_as_of(spark: SparkSession, labels: str, cutoff: dt.date, data_dir: str) -> DataFrame:
    """The labelled vectors of a label set as they stood at the end of ``cutoff``, written as a table."""
    tx, logs = tables.transactions(spark, data_dir), tables.user_logs(spark, data_dir)
    vectors = X.churn_feature_table(
        tables.read_raw(spark, data_dir, labels),
        tables.members(spark, data_dir),
        H.history_features(tx.where(parse_ymd("transaction_date") <= F.lit(cutoff))),
        U.usage_totals(logs.where(parse_ymd("date") <= F.lit(cutoff))),
    )
    path = workspace.fresh_dir(spark, f"features_{labels}")
    vectors.write.parquet(path)
    return spark.read.parquet(path)


class NaturalRateSplit:
    """Train rows balanced by dropping most stayers, and test rows left as they
    are; all scaled with what the kept train rows show."""

    def __init__(self, features: DataFrame):
        split = S.assign_split(features)
        kept = S.downsample_majority(CM.train_rows(split))
        self.means, self.deviations = S.slot_moments(kept, FEATURE_WIDTH)
        self.train = CM.fitting_frame(self.scaled(kept))
        self.test = CM.fitting_frame(self.scaled(CM.test_rows(split)))

    def scaled(self, rows: DataFrame) -> DataFrame:
        return CM.with_vectors(S.apply_standardization(rows, self.means, self.deviations))

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def fit_scorer(name: str, train: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a model; the result adds ``predicted`` and ``score`` to rows, the
    score being a churn probability or a margin."""
    if name == "linear_svm":
        svm = CM.fit_linear_svm(train)
        return lambda rows: CM.svm_margins(svm, rows).withColumn("score", F.col("margin")).withColumn(
            "predicted", (F.col("margin") >= 0).cast("double")
        )
    tree = {"decision_tree": CM.fit_decision_tree, "random_forest": CM.fit_random_forest}[name](train)
    return lambda rows: tree.transform(rows).withColumn("score", F.col("probability_churn"))


def quality(scored: DataFrame) -> dict:
    """Counts, error, precision, recall and area under ROC; a measure without
    rows to divide by is None."""
    churned, found = F.col("label") == 1, F.col("predicted") == 1
    row = scored.agg(
        F.count("*").alias("rows"),
        F.count_if(churned).alias("churners"),
        F.avg((F.col("predicted") != F.col("label")).cast("double")).alias("error"),
        F.avg(F.when(found, churned.cast("double"))).alias("precision"),
        F.avg(F.when(churned, found.cast("double"))).alias("recall"),
    ).first()
    return {**row.asDict(), "auc": M.exact_auc(scored, "score", "label")}


def _written(spark: SparkSession, rows: list, schema: str, name: str) -> DataFrame:
    path = workspace.fresh_dir(spark, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def natural_rate_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test quality of the three churn models at the true churn rate."""
    split = NaturalRateSplit(feature_jobs.write_feature_table(spark, data_dir))
    n_train = split.train.count()
    rows = []
    for name in MODELS:
        q = quality(fit_scorer(name, split.train)(split.test))
        rows.append((name, n_train, q["rows"], q["churners"], q["error"], q["precision"], q["recall"], q["auc"]))
    split.release()
    schema = (
        "model string, train_rows long, test_rows long, test_churners long, error double, precision double, recall double, auc double"
    )
    return _written(spark, rows, schema, "natural_rate_model_report")


def out_of_time_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models fitted on one labelled month, tested on its own test part and on
    all members of the next month."""
    sets = {labels: features_as_of(spark, labels, cutoff, data_dir) for labels, cutoff in CUTOFFS.items()}
    split = NaturalRateSplit(sets["train"])
    periods = {"same_month": split.test, "next_month": CM.fitting_frame(split.scaled(sets["train_next"]))}
    rows = []
    for name in MODELS:
        score = fit_scorer(name, split.train)
        for period, tested in periods.items():
            q = quality(score(tested))
            rows.append((name, period, q["rows"], q["churners"], q["error"], q["auc"]))
    split.release()
    periods["next_month"].unpersist()
    return _written(spark, rows, "model string, period string, rows long, churners long, error double, auc double", "out_of_time_model_check")


def numbered(spark: SparkSession, rows: DataFrame, *order) -> DataFrame:
    """Add ``place`` from 1 in the given total order, without sorting in one
    task: rows are ranged into partitions, counted there, and numbered from
    where the partitions before end."""
    path = workspace.fresh_dir(spark, "ranged")
    rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranged.withColumn("inside", inside).join(before, "part").withColumn("place", F.col("before") + F.col("inside")).drop("part", "before", "inside")


def score_deciles(spark: SparkSession, scored: DataFrame, sample_rate: float = S.SAMPLE_RATE) -> DataFrame:
    """Churners reached per tenth of the rows ``msno, label, score``, likeliest
    first, and the churn rate that scores predict once they are corrected for
    the share of stayers that the model was fitted on."""
    p = F.col("score")
    placed = numbered(spark, scored.select("msno", "label", "score"), F.desc("score"), F.asc("msno"))
    totals = placed.agg(F.count("*").alias("all_rows"), F.count_if(F.col("label") == 1).alias("all_churners"))
    n = totals.select("all_rows").first()[0]
    decile = F.floor(DECILES * (F.col("place") - 1) / F.lit(max(n, 1))).cast("int") + 1
    # one row for each decile from here on
    by_decile = placed.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("members"),
        F.count_if(F.col("label") == 1).alias("churners"),
        F.avg(sample_rate * p / (sample_rate * p + 1 - p)).alias("expected_rate"),
    )
    everything, so_far = Window.partitionBy(), Window.orderBy("decile")
    rate = F.col("churners") / F.col("members")
    all_churners = F.nullif(F.sum("churners").over(everything), F.lit(0))
    return by_decile.select(
        "decile", "members", "churners", rate.alias("churn_rate"), "expected_rate",
        (rate / (all_churners / F.sum("members").over(everything))).alias("lift"),
        (F.sum("churners").over(so_far) / all_churners).alias("captured"),
    )


def churn_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners that a campaign reaches per tenth of members by forest score."""
    split = NaturalRateSplit(feature_jobs.write_feature_table(spark, data_dir))
    deciles = score_deciles(spark, fit_scorer("random_forest", split.train)(split.test))
    split.release()
    return deciles


def save_scoring_model(features: DataFrame, path: str) -> None:
    """Fit the churn tree on the train split of the balanced vectors and save
    it with the scaler of these vectors as one pipeline of raw vectors."""
    kept = S.assign_split(S.downsample_majority(features)).withColumn("raw", array_to_vector("features"))
    scaler = StandardScaler(inputCol="raw", outputCol="vec", withMean=True, withStd=True).fit(kept)
    tree = CM.fit_decision_tree(scaler.transform(CM.train_rows(kept)))
    PipelineModel([scaler, *tree.pipeline.stages]).save(path)


def score_members(path: str, vectors: DataFrame) -> DataFrame:
    """Add ``probability`` and ``predicted`` by a saved model to raw vectors."""
    model = PipelineModel.load(path)
    tree = CM.TreeModel(model, list(model.stages[1].labels))
    p, stays = F.col("probability_churn"), F.col("probability_stay")
    return tree.transform(vectors.withColumn("raw", array_to_vector("features"))).withColumn("likelier", p > stays).select(
        *vectors.columns, p.alias("probability"), F.col("likelier").cast("double").alias("predicted")
    )


def with_rank(scored: DataFrame) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a greater probability. A
    tree has one probability for each leaf, so few are ordered in one task."""
    higher = F.sum("n").over(Window.orderBy(F.desc("probability")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = scored.groupBy("probability").agg(F.count("*").alias("n")).select("probability", (1 + F.coalesce(higher, F.lit(0))).alias("rank"))
    return scored.join(ranks, "probability")


def churn_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every member without a label by a saved and reloaded churn tree."""
    root = workspace.fresh_dir(spark, "churn_scoring")
    history = H.history_features(tables.transactions(spark, data_dir))
    totals = U.usage_totals(tables.user_logs(spark, data_dir))
    members, labels = tables.members(spark, data_dir), tables.labels(spark, data_dir)
    save_scoring_model(feature_jobs.write_feature_table(spark, data_dir, f"{root}/features"), f"{root}/model")
    unlabelled = members.select("msno").join(labels, "msno", "left_anti").withColumn("is_churn", F.lit(None).cast("int"))
    vectors = X.churn_feature_table(unlabelled, members, history, totals).drop("label")
    expiry = history.select("msno", F.col("membership_expire_date").alias("expire_date"))
    score_members(f"{root}/model", vectors).join(expiry, "msno").write.parquet(f"{root}/scored")
    with_rank(spark.read.parquet(f"{root}/scored")).select("msno", "expire_date", "probability", "predicted", "rank").write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")
