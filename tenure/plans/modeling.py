"""Model jobs: fit on the 'train' split of the training set, report on splits.

The training set is written once per job (feature table, then the balanced,
scaled and split rows) and read back, which cuts the lineage before the
iterative fits; the small modelling frame is cached for the fits and released
at the end. Fitted models, weights and tree rules are saved with the run.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure.functions.hashing import unit_hash
from tenure.models import churn_models as CM
from tenure.models.tree_rules import leaf_rules, real_values
from tenure.operators import features as X
from tenure.operators import metrics as M
from tenure.operators import sampling as S
from tenure.plans import feature_jobs
from tenure.plans.sql_common import TRAINING_CTES
from tenure.schemas import FEATURE_WIDTH
from tenure.sources import workspace

USAGE_WIDTH = FEATURE_WIDTH + 21  # the extended vector: 105 slots plus 21 listening slots


def modelling_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted training set with an ML vector column, partitioned by
    its size and cached."""
    ts = feature_jobs.churn_training_set(spark, data_dir)
    return CM.fitting_frame(CM.with_vectors(ts))


def _accuracy(scored: DataFrame, predicted: str = "predicted") -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col(predicted) == F.col("label")).cast("double")).alias("accuracy"),
    )


def _save_text(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(line,) for line in text.splitlines()], "line string").coalesce(1).write.text(path)


def decision_tree_churn_model(spark: SparkSession, data_dir: str, max_depth: int = CM.TREE_DEPTH) -> DataFrame:
    """Depth-5 tree: classification error on train and test; the model and
    its rules are saved with the run."""
    df = modelling_frame(spark, data_dir)
    model = CM.fit_decision_tree(CM.train_rows(df), max_depth)
    out = workspace.fresh_dir(spark, "decision_tree")
    model.pipeline.save(f"{out}/model")
    _save_text(spark, model.classifier.toDebugString, f"{out}/rules")
    result = M.split_errors(model.transform(df)).cache()
    result.count()
    df.unpersist()
    return result


def random_forest_churn_model(spark: SparkSession, data_dir: str, num_trees: int = CM.FOREST_TREES) -> DataFrame:
    """Ten-tree forest: classification error on train and test."""
    df = modelling_frame(spark, data_dir)
    model = CM.fit_random_forest(CM.train_rows(df), num_trees)
    out = workspace.fresh_dir(spark, "random_forest")
    model.pipeline.save(f"{out}/model")
    _save_text(spark, model.classifier.toDebugString, f"{out}/rules")
    result = M.split_errors(model.transform(df)).cache()
    result.count()
    df.unpersist()
    return result


def _svm_metrics(spark: SparkSession, scored_test: DataFrame) -> DataFrame:
    err = scored_test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("margin") >= 0) != (F.col("label") == 1)).cast("double")).alias("e"),
    ).first()
    auc = M.exact_auc(scored_test, "margin", "label")
    rows = [("test_rows", float(err["n"])), ("auc", auc), ("margin_error", err["e"])]
    return spark.createDataFrame(rows, "metric string, value double")


def linear_svm_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM: test rows, exact test AUC of the margins and margin error;
    the weights are saved with the run."""
    df = modelling_frame(spark, data_dir)
    model = CM.fit_linear_svm(CM.train_rows(df))
    model.save(f"{workspace.fresh_dir(spark, 'linear_svm')}/model")
    result = _svm_metrics(spark, CM.svm_margins(model, CM.test_rows(df)))
    df.unpersist()
    return result


def svm_margin_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test member's raw SVM margin next to its label."""
    df = modelling_frame(spark, data_dir)
    model = CM.fit_linear_svm(CM.train_rows(df))
    return CM.svm_margins(model, CM.test_rows(df)).select("msno", "label", "margin")


def churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-tree churn label and probability for every test member."""
    df = modelling_frame(spark, data_dir)
    model = CM.fit_decision_tree(CM.train_rows(df))
    scored = model.transform(CM.test_rows(df))
    predicted = F.when(F.col("probability_churn") > F.col("probability_stay"), 1.0).otherwise(0.0)
    return scored.select("msno", "label", predicted.alias("predicted"), F.col("probability_churn").alias("probability"))


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted tree as one row per leaf: rule, training rows, churn rate.
    Rules compare the raw values of slots, such as days and prices."""
    features = feature_jobs.write_feature_table(spark, data_dir)
    df = CM.fitting_frame(CM.with_vectors(feature_jobs.write_training_set(spark, features)))
    means, stds = S.slot_moments(S.downsample_majority(features), FEATURE_WIDTH)
    train = CM.train_rows(df)
    model = CM.fit_decision_tree(train, leaf_col="leaf")
    rewrite = real_values(model.category_indices(), means, stds)
    rules = spark.createDataFrame(
        [(float(i), rule) for i, rule in leaf_rules(model.classifier.toDebugString, X.slot_names(FEATURE_WIDTH), rewrite)],
        "leaf_index double, rule string",
    )
    per_leaf = model.transform(train).groupBy(F.col("leaf").alias("leaf_index")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == 1).cast("double")).alias("churn_rate"),
        F.first("predicted").alias("prediction"),
    )
    return per_leaf.join(rules, "leaf_index", "left").select(
        F.concat(F.lit("leaf_"), F.col("leaf_index").cast("int").cast("string")).alias("leaf"),
        "rule",
        "rows",
        "churn_rate",
        "prediction",
    )


def tree_depth_search(spark: SparkSession, data_dir: str, depths=(3, 5, 7, 10), folds: int = 3) -> DataFrame:
    """Cross-validated error of the tree per candidate depth; the smallest
    depth with the least error is chosen.

    A hash of the member id assigns the folds. The mean is over the folds that
    have both a training and a test part, and NULL if there are none.
    """
    df = modelling_frame(spark, data_dir)
    train = CM.train_rows(df).withColumn("fold", F.floor(unit_hash("fold:") * folds))
    held = {row["fold"] for row in train.groupBy("fold").count().collect()}
    usable = sorted(held) if len(held) > 1 else []

    def fold_error(depth: int, fold: int) -> float:
        model = CM.fit_decision_tree(train.where(F.col("fold") != fold), depth)
        wrong = (F.col("predicted") != F.col("label")).cast("double")
        return model.transform(train.where(F.col("fold") == fold)).agg(F.avg(wrong)).first()[0]

    found = _parallel([lambda d=d, f=f: fold_error(d, f) for d in depths for f in usable], workers=4)
    errors = [(d, sum(found[i * len(usable) : (i + 1) * len(usable)]) / len(usable) if usable else None) for i, d in enumerate(depths)]
    best = min(errors, key=lambda e: (e[1] is None, e[1], e[0]) if usable else e[0])[0]
    df.unpersist()
    return spark.createDataFrame([(d, e, d == best) for d, e in errors], "max_depth int, mean_error double, chosen boolean")


def logistic_regression_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression: error and AUC on train and test."""
    df = modelling_frame(spark, data_dir)
    model = CM.fit_logistic_regression(CM.train_rows(df))
    scored = CM.logistic_scores(model, df)
    rows = []
    for split in ("train", "test"):
        part = scored.where(F.col("split") == split)
        stats = part.agg(
            F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") != F.col("label")).cast("double")).alias("e")
        ).first()
        rows.append((split, stats["n"], stats["e"], M.exact_auc(part, "probability_churn", "label")))
    df.unpersist()
    return spark.createDataFrame(rows, "split string, rows bigint, error double, auc double")


def gradient_boosted_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees with logistic loss: error on train and test."""
    df = modelling_frame(spark, data_dir)
    model = CM.fit_gradient_boosting(CM.train_rows(df))
    result = M.split_errors(CM.gbt_scores(model, df)).cache()
    result.count()
    df.unpersist()
    return result


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label -> index of the training split, most frequent first."""
    df = modelling_frame(spark, data_dir)
    train = CM.train_rows(df)
    labels = CM.fit_label_indexer(train).labels
    mapping = spark.createDataFrame([(float(v), float(i)) for i, v in enumerate(labels)], "label double, label_index double")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(mapping, "label").select("label", "label_index", "rows")


def categorical_slot_index(spark: SparkSession, data_dir: str, max_categories: int = CM.TREE_MAX_CATEGORIES) -> DataFrame:
    """Distinct values per slot on the training split and whether the tree
    treats the slot as categorical."""
    df = modelling_frame(spark, data_dir)
    slots = CM.train_rows(df).select(F.posexplode("features").alias("slot", "value"))
    per_value = slots.groupBy("slot", "value").agg(F.lit(1).alias("one"))
    counts = per_value.groupBy("slot").agg(F.count(F.lit(1)).alias("distinct_values"))
    return counts.select(
        F.col("slot").cast("int").alias("slot"),
        "distinct_values",
        (F.col("distinct_values") <= max_categories).alias("categorical"),
    )


def pca_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Projections of every training-set vector on the top ``k`` principal
    components of the 'train' split."""
    df = modelling_frame(spark, data_dir)
    model = CM.fit_pca(CM.train_rows(df), k)
    return model.transform(df).select("msno", "label", "split", vector_to_array("pca_vec").alias("pca"))


FEATURE_SETS = {
    "all": lambda c: F.col(c),
    "no_intervals": lambda c: X.drop_slots(c, *X.INTERVAL_SLOT_RANGE),
}


def _fit_and_score(name: str, df: DataFrame) -> DataFrame:
    train, test = CM.train_rows(df), CM.test_rows(df)
    if name == "decision_tree":
        return CM.fit_decision_tree(train).transform(test)
    if name == "random_forest":
        return CM.fit_random_forest(train).transform(test)
    model = CM.fit_linear_svm(train)
    return CM.svm_margins(model, test).withColumn("predicted", (F.col("margin") >= 0).cast("double"))


MODEL_NAMES = ("decision_tree", "random_forest", "linear_svm")


def _parallel(tasks: list, workers: int = 3) -> list:
    """Run independent fits as concurrent Spark jobs from driver threads."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of each model with and without the interval slots; the
    six fits run as concurrent jobs."""
    ts = feature_jobs.churn_training_set(spark, data_dir).cache()
    frames = {
        set_name: CM.fitting_frame(CM.with_vectors(ts.withColumn("features", select("features"))))
        for set_name, select in FEATURE_SETS.items()
    }

    def task(model: str, set_name: str):
        def run():
            acc = _accuracy(_fit_and_score(model, frames[set_name])).first()
            return (model, set_name, acc["test_rows"], acc["accuracy"])

        return run

    parts = _parallel([task(m, f) for f in FEATURE_SETS for m in MODEL_NAMES])
    for frame in frames.values():
        frame.unpersist()
    ts.unpersist()
    return spark.createDataFrame(parts, "model string, feature_set string, test_rows bigint, accuracy double")


def usage_feature_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of each model on the 105-slot vector and on the vector
    extended with the 21 listening slots, over one balanced, standardised
    and split training set built from the extended table."""
    extended = feature_jobs.usage_feature_table(spark, data_dir)
    ts = feature_jobs.write_training_set(spark, extended, width=USAGE_WIDTH).cache()
    sets = {
        "base": lambda c: F.slice(F.col(c), 1, FEATURE_WIDTH),
        "with_usage": lambda c: F.col(c),
    }
    frames = {
        name: CM.fitting_frame(CM.with_vectors(ts.withColumn("features", select("features"))))
        for name, select in sets.items()
    }

    def task(model: str, set_name: str):
        def run():
            acc = _accuracy(_fit_and_score(model, frames[set_name])).first()
            return (model, set_name, acc["test_rows"], acc["accuracy"])

        return run

    parts = _parallel([task(m, f) for f in sets for m in MODEL_NAMES])
    for frame in frames.values():
        frame.unpersist()
    ts.unpersist()
    return spark.createDataFrame(parts, "model string, feature_set string, test_rows bigint, accuracy double")


def usage_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest importance of every slot of the vector extended with the
    listening slots, fitted on the train split; one row per slot with its
    name, importances summing to 1."""
    extended = feature_jobs.usage_feature_table(spark, data_dir)
    ts = feature_jobs.write_training_set(spark, extended, width=USAGE_WIDTH)
    df = CM.fitting_frame(CM.with_vectors(ts))
    model = CM.fit_random_forest(CM.train_rows(df))
    weights = model.classifier.featureImportances.toArray()
    names = X.slot_names(USAGE_WIDTH)
    df.unpersist()
    rows = [(i, names[i], float(weights[i]) if i < len(weights) else 0.0) for i in range(USAGE_WIDTH)]
    return spark.createDataFrame(rows, "slot int, name string, importance double")


def churn_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from the raw tables: feature table, training set, tree,
    forest and SVM (fitted as concurrent jobs), with each model's test quality
    written as one table."""
    root = workspace.fresh_dir(spark, "churn_model_report")
    features = feature_jobs.write_feature_table(spark, data_dir, f"{root}/feature_table")
    ts = feature_jobs.write_training_set(spark, features, f"{root}/training_set")
    df = CM.fitting_frame(CM.with_vectors(ts))
    train, test = CM.train_rows(df), CM.test_rows(df)
    sizes = df.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in sizes}

    def tree():
        model = CM.fit_decision_tree(train)
        model.pipeline.save(f"{root}/decision_tree")
        return ("decision_tree", _accuracy(model.transform(test)).first()["accuracy"], None)

    def forest():
        model = CM.fit_random_forest(train)
        model.pipeline.save(f"{root}/random_forest")
        return ("random_forest", _accuracy(model.transform(test)).first()["accuracy"], None)

    def svm():
        model = CM.fit_linear_svm(train)
        model.save(f"{root}/linear_svm")
        margins = CM.svm_margins(model, test).withColumn("predicted", (F.col("margin") >= 0).cast("double"))
        return ("linear_svm", _accuracy(margins).first()["accuracy"], M.exact_auc(margins, "margin", "label"))

    rows = _parallel([tree, forest, svm])
    df.unpersist()
    schema = T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("auc", T.DoubleType()),
    ])
    metrics = spark.createDataFrame(
        [(m, n.get("train", 0), n.get("test", 0), a, auc) for m, a, auc in rows], schema
    )
    metrics.coalesce(1).write.parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


# Plain SQL (DuckDB over the raw tables) for the deterministic model inputs; the
# tests compare each job with it.

LABEL_INDEX_SQL = f"""
WITH RECURSIVE {TRAINING_CTES},
c AS (SELECT label, count(*) AS rows FROM ts WHERE split = 'train' GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY rows DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS label_index, rows
FROM c"""

CATEGORICAL_SLOT_INDEX_SQL = f"""
WITH RECURSIVE {TRAINING_CTES},
v AS (SELECT s.i AS slot, ts.features[s.i + 1] AS x FROM ts CROSS JOIN unnest(range(105)) AS s(i)
      WHERE ts.split = 'train')
SELECT CAST(slot AS INTEGER) AS slot, count(DISTINCT x) AS distinct_values, count(DISTINCT x) <= 10 AS categorical
FROM v GROUP BY slot"""
