"""Fit, score and evaluate the churn classifiers with Spark ML.

Training data is the persisted training set: ``label`` (0.0/1.0), ``split``
and a 105-slot ``features`` array, turned into an ML vector here. Every model
is fitted on the 'train' split only; scaling and indexing are never fitted on
test rows. Trees see labels indexed most frequent first (ties broken by the
label's text) and predictions decoded back to 0.0/1.0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, PCA, StringIndexerModel, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
TREE_DEPTH = 5
TREE_BINS = 32
TREE_MAX_CATEGORIES = 10
FOREST_TREES = 10
FOREST_MAX_CATEGORIES = 4
SVM_ITERATIONS = 200
SVM_REG = 0.01


ROWS_PER_FIT_PARTITION = 100_000


def with_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Turn the ``features`` array into an ML vector column ``vec``."""
    return df.withColumn("vec", array_to_vector(features))


def fitting_frame(df: DataFrame, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> DataFrame:
    """Repartition a modelling frame by its row count and cache it.

    Iterative fits run one Spark job per optimiser step, so a frame split into
    more partitions than its size warrants pays scheduling cost on every step;
    about 100k vectors (roughly 100 MB) per partition keeps tasks busy at any
    scale.
    """
    import math

    parts = max(1, math.ceil(df.count() / rows_per_partition))
    return df.repartition(parts).cache()


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def test_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "test")


def fit_label_indexer(train: DataFrame) -> StringIndexerModel:
    """Label -> index, most frequent first; equal counts go by label text.

    Both labels get an index even if the rows hold one only, so that trees are
    always fitted as two-class models.
    """
    counts = {str(row["label"]): row["count"] for row in train.groupBy("label").count().collect()}
    labels = sorted(("0.0", "1.0"), key=lambda label: (-counts.get(label, 0), label))
    return StringIndexerModel.from_labels(labels, inputCol="label", outputCol="indexedLabel")


@dataclass
class TreeModel:
    """A fitted tree pipeline and the label order it decodes with."""

    pipeline: PipelineModel
    labels: list[str]

    @property
    def classifier(self):
        return self.pipeline.stages[2]

    def category_indices(self) -> dict[int, dict[float, int]]:
        """The index of each value of the slots that the tree treats as categorical."""
        return {int(slot): dict(values) for slot, values in self.pipeline.stages[1].categoryMaps.items()}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` (decoded 0.0/1.0) and ``probability_churn``."""
        out = self.pipeline.transform(df)
        prob = vector_to_array("probability")
        return out.withColumns({
            "probability_churn": prob[self.labels.index("1.0")],
            "probability_stay": prob[self.labels.index("0.0")],
            "predicted": F.col("predictedLabel").cast("double"),
        })


def fit_tree_pipeline(
    train: DataFrame,
    classifier,
    max_categories: int,
) -> TreeModel:
    """Index labels and categorical slots, fit ``classifier``, decode labels."""
    label_indexer = fit_label_indexer(train)
    feature_indexer = VectorIndexer(
        inputCol="vec", outputCol="indexedFeatures", maxCategories=max_categories, handleInvalid="keep"
    )
    classifier.setLabelCol("indexedLabel").setFeaturesCol("indexedFeatures")
    decode = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=label_indexer.labels)
    pipe = Pipeline(stages=[label_indexer, feature_indexer, classifier, decode])
    return TreeModel(pipe.fit(train), list(label_indexer.labels))


def decision_tree(max_depth: int = TREE_DEPTH, leaf_col: str | None = None) -> DecisionTreeClassifier:
    dt = DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", maxBins=TREE_BINS, seed=SEED)
    if leaf_col:
        dt.setLeafCol(leaf_col)
    return dt


def fit_decision_tree(train: DataFrame, max_depth: int = TREE_DEPTH, leaf_col: str | None = None) -> TreeModel:
    return fit_tree_pipeline(train, decision_tree(max_depth, leaf_col), TREE_MAX_CATEGORIES)


def fit_random_forest(train: DataFrame, num_trees: int = FOREST_TREES) -> TreeModel:
    rf = RandomForestClassifier(
        numTrees=num_trees, maxDepth=TREE_DEPTH, impurity="gini", maxBins=TREE_BINS, seed=SEED
    )
    return fit_tree_pipeline(train, rf, FOREST_MAX_CATEGORIES)


def fit_linear_svm(train: DataFrame, max_iter: int = SVM_ITERATIONS, reg: float = SVM_REG) -> LinearSVCModel:
    """Hinge loss with an L2 penalty, no intercept, on the already scaled slots."""
    svm = LinearSVC(
        featuresCol="vec",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg,
        fitIntercept=False,
        standardization=False,
    )
    return svm.fit(train)


def svm_margins(model: LinearSVCModel, df: DataFrame) -> DataFrame:
    """Add ``margin``: weights times features (no intercept)."""
    return model.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])


def fit_logistic_regression(train: DataFrame, reg: float = 0.01, max_iter: int = 100):
    lr = LogisticRegression(featuresCol="vec", labelCol="label", regParam=reg, maxIter=max_iter)
    return lr.fit(train)


def logistic_scores(model, df: DataFrame) -> DataFrame:
    """Add ``probability_churn`` and ``predicted`` (churn when p >= 0.5)."""
    out = model.transform(df).withColumn("probability_churn", vector_to_array("probability")[1])
    return out.withColumn("predicted", (F.col("probability_churn") >= 0.5).cast("double"))


def fit_gradient_boosting(train: DataFrame, max_iter: int = 20, max_depth: int = 3):
    gbt = GBTClassifier(
        featuresCol="vec", labelCol="label", lossType="logistic", maxIter=max_iter, maxDepth=max_depth, seed=SEED
    )
    return gbt.fit(train)


def gbt_scores(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("predicted", F.col("prediction"))


def fit_pca(train: DataFrame, k: int = 10):
    return PCA(k=k, inputCol="vec", outputCol="pca_vec").fit(train)
