"""Churn models on a training set built by the test with a planted label.

The rows are made up: slot 76 (the cancel flag) decides the label, the other
slots are noise, so any wired-up model must beat the majority class.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenure.models import churn_models as CM
from tenure.models.tree_rules import leaf_rules, real_values
from tenure.operators import metrics as M
from tenure.operators.sampling import apply_standardization, slot_moments


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(11)
    rows = []
    for i in range(240):
        churn = 1.0 if i % 3 == 0 else 0.0
        features = [rng.gauss(0, 1) for _ in range(105)]
        features[76] = (1.5 if churn else -0.5) + rng.gauss(0, 0.2)
        features[0] = float(i % 2)
        rows.append((f"member-{i:04d}", churn, "train" if i % 4 else "test", features))
    df = spark.createDataFrame(rows, "msno string, label double, split string, features array<double>")
    return CM.with_vectors(df).cache()


def _accuracy(scored):
    return scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]


def test_decision_tree_beats_majority_and_decodes_labels(planted):
    model = CM.fit_decision_tree(CM.train_rows(planted))
    scored = model.transform(CM.test_rows(planted))
    assert set(r.predicted for r in scored.select("predicted").distinct().collect()) <= {0.0, 1.0}
    assert _accuracy(scored) > 0.9
    assert model.labels[0] == "0.0"


def test_random_forest_beats_majority(planted):
    # each split sees a random subset of about ten slots, mostly noise, so
    # the forest is held to a clear margin over the majority class (2/3)
    model = CM.fit_random_forest(CM.train_rows(planted))
    assert _accuracy(model.transform(CM.test_rows(planted))) > 2 / 3 + 0.1


def test_linear_svm_margins_rank_churners_first(planted):
    model = CM.fit_linear_svm(CM.train_rows(planted))
    assert model.getFitIntercept() is False and model.intercept == 0.0
    scored = CM.svm_margins(model, CM.test_rows(planted))
    assert M.exact_auc(scored, "margin", "label") > 0.95


def test_logistic_regression_and_boosting(planted):
    lr = CM.logistic_scores(CM.fit_logistic_regression(CM.train_rows(planted)), CM.test_rows(planted))
    assert _accuracy(lr) > 0.9
    gbt = CM.gbt_scores(CM.fit_gradient_boosting(CM.train_rows(planted)), CM.test_rows(planted))
    assert _accuracy(gbt) > 0.9


def test_leaf_rules_cover_every_training_row(planted):
    train = CM.train_rows(planted)
    model = CM.fit_decision_tree(train, leaf_col="leaf")
    rules = leaf_rules(model.classifier.toDebugString)
    assert len(rules) == model.classifier.numNodes // 2 + 1
    assert all("slot" in rule for _, rule in rules)
    counts = model.transform(train).groupBy("leaf").count().collect()
    assert sum(r["count"] for r in counts) == train.count()
    assert {int(r.leaf) for r in counts} <= {i for i, _ in rules}


def test_leaf_rules_parse_a_known_tree():
    text = "\n".join([
        "DecisionTreeClassificationModel: depth=2, numNodes=5",
        "  If (feature 76 <= 0.5)",
        "   If (feature 3 in {0.0,1.0})",
        "    Predict: 0.0",
        "   Else (feature 3 not in {0.0,1.0})",
        "    Predict: 1.0",
        "  Else (feature 76 > 0.5)",
        "   Predict: 1.0",
    ])
    assert leaf_rules(text) == [
        (0, "slot 76 <= 0.5 AND slot 3 in {0.0,1.0}"),
        (1, "slot 76 <= 0.5 AND slot 3 not in {0.0,1.0}"),
        (2, "slot 76 > 0.5"),
    ]


def test_pca_projections_are_uncorrelated_on_train(planted):
    from pyspark.ml.functions import vector_to_array

    model = CM.fit_pca(CM.train_rows(planted), 3)
    proj = model.transform(CM.train_rows(planted)).select(vector_to_array("pca_vec").alias("p"))
    c = proj.agg(F.corr(F.col("p")[0], F.col("p")[1]), F.corr(F.col("p")[1], F.col("p")[2])).first()
    assert abs(c[0]) < 1e-6 and abs(c[1]) < 1e-6


def test_slot_names_follow_the_layout():
    from tenure.operators.features import slot_names

    names = slot_names(126)
    assert len(names) == 126 and len(set(names)) == 126
    assert names[0] == "city_1" and names[22] == "bd" and names[23] == "channel_9"
    assert names[31] == "payment_method_1" and names[76] == "is_cancel" and names[77] == "month_1"
    assert names[89] == "renewal_last" and names[98] == "total_secs" and names[104] == "zero_5"
    assert names[105] == "avg_25" and names[125] == "trend_secs"


def test_leaf_rules_name_slots():
    text = "\n".join(["M", "  If (feature 76 <= 0.5)", "   Predict: 0.0", "  Else (feature 76 > 0.5)", "   Predict: 1.0"])
    from tenure.operators.features import slot_names

    assert leaf_rules(text, slot_names(105))[1] == (1, "slot 76 (is_cancel) > 0.5")


def test_leaf_rules_show_raw_values():
    text = "\n".join([
        "M",
        "  If (feature 0 in {0.0,2.0})",
        "   Predict: 0.0",
        "  Else (feature 0 not in {0.0,2.0})",
        "   If (feature 1 <= -0.5)",
        "    Predict: 1.0",
        "   Else (feature 1 > -0.5)",
        "    Predict: 0.0",
    ])
    rewrite = real_values({0: {-1.0: 0, 1.0: 1}}, [100.0, 30.0], [49.0, 10.0])
    assert leaf_rules(text, ["price", "days"], rewrite) == [
        (0, "slot 0 (price) in {51, unseen}"),
        (1, "slot 0 (price) not in {51, unseen} AND slot 1 (days) <= 25"),
        (2, "slot 0 (price) not in {51, unseen} AND slot 1 (days) > 25"),
    ]


def test_rewritten_rules_select_the_rows_of_their_leaves(spark):
    """Rules read as conditions on raw values pick exactly the rows of each leaf."""
    rng = np.random.default_rng(3)
    raw = np.column_stack([rng.choice([30.0, 90.0, 180.0], 600), rng.normal(50, 20, 600).round(1)])
    labels = ((raw[:, 0] == 90) ^ (raw[:, 1] > 60)).astype(float)
    rows = spark.createDataFrame([(i, float(y), x.tolist()) for i, (y, x) in enumerate(zip(labels, raw, strict=True))], "id int, label double, features array<double>")
    means, stds = slot_moments(rows, 2)
    scaled = CM.with_vectors(apply_standardization(rows, means, stds)).cache()
    model = CM.fit_decision_tree(scaled, leaf_col="leaf")
    leaf_of = {r.id: int(r.leaf) for r in model.transform(scaled).select("id", "leaf").collect()}
    for leaf, rule in leaf_rules(model.classifier.toDebugString, None, real_values(model.category_indices(), means, stds)):
        chosen = np.ones(len(raw), bool)
        for condition in rule.split(" AND "):
            _, slot, sign, values = condition.replace("not in", "not_in").split(" ", 3)
            x = raw[:, int(slot)]
            if sign in ("<=", ">"):
                met = (x <= float(values)) if sign == "<=" else (x > float(values))
            else:
                listed = np.isin(x, [float(v) for v in values.strip("{}").split(", ") if v != "unseen"])
                met = listed if sign == "in" else ~listed
            chosen &= met
        assert {i for i, place in leaf_of.items() if place == leaf} == set(np.flatnonzero(chosen).tolist())
    scaled.unpersist()
