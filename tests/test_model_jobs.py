"""The model jobs as they are run: over a table folder, from raw rows to report."""

from __future__ import annotations

import pytest

from tenure import schemas
from tenure.models import churn_models as CM
from tenure.operators import usage
from tenure.plans import feature_jobs, modeling


@pytest.fixture(scope="module")
def split_sizes(spark, sf001):
    sizes = {r["split"]: r["count"] for r in feature_jobs.churn_training_set(spark, sf001).groupBy("split").count().collect()}
    return {split: sizes.get(split, 0) for split in ("train", "test")}


@pytest.mark.parametrize(
    "job", [modeling.decision_tree_churn_model, modeling.random_forest_churn_model, modeling.gradient_boosted_churn_model]
)
def test_tree_jobs_report_both_splits(spark, sf001, split_sizes, job):
    report = job(spark, sf001).collect()
    assert {r["split"]: r["rows"] for r in report} == split_sizes
    assert all(r["error"] is None if not r["rows"] else 0 <= r["error"] <= 1 for r in report)


def test_logistic_regression_reports_both_splits(spark, sf001, split_sizes):
    assert {r["split"]: r["rows"] for r in modeling.logistic_regression_churn_model(spark, sf001).collect()} == split_sizes


def test_depth_search_chooses_the_smallest_best_depth(spark, sf001):
    rows = modeling.tree_depth_search(spark, sf001, depths=(2, 4)).collect()
    assert [r["max_depth"] for r in rows] == [2, 4]
    best = min(rows, key=lambda r: (r["mean_error"], r["max_depth"]))
    assert [r["chosen"] for r in rows] == [r is best for r in rows]


def test_leaf_rows_add_up_to_the_train_split(spark, sf001, split_sizes):
    assert sum(r["rows"] for r in modeling.tree_leaf_rules(spark, sf001).collect()) == split_sizes["train"]


def test_margins_and_predictions_cover_the_test_split(spark, sf001, split_sizes):
    predicted = modeling.churn_predictions(spark, sf001).collect()
    assert len(predicted) == len({r["msno"] for r in predicted}) == split_sizes["test"]
    assert all(r["predicted"] in (0.0, 1.0) for r in predicted)
    assert modeling.svm_margin_scores(spark, sf001).count() == split_sizes["test"]


@pytest.mark.parametrize("labels", [(0.0, 1.0), (1.0, 1.0), (0.0, 0.0)])
def test_trees_have_two_classes_whatever_labels_occur(spark, labels):
    rows = [(labels[i % 2], [float(i % 7), float(i % 2)]) for i in range(40)]
    train = CM.with_vectors(spark.createDataFrame(rows, "label double, features array<double>"))
    model = CM.fit_decision_tree(train, max_depth=2)
    assert model.classifier.numClasses == 2
    assert model.transform(train).where("predicted != label").count() == 0


def test_an_empty_split_keeps_its_row(spark):
    from tenure.operators.metrics import split_errors

    scored = spark.createDataFrame([("train", 1.0, 1.0), ("train", 0.0, 1.0)], "split string, predicted double, label double")
    assert {r["split"]: (r["rows"], r["error"]) for r in split_errors(scored).collect()} == {"train": (2, 0.5), "test": (0, None)}


def test_model_report_has_a_row_for_each_model(spark, sf001, split_sizes):
    report = {r["model"]: r for r in modeling.churn_model_report(spark, sf001).collect()}
    assert set(report) == set(modeling.MODEL_NAMES)
    assert {(r["train_rows"], r["test_rows"]) for r in report.values()} == {(split_sizes["train"], split_sizes["test"])}
    assert all(r["accuracy"] is None or 0 <= r["accuracy"] <= 1 for r in report.values())


def test_comparison_covers_models_and_feature_sets(spark, sf001, split_sizes):
    rows = modeling.model_comparison(spark, sf001).collect()
    assert {(r["model"], r["feature_set"]) for r in rows} == {(m, f) for m in modeling.MODEL_NAMES for f in modeling.FEATURE_SETS}
    assert len(rows) == 6 and {r["test_rows"] for r in rows} == {split_sizes["test"]}


def test_projections_cover_the_training_set(spark, sf001, split_sizes):
    rows = modeling.pca_features(spark, sf001, k=3).collect()
    assert len(rows) == sum(split_sizes.values()) and all(len(r["pca"]) == 3 for r in rows)


def test_listening_slots_are_built_from_the_logs_of_labelled_members(spark, tmp_path, monkeypatch):
    ids = [f"m{i}" for i in range(400)]
    tables = {
        "members": (schemas.MEMBERS, [(m, 1, 30, "male", 7, "20150101") for m in ids]),
        "transactions": (schemas.TRANSACTIONS, [(m, 41, 30, 99, 99, 1, "20170101", "20170201", 0) for m in ids]),
        "user_logs": (schemas.USER_LOGS, [(m, f"2017010{d}", d, 0, 0, 0, 1, 1, 60.0) for m in ids for d in (1, 2, 3)]),
        "train": (schemas.TRAIN, [("m7", 1), ("m8", 0)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    summarised = []
    for step in ("recent_days", "usage_trends"):
        run = getattr(usage, step)
        monkeypatch.setattr(usage, step, lambda logs, *args, run=run: summarised.append(logs) or run(logs, *args))
    vectors = {r["msno"]: r["features"] for r in feature_jobs.usage_feature_table(spark, str(tmp_path)).collect()}
    assert set(vectors) == {"m7", "m8"}
    assert all((v[105], v[119]) == (2.0, pytest.approx(1.0)) for v in vectors.values())
    assert len(summarised) == 2
    for logs in summarised:
        assert logs.where("msno in ('m7', 'm8')").count() == 6
        assert logs.count() < 30
