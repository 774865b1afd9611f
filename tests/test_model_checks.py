"""Models on unbalanced members, on the next month, and saved with their scaler."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tenure.operators import sampling as S
from tenure.plans import model_checks as K
from tenure.schemas import FEATURE_WIDTH


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up members: those with a high first slot churn."""
    draw = random.Random(5)
    rows = []
    for number in range(1200):
        churn = draw.random() < 0.2
        slots = [draw.gauss(50 + 30 * churn, 5), draw.random()] + [0.0] * (FEATURE_WIDTH - 2)
        rows.append((f"member {number}", float(churn), slots))
    return spark.createDataFrame(rows, "msno string, label double, features array<double>").cache()


def test_scaler_sees_kept_train_rows_only(spark, vectors):
    split = K.NaturalRateSplit(vectors)
    kept = S.downsample_majority(S.assign_split(vectors).where("split = 'train'"))
    first = [row.features[0] for row in kept.collect()]
    assert split.means[0] == pytest.approx(sum(first) / len(first))
    assert split.train.count() == len(first)
    assert split.test.count() == S.assign_split(vectors).where("split = 'test'").count()
    split.release()


@pytest.mark.parametrize("name", K.MODELS)
def test_models_find_planted_churners_at_the_true_rate(vectors, name):
    split = K.NaturalRateSplit(vectors)
    found = K.quality(K.fit_scorer(name, split.train)(split.test))
    assert found["auc"] > 0.95 and found["recall"] > 0.9
    split.release()


def test_saved_model_scores_raw_vectors_like_the_scaled_ones(spark, vectors, tmp_path):
    K.save_scoring_model(vectors, f"{tmp_path}/model")
    scored = K.with_rank(K.score_members(f"{tmp_path}/model", vectors.drop("label")))
    rows = {r.msno: r for r in scored.collect()}
    labels = {r.msno: r.label for r in vectors.collect()}
    assert sum(rows[m].predicted == labels[m] for m in labels) > 0.9 * len(labels)
    for row in list(rows.values())[:50]:
        assert row["rank"] == 1 + sum(other.probability > row.probability for other in rows.values())


def test_deciles_follow_the_order_of_scores(spark):
    draw = random.Random(3)
    rows = [(f"m{n}", float(draw.random() < 0.3), draw.choice([0.1, 0.5, 0.8])) for n in range(93)]
    deciles = K.score_deciles(spark, spark.createDataFrame(rows, "msno string, label double, score double").repartition(5))
    ordered = sorted(rows, key=lambda row: (-row[2], row[0]))
    churners, captured = sum(row[1] for row in rows), 0
    for row in deciles.orderBy("decile").collect():
        own = [r for i, r in enumerate(ordered) if 10 * i // len(rows) + 1 == row.decile]
        captured += sum(r[1] for r in own)
        assert (row.members, row.churners) == (len(own), sum(r[1] for r in own))
        assert row.captured == pytest.approx(captured / churners)
        assert row.expected_rate == pytest.approx(sum(0.07 * p / (0.07 * p + 1 - p) for _, _, p in own) / len(own))


def test_vectors_as_of_a_day_ignore_later_rows(spark, sf001, tmp_path):
    """The same vectors come from tables that end on that day."""
    cutoff = K.CUTOFFS["train"]
    for name in ("members", "train", "transactions", "user_logs"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        day = {"transactions": "transaction_date", "user_logs": "date"}.get(name)
        (table.where(F.col(day) <= cutoff.strftime("%Y%m%d")) if day else table).write.parquet(f"{tmp_path}/{name}.parquet")
    ended = K.features_as_of(spark, "train", cutoff, str(tmp_path)).orderBy("msno").collect()
    assert ended == K.features_as_of(spark, "train", cutoff, sf001).orderBy("msno").collect()
    assert ended


def test_both_periods_are_reported_for_each_model(spark, sf001):
    rows = K.out_of_time_model_check(spark, sf001).collect()
    assert {(r.model, r.period) for r in rows} == {(m, p) for m in K.MODELS for p in ("same_month", "next_month")}
    for period in ("same_month", "next_month"):
        assert len({(r.rows, r.churners) for r in rows if r.period == period}) == 1


def test_every_unlabelled_member_with_a_history_and_logs_is_scored(spark, sf001):
    scores = K.churn_scoring_job(spark, sf001)
    read = {name: spark.read.parquet(f"{sf001}/{name}.parquet").select("msno").distinct() for name in ("members", "train", "transactions", "user_logs")}
    want = read["members"].join(read["train"], "msno", "left_anti").join(read["transactions"], "msno").join(read["user_logs"], "msno")
    assert scores.select("msno").exceptAll(want).count() == want.exceptAll(scores.select("msno")).count() == 0
    assert scores.where("probability < 0 or probability > 1").count() == 0
