"""Downsampling, standardisation and splitting properties."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tenure.operators import sampling as S
from tenure.plans import feature_jobs


def _frame(spark, n=400):
    # made-up members with a label on every fifth one
    rows = [(f"member-{i:05d}", float(i % 5 == 0), [float(i % 7), float(i), 3.0]) for i in range(n)]
    return spark.createDataFrame(rows, "msno string, label double, features array<double>")


def test_downsampling_keeps_every_churner_and_is_stable(spark):
    df = _frame(spark)
    kept = S.downsample_majority(df, 0.07)
    assert kept.where("label = 1").count() == df.where("label = 1").count()
    other = S.downsample_majority(df.repartition(5, "features"), 0.07)
    assert kept.exceptAll(other).count() == 0 and other.exceptAll(kept).count() == 0
    stayers = kept.where("label = 0").count()
    assert 0 < stayers < 0.2 * df.where("label = 0").count()


def test_split_is_disjoint_complete_and_stable(spark):
    df = S.assign_split(_frame(spark))
    assert df.count() == 400
    assert set(r.split for r in df.select("split").distinct().collect()) == {"train", "test"}
    again = S.assign_split(_frame(spark).repartition(3))
    assert df.exceptAll(again).count() == 0
    share = df.where("split = 'train'").count() / 400
    assert 0.6 < share < 0.8


def test_standardised_slots_have_mean_zero_and_unit_deviation(spark):
    out = S.standardize(_frame(spark), width=3)
    stats = out.select(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(3)],
        *[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(3)],
    ).first()
    for i in (0, 1):
        assert math.isclose(stats[f"m{i}"], 0.0, abs_tol=1e-9)
        assert math.isclose(stats[f"s{i}"], 1.0, rel_tol=1e-9)
    assert stats["m2"] == 0.0 and stats["s2"] == 0.0


def test_class_balance_laws(spark, sf001):
    rows = feature_jobs.class_balance(spark, sf001).collect()
    n = {(r.stage, r.label): r.rows for r in rows}
    assert n[("train", None)] + n[("test", None)] == n[("sampled", None)]
    assert n[("sampled", 1.0)] == n[("joined", 1.0)]


def test_feature_vectors_have_105_slots(spark, sf001):
    ft = feature_jobs.build_feature_table(spark, sf001)
    assert ft.where(F.size("features") != 105).count() == 0
    assert ft.count() == ft.select("msno").distinct().count()


def test_training_set_standardises_every_slot_of_a_wider_vector(spark):
    df = _frame(spark).withColumn("features", F.concat("features", F.array(F.col("features")[1] * 2)))
    ts = S.training_set(df, rate=1.0, width=4)
    stats = ts.select(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(4)]).first()
    assert all(math.isclose(stats[f"m{i}"], 0.0, abs_tol=1e-9) for i in range(4))
    assert ts.where(F.size("features") != 4).count() == 0


def test_feature_table_does_not_depend_on_partitioning(spark, sf001):
    from tenure.operators import features as X
    from tenure.operators import history as H
    from tenure.operators import usage as U
    from tenure.sources import tables

    def build(parts):
        tx = tables.transactions(spark, sf001).repartition(parts)
        logs = tables.user_logs(spark, sf001).repartition(parts)
        return X.churn_feature_table(
            tables.labels(spark, sf001).repartition(parts),
            tables.members(spark, sf001).repartition(parts),
            H.history_features(tx),
            U.usage_totals(logs),
        )

    a = {r.msno: r for r in build(1).collect()}
    b = {r.msno: r for r in build(7).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].label == b[k].label
        assert all(math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9) for x, y in zip(a[k].features, b[k].features))


def test_natural_test_split(spark):
    rows = [(f"m{i}", float(i % 10 == 0), [float(i)]) for i in range(400)]
    df = spark.createDataFrame(rows, "msno string, label double, features array<double>")
    everyone = {(r.msno, r.split) for r in S.assign_split(df).collect()}
    usual = {(r.msno, r.split) for r in S.training_set(df, width=1).collect()}
    natural = {(r.msno, r.split) for r in S.training_set(df, width=1, balance="train").collect()}
    assert {r for r in natural if r[1] == "test"} == {r for r in everyone if r[1] == "test"}
    assert {r for r in natural if r[1] == "train"} == {r for r in usual if r[1] == "train"}
    assert len(usual) < len(natural) < len(everyone)


def test_spread_slots_can_hold_the_root_of_the_mean(spark, sf001):
    from tenure.operators import features as X
    from tenure.operators import history as H
    from tenure.operators import usage as U
    from tenure.sources import tables

    table = X.churn_feature_table(
        tables.labels(spark, sf001),
        tables.members(spark, sf001),
        H.history_features(tables.transactions(spark, sf001)),
        U.usage_totals(tables.user_logs(spark, sf001)),
        spread="sqrt_mean",
    )
    found = [r.features[89:98] for r in table.collect()]
    assert any(f[1] > 0 for f in found)
    assert all(math.isclose(f[i + 2], math.sqrt(f[i + 1])) for f in found for i in (0, 3, 6))
