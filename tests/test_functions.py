"""Column functions and small operators on edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tenure import schemas
from tenure.functions.dates import parse_ymd
from tenure.functions.encoding import one_hot, recode_channel
from tenure.operators import metrics as M
from tenure.operators import profile as P
from tenure.operators import sampling as S


def test_recode_channel_falls_back_to_slot_7(spark):
    df = spark.createDataFrame([(9,), (10,), (11,), (-1,), (None,)], "c int")
    assert [r[0] for r in df.select(recode_channel("c")).collect()] == [0, 6, 7, 7, 7]


def test_one_hot_out_of_range_is_all_zero(spark):
    df = spark.createDataFrame([(1,), (22,), (23,), (0,), (None,)], "city int")
    rows = [r[0] for r in df.select(one_hot(F.col("city") - 1, 22)).collect()]
    assert rows[0][0] == 1.0 and sum(rows[0]) == 1.0
    assert rows[1][21] == 1.0 and sum(rows[1]) == 1.0
    assert sum(rows[2]) == sum(rows[3]) == sum(rows[4]) == 0.0
    assert all(len(r) == 22 for r in rows)


def test_valid_age_filter_bounds(spark):
    df = spark.createDataFrame([("a", a) for a in (-1, 0, 2, 3, 120, 121)] + [("n", None)], "msno string, bd int")
    assert sorted(r.bd for r in P.valid_age_members(df).collect()) == [3, 120]


def _members(spark, genders):
    # made-up members differing only in the stated gender
    rows = [(f"m{i}", 1, 30, g, 7, "20150101") for i, g in enumerate(genders)]
    return spark.createDataFrame(rows, schemas.MEMBERS)


def test_gender_counts_are_exact_and_add_up(spark):
    m = _members(spark, ["male", "female", "", "Male", None, " female"])
    prof = {r.metric: r.value for r in P.member_profile(m).collect()}
    assert (prof["male"], prof["female"], prof["unknown_gender"]) == (1, 1, 4)
    assert prof["valid_age_members"] + prof["invalid_age_members"] == prof["member_rows"]


def test_segment_filter_is_case_and_space_sensitive(spark):
    m = _members(spark, ["female", "FEMALE", " female", "female ", None])
    assert P.segment_filter(m, "gender", "female").count() == 1


def test_constant_slot_standardises_to_zero(spark):
    df = spark.createDataFrame(
        [("a", 1.0, [5.0, 1.0]), ("b", 0.0, [5.0, 2.0]), ("c", 0.0, [5.0, 3.0])],
        "msno string, label double, features array<double>",
    )
    out = {r.msno: r.features for r in S.standardize(df, width=2).collect()}
    assert [out[k][0] for k in "abc"] == [0.0, 0.0, 0.0]
    assert [out[k][1] for k in "abc"] == [-1.0, 0.0, 1.0]


def test_auc_and_margin_error_on_four_points(spark):
    scored = spark.createDataFrame([(2, 1), (0, 1), (0, 0), (-1, 0)], "margin int, is_churn int")
    assert M.area_under_roc(spark, scored).first().auc == 0.875
    assert M.margin_error(scored).first().error == 0.25


def test_auc_is_null_for_one_class(spark):
    scored = spark.createDataFrame([(2, 1), (0, 1)], "margin int, is_churn int")
    row = M.area_under_roc(spark, scored).first()
    assert row.auc is None and row.churners == 2


def test_error_by_class_reports_empty_groups(spark):
    scored = spark.createDataFrame([(1.0, 1), (0.0, 1)], "predicted double, is_churn int")
    rows = {r.group_name: r for r in M.error_by_class(scored).collect()}
    assert rows["all"].error == 0.5 and rows["stayers"].rows == 0 and rows["stayers"].error is None


def test_only_whole_real_dates_are_parsed(spark):
    from datetime import date

    # made-up texts, most of them damaged dates
    texts = ["20160229", "20170229", "2017010", "2017010 ", "2017011T", "201701-1", "+2017011", " 2017011", "20170101\n", "２0170101", "", None]
    parsed = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").select(parse_ymd("d")).collect()]
    assert parsed == [date(2016, 2, 29)] + [None] * (len(texts) - 1)
