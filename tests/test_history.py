"""Transaction histories, checked against hand-worked examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tenure.operators import history as H

import worked_histories


def _summaries(spark):
    rows = H.interval_features(worked_histories.transactions(spark)).collect()
    return {r["msno"]: r for r in rows}


def test_interval_summaries_match_worked_examples(spark):
    got = _summaries(spark)
    assert set(got) == {"A", "B", "C", "D", "E"}
    for msno, row in got.items():
        for series in ("renewal", "suspension", "early_renewal"):
            want = worked_histories.EXPECTED_SUMMARIES.get((msno, series), (0, 0, 0, 0))
            have = tuple(row[f"{series}_{s}"] for s in ("last", "mean", "spread", "std"))
            assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(have, want)), (msno, series, have)


def test_early_renewal_keeps_anchor_when_skipping(spark):
    rows = H.early_renewal_days(worked_histories.transactions(spark)).where("msno = 'A'").orderBy("seq").collect()
    assert [(r.seq, r.days_left) for r in rows] == [(1, 2), (2, 4)]


def test_renewal_gaps_list(spark):
    rows = H.renewal_gaps(worked_histories.transactions(spark)).orderBy("msno", "seq").collect()
    assert [(r.msno, r.seq, r.gap_days) for r in rows] == [
        ("A", 1, 28), ("A", 2, 31), ("A", 3, 31), ("C", 1, 30), ("D", 1, 0), ("E", 1, 31),
    ]


def test_suspension_gaps_start_from_newest_row(spark):
    rows = H.suspension_gaps(worked_histories.transactions(spark)).orderBy("msno", "seq").collect()
    assert [(r.msno, r.seq, r.gap_days) for r in rows] == [("A", 1, 19), ("A", 2, 101)]


def test_history_order_drops_unreal_dates_and_numbers_rows(spark):
    rows = H.order_history(worked_histories.transactions(spark)).where("msno = 'E'").orderBy("rn").collect()
    assert [str(r.transaction_date) for r in rows] == ["2017-01-20", "2016-12-20"]
    assert [r.rn for r in rows] == [1, 2]


def test_latest_transaction_prefers_later_expiry_on_same_day(spark):
    row = H.latest_transaction(worked_histories.transactions(spark)).where("msno = 'D'").first()
    assert str(row.membership_expire_date) == "2017-03-11"


def test_latest_transaction_puts_unparseable_expiry_last(spark):
    rows = [("X", "20170101", "20170231", 1, 0), ("X", "20170101", "20170131", 0, 1)]
    row = H.latest_transaction(worked_histories.transactions(spark, rows)).first()
    assert str(row.membership_expire_date) == "2017-01-31"


def test_latest_agrees_with_rank_one(spark):
    tx = worked_histories.transactions(spark)
    a = H.latest_transaction(tx)
    b = H.order_history(tx).where("rn = 1").select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_suspension_length_counts_positive_lapses(spark):
    row = H.suspension_length(worked_histories.transactions(spark)).where("msno = 'A'").first()
    assert (row.lapses, row.mean_lapse_days) == (1, 1.0)


def test_results_do_not_depend_on_partitioning(spark):
    tx = worked_histories.transactions(spark)
    a = H.interval_features(tx.repartition(1))
    b = H.interval_features(tx.repartition(7, "is_cancel"))
    assert a.exceptAll(b).count() == 0


@pytest.mark.parametrize(
    "pair,expected",
    [(("20160301", "20160228"), 2), (("20170231", "20170101"), None), (("2017023", "20170101"), None)],
)
def test_days_between_is_calendar_days(spark, pair, expected):
    from tenure.functions.dates import days_between, parse_ymd

    df = spark.createDataFrame([pair], "a string, b string")
    got = df.select(days_between(parse_ymd("a"), parse_ymd("b")).alias("d")).first().d
    assert got == expected


def test_membership_span_keeps_every_row(spark):
    tx = worked_histories.transactions(spark)
    out = H.membership_span_days(tx)
    assert out.count() == tx.count()
    # only 20170231 is unreal; the 19700101 placeholder is a real date
    assert out.where(F.col("span_days").isNull()).count() == 1
