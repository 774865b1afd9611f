"""Spells, survival and the monthly panel against plain walks over small histories."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenure import schemas
from tenure.operators import history as H
from tenure.plans import membership_reports as R
from tenure.sources import feature_folder

DAY_0 = dt.date(2016, 1, 1)


def text(day: int) -> str:
    return (DAY_0 + dt.timedelta(days=day)).strftime("%Y%m%d")


def payments(rows):
    """Made-up transactions from (member, day, days until expiry, cancelled)."""
    return [(m, 41, 30, 100, 100, 1, text(day), text(day + length), cancel) for m, day, length, cancel in rows]


def plain_spells(rows):
    last = max((day for _, day, length, cancel in rows if not cancel and length >= 0), default=0)
    spells = []
    for member in sorted({row[0] for row in rows}):
        own = sorted((day, day + length) for m, day, length, cancel in rows if m == member and not cancel and length >= 0)
        for at, (day, expiry) in enumerate(own):
            if at and day <= spells[-1][2] + 30:
                spells[-1][2] = max(spells[-1][2], expiry)
            else:
                spells.append([member, day, expiry])
    return sorted((m, first, until, until + 30 <= last) for m, first, until in spells)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 200), st.integers(-3, 60), st.integers(0, 1)), max_size=12))
def test_spells_and_survival_match_a_plain_walk(spark, rows):
    tx = spark.createDataFrame(payments(rows + rows[:2]), schemas.TRANSACTIONS)
    spells = R.membership_spells(tx)
    want = plain_spells(rows)
    got = sorted((r.msno, (r.first_day - DAY_0).days, (r.last_day - DAY_0).days, r.ended) for r in spells.collect())
    assert got == want
    ended = Counter(until - first for _, first, until, done in want if done)
    survival, curve = 1.0, []
    for days in sorted(ended):
        at_risk = sum(until - first >= days for _, first, until, _ in want)
        survival *= 1 - ended[days] / at_risk
        curve.append((days, at_risk, ended[days], pytest.approx(survival)))
    assert sorted(tuple(r) for r in R.survival_curve(spells).collect()) == curve


def test_later_rows_never_change_what_was_known_before_a_month(spark, sf001):
    tx, logs = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("transactions", "user_logs"))
    known = ["msno", "month", "expire_date", "is_auto_renew", "is_cancel", "payment_plan_days", "transactions", "log_rows", "total_secs"]
    whole = R.expiry_panel(tx, logs).where("month <= '2016-12-01'").select(known)
    early = R.expiry_panel(tx.where("transaction_date <= '20170131'"), logs.where("date <= '20161231'")).select(known)
    def rounded(rows):
        return sorted((*row[:-1], round(row[-1], 3)) for row in rows.collect())

    assert rounded(early) == rounded(whole)


def test_a_member_is_active_again_after_a_later_payment(spark):
    rows = [("a", 0, 40, 0), ("a", 35, 0, 1), ("a", 95, 40, 0), ("b", 5, 10, 0)]
    got = R.retention(spark.createDataFrame(payments(rows), schemas.TRANSACTIONS)).orderBy("months_since").collect()
    assert [(r.months_since, r.members, r.active) for r in got] == [(0, 2, 1), (1, 2, 0), (2, 2, 0), (3, 2, 1)]


def test_reports_of_empty_tables_are_empty(spark):
    tx, logs = (spark.createDataFrame([], schema) for schema in (schemas.TRANSACTIONS, schemas.USER_LOGS))
    assert R.expiry_panel(tx, logs).count() == R.retention(tx).count() == R.membership_spells(tx).count() == 0
    assert R.listening_by_day_left(spark.createDataFrame([], schemas.TRAIN), tx, logs).count() == 0


def test_interval_folder_keeps_ids_as_they_are(spark, tmp_path):
    ids = ["a", " a", "a ", "", 'q"', "b\\", "c,d"]
    rows = [(m, *payments([("x", day, 30, 0)])[0][1:]) for m in ids for day in (0, 20)]
    intervals = H.interval_features(spark.createDataFrame(rows, schemas.TRANSACTIONS))
    feature_folder.write_interval_folder(intervals, f"{tmp_path}/folder")
    back = feature_folder.read_interval_folder(spark, f"{tmp_path}/folder")
    assert sorted(r.msno if r.msno is not None else "null" for r in back.collect()) == sorted(ids)
