"""Approximate reports against exact values computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tenure.operators.usage import dated_logs
from tenure.plans import profile_reports, usage_reports
from tenure.sources import tables


def test_daily_listeners_within_five_percent(spark, odd_dir):
    got = {r.log_date: r for r in usage_reports.approx_daily_listeners(spark, odd_dir).collect()}
    exact = dated_logs(tables.user_logs(spark, odd_dir)).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("msno").alias("members")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        assert got[r.log_date].rows == r.rows
        assert abs(got[r.log_date].listeners - r.members) <= 0.05 * r.members


def test_distinct_members_within_two_percent(spark, odd_dir):
    got = {r.table_name: r for r in profile_reports.approx_distinct_members(spark, odd_dir).collect()}
    for name in ("members", "transactions", "user_logs", "train"):
        df = tables.read_raw(spark, odd_dir, name)
        assert got[name].rows == df.count()
        exact = df.select("msno").distinct().where(F.col("msno").isNotNull()).count()
        assert abs(got[name].distinct_ids - exact) <= 0.02 * exact


def test_usage_quantiles_rank_within_one_percent(spark, odd_dir):
    logs = tables.user_logs(spark, odd_dir)
    labels = tables.labels(spark, odd_dir)
    got = usage_reports.approx_usage_quantiles(spark, odd_dir).collect()
    groups = {
        "all": [r.total_secs for r in logs.select("total_secs").collect()],
        "churner": [r.total_secs for r in logs.join(labels.where("is_churn = 1"), "msno").select("total_secs").collect()],
        "stayer": [r.total_secs for r in logs.join(labels.where("is_churn = 0"), "msno").select("total_secs").collect()],
    }
    assert {(r.group_name, r.q) for r in got} == {(g, q) for g in groups for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(groups[r.group_name])
        n = len(values)
        target = r.q * n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, (r.group_name, r.q)
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_listener_shares(spark, odd_dir):
    got = usage_reports.heavy_listener_skew_report(spark, odd_dir).collect()
    logs = tables.user_logs(spark, odd_dir)
    total = logs.count()
    counts = sorted(((-r["count"], r.msno) for r in logs.groupBy("msno").count().collect()))[:10]
    assert [(r.msno, r.log_rows) for r in got] == [(m, -c) for c, m in counts]
    assert [r.rank for r in got] == list(range(1, 11))
    assert all(math.isclose(r.share, r.log_rows / total) for r in got)


def test_sampled_profile_is_close_to_the_full_mean(spark, sf001):
    row = usage_reports.sampled_usage_profile(spark, sf001).first()
    logs = tables.user_logs(spark, sf001)
    songs = F.col("num_25") + F.col("num_50") + F.col("num_75") + F.col("num_985") + F.col("num_100")
    full = logs.agg(F.avg(songs).alias("songs"), F.count(F.lit(1)).alias("n")).first()
    assert 0.005 * full.n < row.sampled_rows < 0.02 * full.n
    assert abs(row.mean_songs - full.songs) <= 5 * row.mean_songs_stderr
