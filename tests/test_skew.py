"""The salted join equals a plain join, with one key holding most rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tenure.operators.skew import salted_join
from tenure.operators.usage import recent_usage
from tenure.sources import tables


def test_salted_join_matches_plain_join_and_spreads_the_hot_key(spark):
    # made-up keys: "hot" holds two thirds of the rows, with repeated rows
    rows = spark.createDataFrame(
        [("hot", i % 500) for i in range(2000)] + [(f"k{i % 37}", i) for i in range(1000)] + [("lonely", 1)],
        "key string, v int",
    )
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("top"))
    per_key = per_key.where(F.col("key") != "lonely")
    got = salted_join(rows, per_key, "key", "n", rows_per_split=300)
    want = rows.join(per_key.drop("n"), "key")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def _parse(s):
    try:
        return date(int(s[:4]), int(s[4:6]), int(s[6:8])) if len(s) == 8 and s.isdigit() else None
    except ValueError:
        return None


def test_recent_usage_matches_brute_force(spark, odd_dir):
    logs = tables.user_logs(spark, odd_dir)
    got = recent_usage(logs, 14)
    rows = logs.collect()
    last = {}
    for r in rows:
        d = _parse(r.date)
        if d is not None:
            last[r.msno] = max(last.get(r.msno, d), d)
    expected = sum(1 for r in rows if _parse(r.date) is not None and (last[r.msno] - _parse(r.date)).days < 14)
    assert got.count() == expected
