"""Physical plans stay inside the JVM, prune columns and never pair rows."""

from __future__ import annotations

import pytest

from tenure.plans import history_reports, usage_reports
from tenure.plans import feature_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_usage_totals_reads_only_two_columns(spark, sf001):
    plan = _plan(usage_reports.usage_totals(spark, sf001))
    assert "ReadSchema: struct<msno:string,total_secs:double>" in plan or (
        "struct<msno:string,total_secs:double>" in plan
    )


def test_logs_are_combined_before_the_shuffle(spark, sf001):
    plan = _plan(usage_reports.usage_sums(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_member_windows_are_partitioned(spark, sf001):
    plan = _plan(history_reports.transaction_history_order(spark, sf001))
    assert "Window [row_number()" in plan and "[msno#" in plan.split("Window [row_number()")[1].split("\n")[0]


def _scans(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line)


def test_feature_table_scans(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(feature_jobs.build_feature_table(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for table in ("train", "members", "user_logs", "transactions"):
        assert _scans(plan, table) == 1, table


def test_recent_window_scans_logs_once_after_checkpoint(spark, sf001):
    df = usage_reports.recent_usage(spark, sf001)
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1


def test_usage_quantiles_do_not_duplicate_rows(spark, sf001):
    plan = _plan(usage_reports.approx_usage_quantiles(spark, sf001))
    assert "Expand" not in plan
