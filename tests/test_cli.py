"""The command-line runner finds every job; session settings are coherent."""

from __future__ import annotations

import inspect

from tenure.__main__ import available_jobs, main
from tenure.session import CLUSTER_CONF, LOCAL_CONF


def test_runner_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("churn_feature_table", "interval_feature_job", "streaming_usage_totals", "ingest_user_logs"):
        assert name in out


def test_every_job_takes_spark_and_a_folder():
    jobs = available_jobs()
    assert len(jobs) > 70
    for fn in jobs.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]


def test_cluster_settings_keep_the_web_ui_off_and_adaptive_execution_on():
    assert CLUSTER_CONF["spark.ui.enabled"] == "false" and LOCAL_CONF["spark.ui.enabled"] == "false"
    assert CLUSTER_CONF["spark.sql.adaptive.enabled"] == "true"
    assert "RocksDB" in CLUSTER_CONF["spark.sql.streaming.stateStore.providerClass"]
