"""Streaming jobs: files arrive in batches, the query stops and restarts, and
the final tables equal the batch computation over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tenure.operators import history as H
from tenure.operators import usage as U
from tenure.sources import tables
from tenure.streaming import jobs as J
from tenure.streaming.source import read_stream_folder


def _same(a, b):
    """Equal as multisets; doubles may differ in the last bits because sums
    run in arrival order."""
    import math

    cols = a.columns
    left = sorted(tuple(r) for r in a.collect())
    right = sorted(tuple(r) for r in b.select(*cols).collect())
    assert len(left) == len(right)
    for x, y in zip(left, right):
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert p == q, (x, y)


def _land_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, in row order, one file per call index."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = ordered.select(F.percentile_approx("_i", [k / parts for k in range(1, parts)], 10000)).first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for k in range(parts):
        part = ordered
        if edges[k] is not None:
            part = part.where(F.col("_i") > edges[k])
        if edges[k + 1] is not None:
            part = part.where(F.col("_i") <= edges[k + 1])
        p = f"{folder}/part-{k:03d}"
        part.drop("_i").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def staged_logs(spark, tmp_path_factory, sf001):
    logs = tables.user_logs(spark, sf001)
    # re-deliver some rows in a later file and deliver old days late
    again = logs.sample(fraction=0.02, seed=3)
    staged = str(tmp_path_factory.mktemp("staged_logs"))
    _land_files(logs.unionByName(again), staged, 4)
    return logs.unionByName(again), staged


def _two_phase(spark, tmp_path, staged, start, table, name):
    """Run over the first two files, stop, then restart over all four."""
    import os
    import shutil

    arriving = str(tmp_path / "arriving")
    os.makedirs(arriving)
    parts = sorted(os.listdir(staged))
    root = str(tmp_path / "job")
    for chunk in (parts[:2], parts[2:]):
        for p in chunk:
            shutil.copytree(os.path.join(staged, p), os.path.join(arriving, p))
        stream = read_stream_folder(spark, f"{arriving}/*", name, max_files_per_trigger=1)
        J.run_until_caught_up(start(stream, root))
    return table(spark, root)


def test_usage_totals_survive_restart(spark, tmp_path, staged_logs):
    all_rows, staged = staged_logs
    got = _two_phase(spark, tmp_path, staged, J.start_usage_totals, J.usage_totals_table, "user_logs")
    _same(got, U.usage_totals(all_rows))


def test_daily_activity_survives_restart(spark, tmp_path, staged_logs):
    all_rows, staged = staged_logs
    got = _two_phase(spark, tmp_path, staged, J.start_daily_activity, J.daily_activity_table, "user_logs")
    want = U.dated_logs(all_rows).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("msno").alias("members"), F.sum("total_secs").alias("total_secs")
    )
    _same(got, want)


def test_windowed_listening_survives_restart(spark, tmp_path, staged_logs):
    all_rows, staged = staged_logs
    got = _two_phase(spark, tmp_path, staged, J.start_windowed_listening, J.windowed_listening_table, "user_logs")
    want = (
        U.dated_logs(all_rows)
        .groupBy("msno", F.trunc("log_date", "week").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_secs").alias("total_secs"))
    )
    _same(got, want)
    assert got.where(F.dayofweek("window_start") != 2).count() == 0


def test_log_dedup_keeps_one_copy_across_batches(spark, tmp_path, staged_logs):
    all_rows, staged = staged_logs
    got = _two_phase(spark, tmp_path, staged, J.start_log_dedup, J.log_dedup_table, "user_logs")
    assert got.count() == all_rows.distinct().count()
    _same(got, all_rows.distinct())


def test_latest_transaction_and_feature_upsert_survive_restart(spark, tmp_path, sf001):
    tx = tables.transactions(spark, sf001)
    staged = str(tmp_path / "staged_tx")
    _land_files(tx, staged, 3)
    got = _two_phase(spark, tmp_path / "a", staged, J.start_latest_transaction, J.latest_transaction_table, "transactions")
    _same(got, H.latest_transaction(tx))
    got = _two_phase(spark, tmp_path / "b", staged, J.start_feature_upsert, J.feature_upsert_table, "transactions")
    _same(got, H.interval_features(tx).select(*got.columns))


def test_streams_over_no_data_give_empty_tables(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    for start, table in [
        (J.start_usage_totals, J.usage_totals_table),
        (J.start_daily_activity, J.daily_activity_table),
        (J.start_windowed_listening, J.windowed_listening_table),
        (J.start_log_dedup, J.log_dedup_table),
    ]:
        root = str(tmp_path / start.__name__)
        J.run_until_caught_up(start(read_stream_folder(spark, str(empty), "user_logs"), root))
        assert table(spark, root).count() == 0


def test_log_dedup_compares_batches_with_the_table_written(spark, tmp_path):
    schema = ", ".join(f"{c} {'string' if c in ('msno', 'date') else 'double' if c == 'total_secs' else 'int'}" for c in J.LOG_COLUMNS)
    counts = (1, None, 0, 0, 2, 3)
    a, b, c = ("a", "20170301", *counts, 1.5), ("a", None, *counts, None), (None, "20170105", *counts, 0.0)
    root, arriving = str(tmp_path / "job"), str(tmp_path / "arriving")
    for rows in ([a, a, b], [b, c, a], [c, b, ("a", "20170301", *counts, 1.25)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arriving)
        J.run_until_caught_up(J.start_log_dedup(read_stream_folder(spark, arriving, "user_logs"), root))
    got = {tuple(r) for r in J.log_dedup_table(spark, root).collect()}
    assert J.log_dedup_table(spark, root).count() == len(got) == 4
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_feature_upsert_splits_large_tables_into_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(J, "BYTES_PER_HISTORY_PARTITION", 1000)
    used = []
    start = J.start_feature_upsert
    monkeypatch.setattr(J, "start_feature_upsert", lambda tx, root: used.append(tx.sparkSession) or start(tx, root))
    J.feature_table_upsert(spark, sf001)
    partitions = int(used[0].conf.get("spark.sql.shuffle.partitions"))
    assert partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
