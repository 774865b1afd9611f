"""The per-epoch keyed table: later epochs win, replays replace, compaction
keeps the current rows; fresh folders never collide."""

from __future__ import annotations

from tenure.sources import workspace
from tenure.streaming import keyed_table


def test_latest_epoch_wins_and_replay_replaces(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "k string, v int"
    keyed_table.write_epoch(spark.createDataFrame([("a", 1), ("b", 1)], schema), path, 0)
    keyed_table.write_epoch(spark.createDataFrame([("a", 2)], schema), path, 1)
    # epoch 1 replayed after a failure writes the same keys again
    keyed_table.write_epoch(spark.createDataFrame([("a", 3)], schema), path, 1)
    rows = sorted(tuple(r) for r in keyed_table.read_latest(spark, path, ["k"]).collect())
    assert rows == [("a", 3), ("b", 1)]
    snap = keyed_table.compact(spark, path, ["k"], str(tmp_path / "snapshot"))
    assert sorted(tuple(r) for r in snap.collect()) == rows


def test_missing_table_reads_empty_with_schema(spark, tmp_path):
    df = keyed_table.read_latest(spark, str(tmp_path / "none"), ["k"], "k string, v int")
    assert df.count() == 0 and df.columns == ["k", "v"]


def test_fresh_folders_are_unique_and_under_the_shared_root(spark):
    a, b = workspace.fresh_dir(spark, "job"), workspace.fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(workspace.shared_root(spark))
