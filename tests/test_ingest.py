"""Ingest jobs keep every input row: typed rows plus quarantined rows equal
the input, and quarantined rows are kept unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from tenure import schemas
from tenure.sources import ingest, tables


def test_transactions_split_into_typed_and_quarantined(spark, odd_dir, tmp_path):
    raw = tables.transactions(spark, odd_dir)
    out = str(tmp_path / "ingest")
    ingest.write_transactions(raw, out)
    typed = ingest.read_typed(spark, out, "transactions")
    bad = spark.read.parquet(f"{out}/quarantine/transactions")
    assert typed.count() + bad.count() == raw.count()
    assert bad.exceptAll(raw).count() == 0
    assert typed.where(F.col("transaction_date").isNull() | F.col("membership_expire_date").isNull()).count() == 0


def test_user_logs_are_partitioned_by_day(spark, odd_dir, tmp_path):
    raw = tables.user_logs(spark, odd_dir)
    out = str(tmp_path / "ingest")
    ingest.write_user_logs(raw, out)
    typed = ingest.read_typed(spark, out, "user_logs")
    bad = spark.read.parquet(f"{out}/quarantine/user_logs")
    assert typed.count() + bad.count() == raw.count()
    assert typed.columns == ["msno", "log_date", "num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]
    import os

    assert any(name.startswith("log_date=") for name in os.listdir(f"{out}/user_logs"))


def test_labels_outside_zero_and_one_are_quarantined(spark, tmp_path):
    # made-up ids with one label out of range and one missing
    raw = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", None)], schemas.TRAIN)
    out = str(tmp_path / "ingest")
    ingest.write_labels(raw, out)
    assert sorted(r.msno for r in ingest.read_typed(spark, out, "train").collect()) == ["a", "b"]
    assert sorted(r.msno for r in spark.read.parquet(f"{out}/quarantine/train").collect()) == ["c", "d"]


def test_members_keep_every_row_and_parse_registration(spark, odd_dir, tmp_path):
    raw = tables.members(spark, odd_dir)
    out = str(tmp_path / "ingest")
    ingest.write_members(raw, out)
    typed = ingest.read_typed(spark, out, "members")
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["registration_date"] == "date"


def test_ingest_job_reads_a_csv_folder(spark, tmp_path):
    from tenure.plans import ingest as ingest_jobs

    folder = tmp_path / "raw"
    folder.mkdir()
    # made-up transactions; the second has a date that does not exist
    (folder / "transactions.csv").write_text(
        "msno,payment_method_id,payment_plan_days,plan_list_price,actual_amount_paid,"
        "is_auto_renew,transaction_date,membership_expire_date,is_cancel\n"
        "m1,41,30,99,99,1,20170101,20170131,0\n"
        "m2,41,30,99,99,1,20170231,20170301,0\n"
    )
    rows = ingest_jobs.ingest_transactions(spark, str(folder)).collect()
    assert [(r.msno, str(r.transaction_date)) for r in rows] == [("m1", "2017-01-01")]
