"""Reading raw text, the interval-feature folder and libsvm round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tenure import schemas
from tenure.sources import feature_folder, libsvm, tables


def test_csv_read_drops_repeated_headers(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # made-up ids; the header line appears again in the middle of the file
    (folder / "train.csv").write_text(
        "msno,is_churn\nid-one,0\nmsno,is_churn\nid-two,1\nid-three,x\n"
    )
    df = tables.read_raw(spark, str(folder), "train")
    rows = sorted((r.msno, r.is_churn) for r in df.collect())
    assert rows == [("id-one", 0), ("id-three", None), ("id-two", 1)]


def test_csv_reads_by_position_and_ignores_extra_columns(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "members.csv").write_text(
        "a,b,c,d,e,f,g\nm1,5,28,female,7,20150101,extra\n"
    )
    row = tables.read_raw(spark, str(folder), "members").first()
    assert (row.msno, row.city, row.bd, row.gender, row.registered_via) == ("m1", 5, 28, "female", 7)


def test_interval_folder_round_trip(spark, tmp_path):
    data = [("m1",) + tuple(float(i) / 3 for i in range(9)), ("m2",) + (0.0,) * 9]
    df = spark.createDataFrame(data, schemas.INTERVAL_FOLDER)
    path = str(tmp_path / "intervals")
    feature_folder.write_interval_folder(df, path)
    back = feature_folder.read_interval_folder(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert not text.startswith("msno")


def test_libsvm_round_trip_restores_zeros(spark, tmp_path):
    rows = [(1.0, [0.0] * 104 + [2.5]), (0.0, [1.0] + [0.0] * 104), (1.0, [0.0] * 105)]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    path = str(tmp_path / "svm")
    libsvm.write_libsvm(df, path)
    lines = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-"):
            lines += open(os.path.join(path, f)).read().split("\n")
    assert any(line.strip() == "1.0 105:2.5" for line in lines)
    back = libsvm.read_libsvm(spark, path, 105)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert back.where(F.size("features") != 105).count() == 0


def test_streams_read_csv_tables(spark, tmp_path):
    from tenure.streaming import jobs as J

    folder = tmp_path / "raw"
    folder.mkdir()
    # made-up member ids and listening rows, with the header repeated inside
    (folder / "user_logs.csv").write_text(
        "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs\n"
        "m1,20170101,1,0,0,0,2,3,100.5\n"
        "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs\n"
        "m1,20170102,0,0,0,0,1,1,50.0\n"
        "m2,20170101,0,1,0,0,0,1,10.0\n"
    )
    rows = sorted(tuple(r) for r in J.streaming_usage_totals(spark, str(folder)).collect())
    assert rows == [("m1", 150.5, 2), ("m2", 10.0, 1)]
