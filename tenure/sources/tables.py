"""Read the raw tables with explicit schemas.

A table lives in a folder as ``<name>.parquet`` (file or directory),
``<name>.csv`` or a bare ``<name>`` directory of Parquet parts. Parquet is read
with the declared schema, so only the columns a query selects are scanned and
filters reach the scan. CSV text is read by position, like the source exports:
the first line of each file is the header, and a copy of the header repeated
further down a file is dropped as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenure import schemas


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def table_path(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Locate table ``name`` in ``folder``; return (path, format)."""
    for suffix, fmt in ((".parquet", "parquet"), (".csv", "csv"), ("", "parquet")):
        path = os.path.join(folder, name + suffix)
        if _exists(spark, path):
            return path, fmt
    raise FileNotFoundError(f"no table {name!r} in {folder}")


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV text by column position with ``schema``.

    Trailing extra columns are ignored. Lines repeating the header anywhere in a
    file are dropped (Spark itself only skips the first line of each file).
    """
    first = schema.fields[0].name
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.where(F.col(first).isNull() | (F.col(first) != F.lit(first)))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` (members, transactions, user_logs, train)."""
    schema = schemas.RAW[name]
    path, fmt = table_path(spark, folder, name)
    if fmt == "csv":
        return read_csv_by_position(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def members(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "members")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "transactions")


def user_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "user_logs")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "train")
