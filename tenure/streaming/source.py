"""File-stream sources over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure import schemas
from tenure.sources import tables


def stream_path(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None, str]:
    """Path to stream table ``name`` from, the base path when the table is a
    single file (a file stream needs a folder, so the file becomes a glob),
    and the format."""
    path, fmt = tables.table_path(spark, data_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isFile():
        folder, base = os.path.split(path)
        return os.path.join(folder, f"{base[:-1]}[{base[-1]}]"), folder, fmt
    return path, None, fmt


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw table ``name`` with its explicit schema (Parquet, or
    headered CSV read by position)."""
    path, base, fmt = stream_path(spark, data_dir, name)
    reader = spark.readStream.schema(schemas.RAW[name])
    if base:
        reader = reader.option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        first = schemas.RAW[name].fields[0].name
        df = reader.option("header", True).option("enforceSchema", True).csv(path)
        return df.where(F.col(first).isNull() | (F.col(first) != F.lit(first)))
    return reader.parquet(path)


def read_stream_folder(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` as raw table ``name``."""
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
