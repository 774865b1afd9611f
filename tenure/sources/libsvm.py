"""Export and reload labelled vectors as libsvm text.

Each line is the label followed by ``index:value`` for the non-zero slots,
with one-based indices. Lines are built with SQL array expressions (Spark's
own libsvm writer also prints the zeros of dense vectors) and read back with
Spark's libsvm reader, told the vector width so trailing zero slots return.
Doubles print in Java's shortest round-trip form, so values come back exact.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def libsvm_line(label="label", features="features") -> Column:
    lab = F.col(label) if isinstance(label, str) else label
    vec = F.col(features) if isinstance(features, str) else features
    entries = F.transform(
        vec,
        lambda x, i: F.when(x != 0.0, F.concat((i + 1).cast("string"), F.lit(":"), x.cast("string"))),
    )
    kept = F.filter(entries, lambda e: e.isNotNull())
    return F.concat_ws(" ", lab.cast("double").cast("string"), F.array_join(kept, " "))


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    df.select(F.trim(libsvm_line(label, features)).alias("value")).write.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select("label", vector_to_array("features").alias("features"))
