"""Intermediate tables in the shared folder, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.sources.workspace import fresh_dir


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps start
    from the files, also after an executor is lost."""
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node:
    only the larger neighbours, or only the others and the node itself."""
    ends = links if not larger_only else links.union(links.select("low", "high"))
    smallest = ends.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least")
    )
    around = ends.join(smallest, F.col("high") == F.col("node"))
    if larger_only:
        moved = around.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = around.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where(F.col("high") > F.col("low")).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for each linked node, the component being its
    smallest node.

    ``links`` has two long columns. Each round ties neighbours to smaller
    nodes, so that every component becomes a star around its smallest one. The
    rounds needed grow with the logarithm of the longest chain, and no round
    makes more links than it was given.
    """
    a, b = links.columns
    links = stored(spark, links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = now
        links = stored(spark, _to_smallest(_to_smallest(links, True), False), "links")
