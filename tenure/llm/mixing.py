"""Mix the sources of a corpus to target shares of its words.

Every document has a place between 0 and 1, a hash of its id. A source that
shall give ``r`` times its own words gives each document ``floor(r)`` times,
and once more those placed below a threshold. Thresholds are found without
sorting: words are summed by source and hash bucket, the bucket in which the
budget runs out is split into finer ones, and so on; each level sums one
bucket of the level before. The set for a smaller budget is part of the set for
a larger one, and reruns agree.

Sizes and weights:

* a document's size is its number of words; a null text has none;
* sources weigh ``weights`` in turn, in code point order, a null source last;
* together they shall give as many words as the corpus has. No source gives
  more than ``max_repeats`` times its own words: what it cannot give is shared
  among the others by weight.

Rows with the same id stand or fall together; documents without words are
taken whole times only. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.sources.workspace import shared_root

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Each level splits a bucket into 2^LEVEL_BITS finer ones.
LEVEL_BITS = 12
LEVELS = 2
#: Places are whole numbers of so many bits.
PLACE_BITS = 62
#: Up to so many sources, the table of thresholds is sent to every task.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources that reach their limit are those with the fewest words for their
    weight. Taking them out in that order raises the share of the others until
    no more reach it, and would lower it from there on.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    scarce_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = scarce_first.rowsBetween(Window.unboundedPreceding, -1)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("share", share)
        .withColumn("level", F.max("share").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def place_of(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - PLACE_BITS)


def _bucket(level: int) -> Column:
    return F.shiftright("place", PLACE_BITS - LEVEL_BITS * (level + 1)).bitwiseAND((1 << LEVEL_BITS) - 1)


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, whole, cut``: documents of the source are
    taken ``whole`` times, and once more if their place is below ``cut``.

    ``sized`` has ``source, size, place``.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole).select(
        "*",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("cut"),
    )
    for level in range(LEVELS):
        state = state.checkpoint()
        known = state.select(F.col("source").alias("of"), "cut", "left")
        same_source = F.col("source").eqNullSafe(F.col("of"))
        inside = sized
        if level:
            done = PLACE_BITS - LEVEL_BITS * level
            in_bucket = F.shiftright("place", done) == F.shiftright("cut", done)
            inside = sized.join(known, same_source & in_bucket, "left_semi")
        up_to = Window.partitionBy("source").orderBy("bucket")
        after, before = F.col("after"), F.col("after") - F.col("words")
        # the bucket in which the budget runs out; of the finest ones, the end that is nearer to it
        nearer = F.lit(level == LEVELS - 1) & (after - F.col("left") <= F.col("left") - before)
        found = (
            inside.groupBy("source", _bucket(level).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("after", F.sum("words").over(up_to))
            .join(known, same_source)
            .where((before <= F.col("left")) & (F.col("left") < after))
            .select("of", (F.col("bucket") + nearer.cast("long")).alias("bucket"), before.alias("before"))
        )
        state = state.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "whole",
            (F.col("left") - F.coalesce("before", F.lit(0))).alias("left"),
            (F.col("cut") + F.shiftleft(F.coalesce("bucket", F.lit(0)), PLACE_BITS - LEVEL_BITS * (level + 1))).alias("cut"),
        )
    return state.drop("left").checkpoint()


def _measured(spark: SparkSession, docs: DataFrame, weights: tuple, max_repeats: float) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, read from the texts once, and the thresholds."""
    shared_root(spark)
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), place_of(F.col("doc_id")).alias("place")
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = thresholds(sized, source_targets(sizes, weights, max_repeats)).withColumnRenamed("source", "of")
    return sized, F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts


def _times(place: Column) -> Column:
    return F.col("whole") + (place < F.col("cut")).cast("long")


def mix_counts(spark: SparkSession, docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``doc_id, source, size, source_size, target, times``: how often the mix
    takes each document."""
    sized, cuts = _measured(spark, docs, weights, max_repeats)
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", _times(F.col("place")).alias("times")
    )


def mix_documents(spark: SparkSession, docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    _, cuts = _measured(spark, docs, weights, max_repeats)
    row = docs.select(F.struct("*").alias("row"))
    return (
        row.join(cuts, F.col("row.source").eqNullSafe(F.col("of")))
        .where(_times(place_of(F.col("row.doc_id"))) > 0)
        .select("row", F.explode(F.sequence(F.lit(1), _times(place_of(F.col("row.doc_id"))))))
        .select("row.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_counts(spark, docs).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source"
    )
