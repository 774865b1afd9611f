"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit among the hashes of
the text's word shingles. Documents are linked if their fingerprints differ in
at most ``MAX_BITS`` bits, and a component is all that links lead to.

Links are found by embedding fingerprints in a grid. The 32 pairs of adjacent
bits are segments, and a fingerprint's point is the count of set bits in each.
The Manhattan distance of two points is never above the number of differing
bits. Within distance 2, at most two quarters of the coordinates can differ, so
two linked points share a cell in one of the six grids that two quarters span.
Points that share one are compared by distance, then by all bits.

Equal fingerprints are one point. A cell with over ``CROWDED`` points is not
paired up: its points are linked through the fingerprints one bit away, as two
that differ in at most two bits have one in common. So the work grows with the
number of points, however many share a cell.

A text without words has the fingerprint zero, a text shorter than a shingle
one shingle; null texts have no words. Documents without an id get a component,
but do not name one unless nothing else in it has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shared_tables import components, stored
from tenure.llm.text_blocks import text_blocks

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWDED = 64
#: The lower bit of each segment.
LOW_BITS = 0x5555555555555555


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    import xxhash

    fold = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    for block in text_blocks(batches):
        data, bounds = block.data.tobytes().translate(fold), block.bounds.tolist()
        hashes, counts = [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            words = data[a:b].split()
            text = b" ".join(words)
            ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
            n = max(min(len(words), 1), len(words) - shingle_words + 1)
            starts = [0, *(ends[: n - 1] + 1).tolist()][:n]
            hashes += [digest(text[s:e], seed) for s, e in zip(starts, ends[len(words) - n :].tolist(), strict=True)]
            counts.append(n)
        counts = np.array(counts)
        some = np.flatnonzero(counts)
        prints = np.zeros((len(counts), 8), np.uint8)
        if len(some):
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            votes = np.add.reduceat(bits, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int32)
            prints[some] = np.packbits(2 * votes > counts[some, None], axis=1)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id").cast(pa.int64()), pa.array(prints.view(">i8").reshape(-1).astype(np.int64))],
            names=["doc_id", "print"],
        )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``, the fingerprint as a signed 64-bit number."""
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _fingerprints(batches, shingle_words), "doc_id long, print long")


def segment_counts(value: Column) -> Column:
    """The set bits of each 2-bit segment, in the place of the segment."""
    low, high = value.bitwiseAND(LOW_BITS), F.shiftrightunsigned(value, 1).bitwiseAND(LOW_BITS)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def manhattan(a: Column, b: Column) -> Column:
    """Sum of differences of counts from 0 to 2: one for each segment that
    differs, one more for 0 against 2, whose lower bits agree."""
    differ = a.bitwiseXOR(b)
    upper = F.shiftrightunsigned(differ, 1)
    return F.bit_count(differ.bitwiseOR(upper).bitwiseAND(LOW_BITS)) + F.bit_count(
        upper.bitwiseAND(F.bitwise_not(differ)).bitwiseAND(LOW_BITS)
    )


def links(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of distinct fingerprints that connect all within ``max_bits`` bits."""
    if max_bits > 2:
        raise ValueError("two quarters of a grid are enough for two bits at most")
    quarters = [F.shiftrightunsigned("counts", 16 * q).bitwiseAND(0xFFFF) for q in range(4)]
    keys = [
        F.shiftleft(F.lit(number).cast("long"), 32) + F.shiftleft(quarters[p], 16) + quarters[q]
        for number, (p, q) in enumerate(combinations(range(4), 2))
    ]
    points = prints.select("print", segment_counts(F.col("print")).alias("counts"))
    cells = stored(spark, points.select("print", "counts", F.explode(F.array(*keys)).alias("cell")), "cells")
    sizes = cells.groupBy("cell").count().where(F.col("count") > 1)
    crowded = F.col("count") > CROWDED
    sparse = cells.join(sizes.where(~crowded), "cell")
    a, b = sparse.alias("a"), sparse.alias("b")
    pairs = a.join(
        b,
        (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.print") < F.col("b.print"))
        & (manhattan(F.col("a.counts"), F.col("b.counts")) <= max_bits)
        & (F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits),
    ).select(F.col("a.print").alias("one"), F.col("b.print").alias("other"))

    dense = cells.join(sizes.where(crowded), "cell", "left_semi").select("print").distinct()
    # within one bit two prints meet at one of them, within two halfway or there
    flips = [F.lit(0).cast("long"), *(F.lit((1 << bit) - (1 << 64 if bit == 63 else 0)) for bit in range(64))]
    near = dense.select("print", F.explode(F.array(*(F.col("print").bitwiseXOR(flip) for flip in flips))).alias("hub"))
    if max_bits < 2:
        near = near.where((F.col("hub") == F.col("print")) | (F.col("hub") > F.col("print")))
    met = near.groupBy("hub").agg(F.min("print").alias("one"), F.max("print").alias("last")).where("one < last")
    return pairs.union(near.join(met, "hub").where("print > one").select("one", "print")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, print, component_id``, the smallest id that links lead to."""
    prints = stored(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(spark, prints.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    joined = components(spark, links(spark, distinct.select("print"), max_bits))
    named = distinct.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = stored(spark, named.join(names, "component").select(F.col("print").alias("of"), "component_id"), "components")
    return prints.join(of_print, F.col("print") == F.col("of")).select("doc_id", "print", "component_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate component it belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(spark, docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
