"""Words that stand together more often than their own counts explain.

Texts are cut into pieces at punctuation and line ends, pieces into words.
Each word is counted in one row only, with the two words that follow it in its
piece: the longest window, padded at the end of a piece. A window begins with
every phrase that starts at its first word, so the counts of shorter phrases
are sums over windows with the same beginning, which a rollup gives. No phrase
of one or two words is ever written out by itself.

A phrase of two or three words that occurs at least ``MIN_COUNT`` times scores
``a * a / (l * r)`` in millionths, where it occurs ``a`` times and the parts on
both sides of a cut ``l`` and ``r`` times; the cut that scores lowest counts.
A pair goes if a longer phrase holds it at least half as often as it occurs.

Languages are counted apart, a null language as ``und``. Null and empty texts
have no words, repeated rows count each, and an empty table gives no phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.shared_tables import stored
from tenure.llm.text_blocks import LOWER, SpanHashes, TextBlock, text_blocks

MIN_COUNT = 10
#: A pair goes if a longer phrase has this share of its occurrences, in per cent.
COVERED = 50
TOP = 2000
#: A task counts windows over so many words before it passes them on.
BLOCK_WORDS = 1 << 20
#: Leading phrases are chosen in so many parts first, so that no task ranks a whole language.
PARTS = 64
#: Windows are sorted by one number, made of 24 bits of the first two words and so many of the third.
THIRD_BITS = 16
BLANK, PIECE_END = np.zeros(256, bool), np.zeros(256, bool)
PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
BLANK[list(b" \t")] = True
BLANK |= PIECE_END
WORDS = ["first", "second", "third"]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts in lower case, with the hash, start and end of each word."""
    for block in text_blocks(batches):
        block.data = LOWER[block.data]
        starts, ends = block.runs(~BLANK[block.data])
        # 0 stands for no word
        yield block, np.maximum(SpanHashes(block.data)(starts, ends), 1), starts, ends


def _padded_windows(lang: str, words: np.ndarray, pieces: np.ndarray, size: int) -> pa.RecordBatch:
    """The distinct windows of each of the first ``size`` words and the two after it, with their counts."""
    known, word = np.unique(np.append(words, np.zeros(2, np.uint64)), return_inverse=True)
    pieces = np.append(pieces, [-1, -2])
    lead = [np.where(pieces[k : size + k] == pieces[:size], word[k : size + k], 0) for k in (1, 2)]
    # at most 2^21 different words: three numbers fit one integer
    windows, counts = np.unique((word[:size] << 42) | (lead[0] << 21) | lead[1], return_counts=True)
    columns = [known[(windows >> shift) & ((1 << 21) - 1)].view(np.int64) for shift in (42, 21, 0)]
    names = pa.array([lang]).take(pa.array(np.zeros(len(windows), np.int64)))
    return pa.RecordBatch.from_arrays([names, *map(pa.array, columns), pa.array(counts)], names=["lang", *WORDS, "n"])


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, n_pieces = defaultdict(list), 0, 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            words, pieces = map(np.concatenate, zip(*parts, strict=True))
            for at in range(0, len(words), BLOCK_WORDS):
                inside = slice(at, at + BLOCK_WORDS + 2)
                yield _padded_windows(lang, words[inside], pieces[inside], min(BLOCK_WORDS, len(words) - at))

    for block, words, starts, _ in _word_blocks(batches):
        texts = block.texts_of(starts)
        pieces = np.cumsum(PIECE_END[block.data])[starts] + texts + n_pieces
        n_pieces += len(block.data) + len(block)
        langs = block.rows.column("lang").dictionary_encode()
        lang_of = langs.indices.to_numpy()[texts]
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            held[lang].append((words[lang_of == number], pieces[lang_of == number]))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield from counted()
            held, size = defaultdict(list), 0
    yield from counted()


def _pair_place(first: np.ndarray | Column, second: np.ndarray | Column) -> np.ndarray | Column:
    """Where windows with these two first words are sorted to: near others with the same first word."""
    if isinstance(first, Column):
        return first.bitwiseAND(-1 << 40).bitwiseOR(F.shiftleft(second.bitwiseAND((1 << 24) - 1), THIRD_BITS))
    return (first & (-1 << 40)) | ((second & ((1 << 24) - 1)) << THIRD_BITS)


def _sums(keys: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The sum of each run of equal keys, and for each row the run's number."""
    new = np.ones(len(n), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    at = np.flatnonzero(new)
    return [key[at] for key in keys], np.add.reduceat(n, at), np.cumsum(new) - 1


def _trimmed(rows: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    """Add up equal windows of a sorted batch and drop their rare endings.

    The last word of a window that occurs fewer than ``min_count`` times gives
    way to padding, and so does the second if all windows with the same two
    words are as rare: no phrase that long is frequent, and shorter ones keep
    their counts. What may go on in the batches around stays as it is.
    """
    langs = rows.column("lang").dictionary_encode()
    keys = [langs.indices.to_numpy(), *(rows.column(name).to_numpy() for name in WORDS)]
    place = _pair_place(keys[1], keys[2])
    at_edge = (place == place[0]) | (place == place[-1])
    order = np.lexsort(keys[::-1])
    keys, n, run = _sums([key[order] for key in keys], rows.column("n").to_numpy()[order])
    at_edge = np.bincount(run, at_edge[order]) > 0
    _, of_pair, pair = _sums(keys[:3], n)
    keys[3] = np.where((n >= min_count) | at_edge, keys[3], 0)
    keys[2] = np.where((of_pair[pair] >= min_count) | at_edge, keys[2], 0)
    order = np.lexsort(keys[::-1])
    keys, n, _ = _sums([key[order] for key in keys], n[order])
    return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(keys[0])), *map(pa.array, keys[1:]), pa.array(n)], names=rows.schema.names)


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and spelling of the words of some texts, most of them once."""
    seen = np.zeros(0, np.uint64)
    for block, words, starts, ends in _word_blocks(batches):
        known, at = np.unique(words, return_index=True)
        new = ~np.isin(known, seen, assume_unique=True)
        known, at = known[new], at[new]
        seen = np.concatenate([seen, known]) if len(seen) < BLOCK_WORDS else known
        spelled = [block.data[a:b].tobytes().decode() for a, b in zip(starts[at], ends[at], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(spelled, pa.string())], names=["id", "word"])


def count_phrases(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, first, second, third, n``: phrases of one to three words that
    occur ``min_count`` times or more. Words are hashes, 0 if unused. The row
    without words holds the number of all words of the language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    schema = "lang string, first long, second long, third long, n long"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    longest = (
        texts.mapInArrow(_count_windows, schema)
        .repartition(parts, "first", "second")
        .sortWithinPartitions(_pair_place(F.col("first"), F.col("second")).bitwiseOR(F.col("third").bitwiseAND((1 << THIRD_BITS) - 1)))
        .mapInArrow(lambda batches: (_trimmed(batch, min_count) for batch in batches if batch.num_rows), schema)
    )
    sums = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # padding is no word: a sum up to a padded place belongs to a shorter phrase
    up_to_word = "left_out = 15 or (left_out = 0 and third = 0) or (left_out = 1 and second = 0)"
    words = [F.coalesce(word, F.lit(0).cast("long")).alias(word) for word in WORDS]
    return stored(spark, sums.where(f"n >= {min_count} and not ({up_to_word})").select("lang", *words, "n"), "phrase-counts")


def _millionths(a: Column, left: Column, right: Column) -> Column:
    """``a * a / (left * right)`` in whole millionths, exact for any counts."""
    a, left, right = (x.cast("decimal(18,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _lowest(a: Column, cuts: list[tuple[Column, Column]]) -> Column:
    """The cut with the lowest score, the earliest of equal ones."""
    return F.array_min(
        F.array(
            *(
                F.struct(_millionths(a, left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
                for k, (left, right) in enumerate(cuts, 1)
            )
        )
    )


def score_phrases(spark: SparkSession, counts: DataFrame, docs: DataFrame, covered: int = COVERED) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases of two and three words
    that no longer one covers, from the result of ``count_phrases`` on ``docs``."""
    total = counts.where("first = 0").select("lang", F.col("n").alias("total"))
    single = counts.where("first != 0 and second = 0").select("lang", F.col("first").alias("id"), "n")
    spelled = (
        docs.select("text").mapInArrow(_spellings, "id long, word string")
        .join(single.select("id").distinct(), "id", "left_semi")
        .groupBy("id").agg(F.min("word").alias("word"))
    )
    single = stored(spark, single.join(spelled, "id"), "phrase-words")
    pair = (
        counts.where("second != 0 and third = 0").select("lang", "first", "second", "n")
        .join(single.toDF("first", "lang", "n_first", "word"), ["lang", "first"])
        .join(single.toDF("second", "lang", "n_second", "word_2"), ["lang", "second"])
        .select("lang", "first", "second", "n", "n_first", "n_second", "word", "word_2")
    )
    triple = (
        counts.where("third != 0")
        .join(pair.drop("n_second").withColumnRenamed("n", "n_pair"), ["lang", "first", "second"])
        .join(
            pair.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("n_rest"),
                        F.col("n_second").alias("n_third"), F.col("word_2").alias("word_3")),
            ["lang", "second", "third"],
        )
    )
    inside = (
        counts.where("third != 0")
        .select("lang", "n", F.inline(F.expr("array(struct(first, second), struct(second as first, third as second))")))
        .groupBy("lang", "first", "second").agg(F.max("n").alias("longer"))
    )
    uncovered = pair.join(inside, ["lang", "first", "second"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n"))
    )
    n = F.col("n")
    scored = uncovered.select(
        "lang", F.concat_ws(" ", "word", "word_2").alias("phrase"), "n", _lowest(n, [(F.col("n_first"), F.col("n_second"))]).alias("cut")
    ).union(triple.select(
        "lang", F.concat_ws(" ", "word", "word_2", "word_3").alias("phrase"), "n",
        _lowest(n, [(F.col("n_first"), F.col("n_rest")), (F.col("n_pair"), F.col("n_third"))]).alias("cut"),
    ))
    return scored.join(total, "lang").select("lang", "phrase", n.alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def leading(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank``."""
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    in_part = Window.partitionBy("lang", "part").orderBy(*best_first)
    chosen = scored.withColumn("part", part).withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return leading(score_phrases(spark, count_phrases(spark, docs), docs))
