"""Find benchmark text in a corpus through a positional inverted index.

The index is stored in segments of about ``SEGMENT_BYTES`` of whole
documents. A segment lists its distinct terms and, for each, the positions at
which it occurs, in order. A search takes windows of consecutive benchmark
words. In each segment it starts from the positions of a window's rarest term,
shifted back by the term's place in the window, and keeps those that the
position lists of the next rarest terms, shifted likewise, agree with. What is
left are exact occurrences. With ``slack`` the lists may differ by some words,
which finds the window's terms near their places, too.

Terms are runs of characters other than ASCII punctuation, controls and white
space, with A-Z lower-cased. An item with fewer terms than a window is one
window; one without terms finds nothing. Null texts have no words. Items that
share an id count as one; those without an id mark words but are not counted.
Each row of the corpus is searched by itself, so repeated ids keep their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.text_blocks import LOWER, SpanHashes, TextBlock, runs, text_blocks
from tenure.sources.workspace import fresh_dir

WINDOW = 10
SLACK = 2
SEGMENT_BYTES = 1 << 20
#: Windows are sent to the tasks in blocks of benchmark items with so much text.
ITEM_BYTES = 1 << 20

SEGMENT = (
    "doc_ids array<long>, doc_bounds array<int>, terms array<long>, term_bounds array<int>, positions array<int>"
)
FOUND = (
    "segment long, place int, doc_id long, n_words long, items array<long>, near_items array<long>, "
    "hit_from array<int>, hit_to array<int>"
)


def _is_word_byte() -> np.ndarray:
    table = np.ones(256, bool)
    table[:48] = table[58:97] = table[123:128] = False
    return table


WORD = _is_word_byte()


def terms_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of a block in order, and where each text's begin."""
    data = LOWER[block.data]
    starts, ends = block.runs(WORD[data])
    return SpanHashes(data)(starts, ends), np.searchsorted(starts, block.bounds)


def _list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values).cast(kind))


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, block_bytes=SEGMENT_BYTES):
        words, bounds = terms_of(block)
        order = np.argsort(words, kind="stable")
        terms, first = np.unique(words[order], return_index=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.rows.column("doc_id").cast(pa.int64())),
                _list(bounds, pa.int32()),
                _list(terms.view(np.int64), pa.int64()),
                _list(np.append(first, len(words)), pa.int32()),
                _list(order, pa.int32()),
            ],
            names=["doc_ids", "doc_bounds", "terms", "term_bounds", "positions"],
        )


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of all documents to a new folder and read it back."""
    docs.select("doc_id", "text").mapInArrow(_index_segments, SEGMENT).withColumn(
        "segment", F.monotonically_increasing_id()
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def benchmark_windows(items: pa.Table, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(item rows, hashed terms)`` of the windows, for each length that occurs."""
    rows, windows = {}, {}
    at = 0
    for block in text_blocks(items.to_batches()):
        terms, bounds = terms_of(block)
        counts = np.diff(bounds)
        for size in np.unique(np.minimum(counts[counts > 0], length)):
            chosen = np.flatnonzero(counts >= length if size == length else counts == size)
            each = counts[chosen] - size + 1
            first = np.repeat(bounds[chosen] - np.cumsum(each) + each, each) + np.arange(each.sum())
            rows.setdefault(int(size), []).append(at + np.repeat(chosen, each))
            windows.setdefault(int(size), []).append(terms[first[:, None] + np.arange(size)])
        at += len(block)
    return [(np.concatenate(rows[size]), np.concatenate(windows[size])) for size in sorted(rows)]


class Segment:
    """One segment of the index, opened for searching."""

    def __init__(self, row: dict):
        self.doc_bounds, self.terms, self.term_bounds, self.positions = (
            row[name].values.to_numpy(zero_copy_only=False) for name in ("doc_bounds", "terms", "term_bounds", "positions")
        )
        self.terms = self.terms.view(np.uint64)
        self.n_words = len(self.positions)
        # a term's number and a position in one integer, ascending over the whole index
        numbers = np.repeat(np.arange(len(self.terms)), np.diff(self.term_bounds))
        self.postings = numbers * np.int64(self.n_words + 1) + self.positions

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first position of each term from the given one on, or a far one."""
        wanted = term * np.int64(self.n_words + 1) + position
        at = np.searchsorted(self.postings, wanted)
        found = self.postings[np.minimum(at, self.n_words - 1)] - term * np.int64(self.n_words + 1)
        return np.where((at < self.n_words) & (found <= self.n_words), found, np.int64(1) << 40)

    def search(self, windows: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows found, the positions at which they start, and whether
        exactly: else each term lies within ``slack`` words of its place."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        if not self.n_words:
            return nothing
        length = windows.shape[1]
        number = np.searchsorted(self.terms, windows)
        known = self.terms[np.minimum(number, len(self.terms) - 1)] == windows
        window = np.flatnonzero(known.all(axis=1))
        if not len(window):
            return nothing
        number = number[window]
        frequency = np.diff(self.term_bounds)[number]
        rarest_first = np.argsort(frequency, axis=1, kind="stable")
        row = np.arange(len(window))
        rarest = number[row, rarest_first[:, 0]]
        each = frequency[row, rarest_first[:, 0]]
        row = np.repeat(row, each)
        nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        anchor = self.positions[self.term_bounds[rarest[row]] + nth].astype(np.int64)
        start = anchor - rarest_first[row, 0]
        doc = np.searchsorted(self.doc_bounds, anchor, side="right") - 1
        low, high = self.doc_bounds[doc].astype(np.int64), self.doc_bounds[doc + 1].astype(np.int64)
        exact = (start >= low) & (start + length <= high)
        for place in range(1, length):
            offset = rarest_first[row, place]
            term = number[row, offset]
            near = self._next(term, np.maximum(start + offset - slack, low))
            keep = near < np.minimum(start + offset + slack + 1, high)
            row, start, low, high, exact, near = (x[keep] for x in (row, start, low, high, exact, near))
            term, offset = term[keep], offset[keep]
            exact &= (near == start + offset) | (self._next(term, np.maximum(start + offset, 0)) == start + offset)
        return window[row], start, exact


def _grouped(docs: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """One list for each of ``n`` documents from values in document order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(docs, np.arange(n + 1)), pa.int32()), values)


def _search_segments(batches: Iterator[pa.RecordBatch], searched, slack: int, every_document: bool) -> Iterator[pa.RecordBatch]:
    item_ids, windows_by_length = searched.value
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            segment = Segment(row)
            n = len(segment.doc_bounds) - 1
            covered = np.zeros(segment.n_words + 1, np.int64)
            exact_pairs, near_pairs = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
            for items, windows in windows_by_length:
                window, start, exact = segment.search(windows, slack)
                np.add.at(covered, start[exact], 1)
                np.add.at(covered, start[exact] + windows.shape[1], -1)
                doc = np.searchsorted(segment.doc_bounds, start + windows.shape[1] // 2, side="right") - 1
                near_pairs.append(np.column_stack([doc, items[window]]))
                exact_pairs.append(near_pairs[-1][exact])
            hit_from, hit_to = runs(np.cumsum(covered)[:-1] > 0, segment.doc_bounds)
            of = np.searchsorted(segment.doc_bounds, hit_from, side="right") - 1
            exact_pairs, near_pairs = (np.unique(np.concatenate(x), axis=0) for x in (exact_pairs, near_pairs))
            found = pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, row["segment"].as_py())),
                    pa.array(np.arange(n), pa.int32()),
                    row["doc_ids"].values,
                    pa.array(np.diff(segment.doc_bounds).astype(np.int64)),
                    _grouped(exact_pairs[:, 0], item_ids.take(pa.array(exact_pairs[:, 1])), n),
                    _grouped(near_pairs[:, 0], item_ids.take(pa.array(near_pairs[:, 1])), n),
                    _grouped(of, pa.array(hit_from - segment.doc_bounds[of], pa.int32()), n),
                    _grouped(of, pa.array(hit_to - segment.doc_bounds[of], pa.int32()), n),
                ],
                names=[field.split()[0] for field in FOUND.split(", ")],
            )
            yield found if every_document else found.filter(pa.array(np.isin(np.arange(n), near_pairs[:, 0])))


def _item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The benchmark in pieces of bounded size."""
    kind = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    rows, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        rows.append(row.asDict())
        size += len(row.text or "")
        if size >= ITEM_BYTES:
            yield pa.Table.from_pylist(rows, kind)
            rows, size = [], 0
    yield pa.Table.from_pylist(rows, kind)


def search_index(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """One row for each indexed document: ``doc_id, n_words, n_hit``, the ids of
    the ``items`` that share a window with it, those of ``near_items``, and the
    ``hits`` as spans of word positions.

    The index is read once for each ``ITEM_BYTES`` of benchmark text.
    """
    found = None
    for number, block in enumerate(_item_blocks(items)):
        searched = index.sparkSession.sparkContext.broadcast(
            (block.column("item_id").combine_chunks(), benchmark_windows(block, window))
        )
        part = index.mapInArrow(
            lambda batches, searched=searched, first=not number: _search_segments(batches, searched, slack, first), FOUND
        )
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("segment", "place").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"),
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("hit_from", "hit_to")))).alias("hits"),
    )
    n_hit = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda seen, hit: F.struct(
            (seen.words + F.greatest(F.lit(0), hit.hit_to - F.greatest(seen.upto, hit.hit_from))).alias("words"),
            F.greatest(seen.upto, hit.hit_to).alias("upto"),
        ),
        lambda seen: seen.words.cast("long"),
    )
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "near_items", "hits")


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Index the documents in the shared folder and search them for the items."""
    return search_index(build_index(docs, fresh_dir(spark, "positional-index")), items)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the benchmark items it holds and how many of its words they cover."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    named = F.filter("items", lambda item: item.isNotNull())
    return find_contamination(spark, docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(named).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform(named, lambda item: item.cast("string"))), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
