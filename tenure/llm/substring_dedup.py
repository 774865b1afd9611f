"""Removal of long substrings that occur more than once in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere
else, in the same document or in another. Strings are judged on the input, not
on what is left of it, so every copy goes.

1. Of the grams (``GRAM`` bytes) in a string of ``LENGTH`` bytes, the one with
   the smallest hash is its anchor. Equal strings have equal anchors, so only
   the surroundings of anchors that occur twice need to be compared.
2. Equal surroundings repeat as a whole. Different ones around the same gram
   are cut into cells, and the suffixes of the cell sequences are sorted:
   strings that may be equal start in neighbouring suffixes. Their bytes are
   then compared by hash.
3. A gram with over ``CROWDED`` different surroundings is split into longer
   strings around it, for a quarter of the starts each, until no string is
   crowded. Surroundings that agree in such a part repeat there, and one of
   them goes on for all. The last strings are ``LENGTH`` bytes long and need no sorting.

Suffixes are sorted by linear grouping: see ``suffix_order``.

Null texts count as empty. Texts shorter than ``LENGTH`` stay whole. Texts are
told apart by a 64-bit hash and their length, so ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shared_tables import stored
from tenure.llm.text_blocks import SpanHashes, combined, runs, text_blocks

LENGTH = 200
GRAM = 80
CELL = 20
CROWDED = 1000
#: Bytes of text, and rows of surroundings, that a task works on at a time.
SMALL_BLOCK = 1 << 18
SMALL_ROWS = 2000
#: A string of LENGTH bytes around a gram has so many whole cells, the gram being one.
WHOLE_CELLS = (LENGTH - GRAM) // CELL
#: An anchor is ``at`` in the text that ``name`` and ``n_bytes`` tell.
ANCHORS = "name long, n_bytes int, at int, gram long, around long"
#: ``starts`` from ``first`` to ``last`` count from the start of ``body``, where the gram is at ``lead``.
BODIES = "key long, content long, gram long, around long, lead int, first int, last int, body binary"
REPEATS = "gram long, around long, begin int, end int"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, in linear time.

    A suffix belongs to the group of its longest Lyndon prefix. Groups start
    out by first symbol and are taken in descending order: each member's
    previous smaller suffix, which has not been taken yet, has its prefix
    extended by the group's, and moves to a new group just above its own. Then
    the order within groups follows from the suffix behind each prefix: in
    ascending order, each suffix hands the next place in their groups to those
    whose prefix it follows.
    """
    n = len(symbols)
    _, first_group = np.unique(symbols, return_inverse=True)
    group = first_group.tolist()
    n_groups = max(group, default=-1) + 1
    members = [part.tolist() for part in np.split(np.argsort(first_group, kind="stable"), np.cumsum(np.bincount(first_group))[:-1])] if n else []
    length, below, above = [1] * n_groups, list(range(-1, n_groups - 1)), list(range(1, n_groups + 1))
    untaken = list(range(n))  # leads to the nearest suffix at or before this one that is not taken
    descending = []
    now = n_groups - 1
    while now >= 0:
        here = [i for i in members[now] if group[i] == now]
        members[now] = here
        descending.append(now)
        for i in here:
            untaken[i] = i - 1
        followers: dict[int, int] = {}
        for i in here:
            p = i - 1
            while p >= 0 and untaken[p] != p:
                p = untaken[p]
            while i > p + 1 and untaken[i] != p:
                untaken[i], i = p, untaken[i]
            if p >= 0:
                followers[p] = followers.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in followers.items():
            moved.setdefault((times, group[p]), []).append(p)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, over = len(length), above[old]
            length.append(length[old] + times * length[now])
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
            members.append(moved[times, old])
            for p in moved[times, old]:
                group[p] = new
        now = below[now]

    sizes = np.bincount(group, minlength=len(length))[descending[::-1]]
    place = np.zeros(len(length), np.int64)
    place[descending[::-1]] = np.cumsum(sizes) - sizes
    place = place.tolist()
    # those whose prefix ends at the same suffix form a chain
    latest, earlier = [-1] * (n + 1), [-1] * n
    for i, g in enumerate(group):
        behind = i + length[g]
        earlier[i], latest[behind] = latest[behind], i
    order = [n] * (n + 1)
    for rank in range(-1, n):
        i = latest[order[rank]]
        while i >= 0:
            g = group[i]
            order[place[g]] = i
            place[g] += 1
            i = earlier[i]
    order.pop()
    return np.array(order, np.int64)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def _named(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(
        *columns, "text", F.xxhash64("text").alias("name"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")
    )


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    starts = LENGTH - GRAM + 1
    for block in text_blocks(batches, block_bytes=SMALL_BLOCK):
        if len(block.data) < LENGTH:
            continue
        hashes = SpanHashes(block.data)
        at = np.arange(len(block.data) - GRAM + 1)
        grams = hashes(at, at + GRAM)
        least = _smallest(grams, starts)
        # strings that would cross into the next text have no anchor
        crossing = np.zeros(len(least) + LENGTH, np.int32)
        np.add.at(crossing, np.maximum(block.bounds[1:-1] - LENGTH + 1, 0), 1)
        np.add.at(crossing, np.minimum(block.bounds[1:-1], len(least)), -1)
        least[np.cumsum(crossing)[: len(least)] > 0] = 0
        none = np.zeros(starts - 1, np.uint64)
        at = np.flatnonzero(~_smallest(~np.concatenate([none, least, none]), starts) == grams)
        text = block.texts_of(at)
        low = np.maximum(at - LENGTH + GRAM, block.bounds[text])
        high = np.minimum(at + LENGTH, block.bounds[text + 1])
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("name").take(pa.array(text)),
                block.rows.column("n_bytes").take(pa.array(text)),
                pa.array((at - block.bounds[text]).astype(np.int32)),
                pa.array(grams[at].view(np.int64)),
                pa.array(combined(hashes(low, high), at - low, high - at).view(np.int64)),
            ],
            names=[field.split()[0] for field in ANCHORS.split(", ")],
        )


def _cut_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of the anchors listed with each text."""
    for block in text_blocks(batches, block_bytes=SMALL_BLOCK):
        lists = block.rows.column("wanted")
        text = np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
        wanted = lists.flatten()
        at = wanted.field("at").to_numpy() + block.bounds[text]
        low, high = np.maximum(at - LENGTH + GRAM, block.bounds[text]), np.minimum(at + LENGTH, block.bounds[text + 1])
        data, gram, around = block.data.tobytes(), wanted.field("gram"), wanted.field("around")
        yield pa.RecordBatch.from_arrays(
            [
                gram,
                around,
                gram,
                around,
                pa.array((at - low).astype(np.int32)),
                pa.array(np.zeros(len(at), np.int32)),
                pa.array((high - low - LENGTH).astype(np.int32)),
                pa.array([data[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary()),
            ],
            names=[field.split()[0] for field in BODIES.split(", ")],
        )


def _ints(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy().astype(np.int64) for name in names]


def _joined(batch: pa.RecordBatch) -> tuple[SpanHashes, np.ndarray]:
    """Hashes over all bodies of a batch, and where each body starts."""
    bodies = batch.column("body").cast(pa.large_binary())
    _, offsets, content = bodies.buffers()
    bounds = np.frombuffer(offsets, np.int64)[bodies.offset : bodies.offset + len(bodies) + 1]
    return SpanHashes(np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]), bounds[:-1] - bounds[0]


def _once(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One body for each key and content, and the repeats that the others are:
    strings from the same starts of equal contents are equal."""
    body = [field.split()[0] for field in BODIES.split(", ") if not field.startswith(("key", "content"))]
    copies = bodies.groupBy("key", "content").agg(F.count("*").alias("n"), F.min(F.struct("gram", "around", "first")).alias("chosen"))
    place = F.struct("gram", "around", "first")
    many = bodies.join(copies.where("n > 1"), ["key", "content"], "left")
    chosen = many.where(F.col("n").isNull() | (place == F.col("chosen"))).select("key", "content", *body)
    return chosen, many.where("n > 1").select("gram", "around", "first", F.col("last") + LENGTH)


def _split(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each body once for every ``width`` of its starts, by what all strings
    from these starts have in common."""
    for batch in batches:
        hashes, base = _joined(batch)
        lead, first, last = _ints(batch, "lead", "first", "last")
        for low in range(GRAM - LENGTH, 1, width):
            a, b = np.maximum(first, lead + low), np.minimum(last, lead + low + width - 1)
            some = np.flatnonzero(a <= b)
            common = hashes((base + lead)[some] + low + width - 1, (base + lead)[some] + low + LENGTH)
            content = combined(hashes((base + a)[some], (base + b)[some] + LENGTH), (a - lead)[some] + LENGTH)
            part = batch.take(pa.array(some))
            for name, values in {
                "key": combined(common, np.full(len(some), low + LENGTH)).view(np.int64),
                "content": content.view(np.int64),
                "first": a[some].astype(np.int32),
                "last": b[some].astype(np.int32),
            }.items():
                part = part.set_column(part.schema.get_field_index(name), name, pa.array(values))
            yield part


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by key into batches that share no key."""
    rest = None
    for batch in (batch.slice(at, SMALL_ROWS) for batch in batches for at in range(0, batch.num_rows, SMALL_ROWS)):
        rest = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        keys = rest.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield rest.slice(0, cut)
            rest = rest.slice(cut)
    if rest is not None:
        yield rest


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of all bodies, cell by cell, and compare the strings
    that start in neighbours."""
    for batch in _whole_keys(batches):
        hashes, base = _joined(batch)
        lead, first, last = _ints(batch, "lead", "first", "last")
        keys = batch.column("key").to_numpy().view(np.uint64)
        # cell edges relative to the gram, which is one cell
        edges = np.concatenate([np.arange(GRAM - LENGTH, 1, CELL), np.arange(GRAM, LENGTH + 1, CELL)])
        edge = np.clip(lead[:, None] + edges, first[:, None], last[:, None] + LENGTH) + base[:, None]
        n, cells = len(base), len(edges) - 1
        symbols = np.empty((n, cells + 1), np.int64)
        symbols[:, :cells] = ((hashes(edge[:, :-1], edge[:, 1:]) ^ keys[:, None]) >> np.uint64(1)).view(np.int64)
        symbols[:, cells] = -1
        symbols = symbols.reshape(-1)
        # a string that repeats has no cell that occurs once
        _, which, times = np.unique(symbols, return_inverse=True, return_counts=True)
        first_cell, end_cell = runs((times[which] > 1) & (symbols >= 0), np.arange(0, len(symbols) + 1, cells + 1))
        long_enough = end_cell - first_cell >= WHOLE_CELLS
        kept = np.zeros(len(symbols) + 1, np.int8)
        kept[first_cell[long_enough]], kept[end_cell[long_enough]] = 1, -1
        ends = np.flatnonzero(kept < 0)
        kept = np.flatnonzero((np.cumsum(kept) > 0) | (kept < 0))
        # the end of each run is a symbol of its own, below all others
        sequence = np.append(symbols, -1)[kept]
        sequence[np.searchsorted(kept, ends)] = -1 - np.arange(len(ends))
        order = suffix_order(sequence)
        order = order[order <= len(sequence) - WHOLE_CELLS]
        one, next_one = order[:-1], order[1:]
        alike = np.ones(len(one), bool)
        for step in range(WHOLE_CELLS):
            alike &= sequence[one + step] == sequence[next_one + step]
        one, next_one = kept[one], kept[next_one]
        found = np.zeros(len(symbols), bool)
        found[one[alike]] = found[next_one[alike]] = True
        body, cell = np.divmod(np.flatnonzero(found), cells + 1)
        # all strings whose first whole cell this is
        body, start = np.repeat(body, CELL), (np.repeat(lead[body] + edges[cell], CELL) - np.tile(np.arange(CELL), len(body)))
        inside = (start >= first[body]) & (start <= last[body])
        body, start = body[inside], start[inside]
        # neighbouring anchors have text in common: only strings with the same anchor in the same place are two
        strings = combined(hashes(base[body] + start, base[body] + start + LENGTH), keys[body], start - lead[body])
        _, which, times = np.unique(strings, return_inverse=True, return_counts=True)
        body, start = body[times[which] > 1], start[times[which] > 1]
        sort = np.lexsort([start, body])
        body, start = body[sort], start[sort]
        new = np.ones(len(body) + 1, bool)
        new[1:-1] = (np.diff(body) > 0) | (np.diff(start) > 1)
        begin, end = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("gram").take(pa.array(body[begin])),
                batch.column("around").take(pa.array(body[begin])),
                pa.array(start[begin].astype(np.int32)),
                pa.array((start[end] + LENGTH).astype(np.int32)),
            ],
            names=[field.split()[0] for field in REPEATS.split(", ")],
        )


def _sorted_repeats(spark: SparkSession, bodies: DataFrame, crowded: int) -> DataFrame:
    """What repeats in different surroundings of the same gram."""
    width, found = LENGTH - GRAM + 1, None
    while True:
        sizes = stored(spark, bodies.groupBy("key").agg(
            F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("same")
        ).where("n > 1"), "string-counts")
        sized = bodies.join(sizes, "key")
        columns = [field.split()[0] for field in BODIES.split(", ")]
        few = sized.where(~F.col("same") & (F.col("n") <= crowded)).select(columns)
        now = few.repartition("key").sortWithinPartitions("key").mapInArrow(_repeats, REPEATS).union(
            sized.where("same").select("gram", "around", "first", F.col("last") + LENGTH)
        )
        found = now if found is None else found.union(now)
        many = ~F.col("same") & (F.col("n") > crowded)
        if sizes.where(many).isEmpty():
            return found
        width = -(-width // 4)
        longer = stored(spark, sized.where(many).select(columns).mapInArrow(
            lambda batches, width=width: _split(batches, width), BODIES
        ), "longer-strings")
        once, copied = _once(longer)
        bodies, found = stored(spark, once, "distinct-strings"), found.union(copied)


def repeated_spans(spark: SparkSession, docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``name, n_bytes, spans``: for each text with repeated strings, the bytes
    they cover. Spans may overlap."""
    anchors = _named(docs).where(F.col("n_bytes") >= LENGTH).mapInArrow(_anchors, ANCHORS)
    repeated = anchors.groupBy("gram").count().where("count > 1").select("gram")
    located = stored(spark, anchors.join(repeated, "gram", "left_semi").distinct(), "anchors")
    surroundings = stored(spark, located.groupBy("gram", "around").agg(
        F.count("*").alias("times"), F.min(F.struct("name", "n_bytes", "at")).alias("place")
    ), "surroundings")
    different = surroundings.groupBy("gram").count().where("count > 1").select("gram")
    wanted = surroundings.join(different, "gram", "left_semi").groupBy("place.name", "place.n_bytes").agg(
        F.collect_list(F.struct("place.at", "gram", "around")).alias("wanted")
    )
    texts = _named(docs).where(F.col("n_bytes") >= LENGTH).groupBy("name", "n_bytes").agg(F.min("text").alias("text"))
    bodies = stored(spark, texts.join(wanted, ["name", "n_bytes"]).select("text", "wanted").mapInArrow(_cut_bodies, BODIES), "surrounding-text")

    low = F.greatest(F.col("at") - (LENGTH - GRAM), F.lit(0))
    whole = located.join(surroundings.where("times > 1").select("gram", "around"), ["gram", "around"], "left_semi").select(
        "name", "n_bytes", low.alias("begin"), F.least(F.col("at") + LENGTH, "n_bytes").alias("end")
    )
    # all strings around a gram contain it, so together they cover one span
    covered = _sorted_repeats(spark, bodies, crowded).groupBy("gram", "around").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    partly = located.join(covered, ["gram", "around"]).select(
        "name", "n_bytes", (low + F.col("begin")).alias("begin"), (low + F.col("end")).alias("end")
    )
    return whole.union(partly).groupBy("name", "n_bytes").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, block_bytes=SMALL_BLOCK):
        spans = block.rows.column("spans")
        text = np.repeat(np.arange(len(block)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        flat = spans.flatten()
        change = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(change, block.bounds[text] + flat.field("begin").to_numpy(), 1)
        np.add.at(change, block.bounds[text] + flat.field("end").to_numpy(), -1)
        gone = np.cumsum(change)[:-1] > 0
        copied = block.rows.column("copied").fill_null(False).to_numpy(zero_copy_only=False)
        gone |= np.repeat(copied & (np.diff(block.bounds) >= LENGTH), np.diff(block.bounds))
        removed, (first, _) = block.totals(gone), block.runs(gone)
        kept = np.diff(block.bounds) - removed
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("doc_id").cast(pa.int64()),
                pa.array(np.diff(block.bounds)),
                pa.array(removed),
                pa.array(np.bincount(block.texts_of(first), minlength=len(block)).astype(np.int64)),
                pa.Array.from_buffers(
                    pa.large_binary(), len(block),
                    [None, pa.py_buffer(np.concatenate([[0], np.cumsum(kept)]).astype(np.int64)), pa.py_buffer(block.data[~gone].tobytes())],
                ).cast(pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(spark: SparkSession, docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: the bytes left of each
    document. They may begin or end inside a character."""
    spans = repeated_spans(spark, docs, crowded)
    named = _named(docs, "doc_id")
    copies = named.select("name", "n_bytes").groupBy("name", "n_bytes").count().where("count > 1")
    known = stored(spark, spans.join(copies, ["name", "n_bytes"], "full").select(
        "name", "n_bytes", "spans", F.col("count").isNotNull().alias("copied")
    ), "repeated-spans")
    return named.join(known, ["name", "n_bytes"], "left").select("doc_id", "text", "spans", "copied").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
