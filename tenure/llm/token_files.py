"""Write a corpus as token ids in compressed blocks, and read it back.

Documents are encoded with a given tokenizer, each closed by an end id, and
written in ascending order of their ids. The files are Parquet; each row holds
the ids of some consecutive documents in blocks of ``BLOCK`` values. A block is
packed by patched frame of reference:

* its minimum is subtracted from all values;
* the low bits of each value are packed at the width that ``PACKED_SHARE`` of
  the values fit into;
* the others put their place and their high bits in an exception list.

A row also lists where each block starts, so that a reader can open any of them
alone, and where each document does.

Null texts are empty: they give the end id alone. The name of an added token in a
text, such as ``<|endoftext|>``, gives that token's id. Documents without an id come first, and those with the
same id are ordered by a hash of their text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.text_blocks import WHITE, SpanHashes, TextBlock, text_blocks
from tenure.sources.workspace import fresh_dir

END_ID = 2
BLOCK = 256
PACKED_SHARE = 0.9
#: A worker keeps the ids of so many pieces of text; it encodes others again
#: in each block that holds them.
KNOWN_PIECES = 400_000

ROW = (
    "first_in_part long, n_ids long, doc_ids array<long>, doc_bounds array<int>, "
    "block_starts array<int>, blocks binary"
)


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


LETTER = _table((65, 90), (97, 122))
#: ASCII punctuation but for the apostrophe, which may join the letters after it.
PUNCTUATION = _table((33, 38), (40, 47), (58, 64), (91, 96), (123, 126))
#: Bytes that no white space character begins with.
SOLID = ~(WHITE | _table((0, 32), (0xC2, 0xC2), (0xE1, 0xE3)))


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct piece of text once.

    Such a tokenizer encodes words one by one. Texts are cut where a word must
    begin: at a single space before a solid character, which belongs to the
    word after it, and between a letter and punctuation. Names of added tokens
    are pieces of their own.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = sorted(self.tokenizer.get_added_tokens_decoder().values(), key=lambda token: -len(token.content.encode()))
        self.added = [token.content.encode() for token in added]
        self.any_added = re.compile(b"|".join(map(re.escape, self.added)))
        # such tokens depend on what is around them, so that their texts stay in one piece
        self.whole_texts = any(token.lstrip or token.rstrip or token.single_word or token.normalized for token in added)
        self.by_word = not any(name.isalpha() for name in self.added)
        # hashes of known pieces in ascending order, with their numbers
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece. An ASCII word is one unit to the tokenizer's
        model, to which a space before it is the letter \u0120."""
        model, found, rest = self.tokenizer.model, [], []
        for number, piece in enumerate(pieces):
            word = piece[piece[0] == " " :]
            if self.by_word and word.isascii() and word.isalpha():
                found.append([token.id for token in model.tokenize(word if word is piece else "\u0120" + word)])
            else:
                found.append([])
                rest.append(number)
        encodings = self.tokenizer.encode_batch_fast([pieces[number] for number in rest], add_special_tokens=False)
        for number, encoding in zip(rest, encodings, strict=True):
            found[number] = encoding.ids
        return found

    def _keep_added(self, cut: np.ndarray, block: TextBlock) -> None:
        """Move the cuts so that names of added tokens stay whole."""
        text = block.data.tobytes()
        if not any(name in text for name in self.added):
            return
        found = []
        for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            spans = [match.span() for match in self.any_added.finditer(text, a, b)]
            found += [(a, b)] if spans and self.whole_texts else spans
        for a, b in found:
            # white space before a name ends its stretch of text, and is not cut
            cut[max(a - 1, 0) : b] = False
        edges = np.array(found, np.int64).ravel()
        cut[edges[edges < len(cut)]] = True

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin."""
        data = block.data
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 32) & SOLID[data[1:]]
        cut[1:] |= PUNCTUATION[data[1:]] & LETTER[data[:-1]]
        self._keep_added(cut, block)
        cut[block.bounds[:-1][block.bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        piece, hashes = pd.factorize(SpanHashes(data)(starts, ends))
        first = np.flatnonzero(np.diff(np.maximum.accumulate(piece), prepend=-1))
        place = np.searchsorted(self.known, hashes)
        numbers = np.full(len(hashes), -1)
        seen = np.flatnonzero(np.append(self.known, np.uint64(0))[place] == hashes)
        seen = seen[place[seen] < len(self.known)]
        numbers[seen] = self.numbers[place[seen]]
        lengths, ids = self.lengths, self.ids
        new = np.flatnonzero(numbers < 0)
        if len(new):
            text = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            found = self._encode_pieces([text[a:b].decode() for a, b in spans])
            numbers[new] = len(lengths) + np.arange(len(new))
            lengths = np.concatenate([lengths, np.fromiter(map(len, found), np.int64, len(found))])
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            if len(lengths) <= KNOWN_PIECES:
                self.lengths, self.ids = lengths, ids
                new = new[np.argsort(hashes[new])]
                self.known = np.insert(self.known, place[new], hashes[new])
                self.numbers = np.insert(self.numbers, place[new], numbers[new])
        number = numbers[piece]
        bounds = np.concatenate([[0], np.cumsum(lengths[number])])
        origin = (np.cumsum(lengths) - lengths)[number] - bounds[:-1]
        encoded = ids[np.repeat(origin, lengths[number]) + np.arange(bounds[-1])]
        return encoded, bounds[np.searchsorted(starts, block.bounds)]


def pack(low: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values of ``width`` bits as rows of ``width`` 64-bit words."""
    lanes, words = np.ascontiguousarray(low.T), np.zeros((width, len(low)), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes, words = np.zeros((64, len(words)), np.uint64), np.ascontiguousarray(words.T)
    for lane in range(64 if width else 0):
        word, shift = divmod(lane * width, 64)
        lanes[lane] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[lane] |= words[word + 1] << np.uint64(64 - shift)
    return np.ascontiguousarray(lanes.T) & np.uint64((1 << width) - 1)


#: What a block begins with: minimum, number of exceptions, width of the packed bits.
HEAD = np.dtype([("minimum", "<u4"), ("exceptions", "<u2"), ("width", "<u2")])


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ids as bytes, and the byte at which each starts. The last
    block is filled up with its last id."""
    n_blocks = -(-len(ids) // BLOCK)
    values = np.pad(ids, (0, n_blocks * BLOCK - len(ids)), mode="edge").reshape(n_blocks, BLOCK).astype(np.uint64)
    head = np.zeros(n_blocks, HEAD)
    head["minimum"] = values.min(axis=1)
    values -= head["minimum"][:, None].astype(np.uint64)
    nth = int(PACKED_SHARE * (BLOCK - 1))
    width = np.frexp(np.partition(values, nth, axis=1)[:, nth].astype(np.float64))[1]
    high = values >> width[:, None].astype(np.uint64)
    block, place = np.nonzero(high)
    head["width"], head["exceptions"] = width, np.bincount(block, minlength=n_blocks)
    sizes = HEAD.itemsize + BLOCK // 8 * width + 5 * head["exceptions"].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    out[starts[:, None] + np.arange(HEAD.itemsize)] = head.view(np.uint8).reshape(n_blocks, -1)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        low = values[rows] & np.uint64((1 << int(w)) - 1)
        packed = pack(low.reshape(-1, 64), int(w)).view(np.uint8).reshape(len(rows), -1)
        out[starts[rows][:, None] + HEAD.itemsize + np.arange(packed.shape[1])] = packed
    # exceptions: all places of the block, then all high parts
    nth = np.arange(len(block)) - np.searchsorted(block, block)
    at = starts[block] + HEAD.itemsize + BLOCK // 8 * width[block]
    out[at + nth] = place
    parts = high[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(at + head["exceptions"][block] + 4 * nth)[:, None] + np.arange(4)] = parts
    return out, starts


def decompress(blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at the given bytes."""
    head = blocks[starts[:, None] + np.arange(HEAD.itemsize)].view(HEAD).reshape(-1)
    width, count = head["width"].astype(np.int64), head["exceptions"].astype(np.int64)
    values = np.zeros((len(starts), BLOCK), np.uint64)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        words = blocks[starts[rows][:, None] + HEAD.itemsize + np.arange(BLOCK // 8 * w)].view(np.uint64)
        values[rows] = unpack(words.reshape(-1, w), int(w)).reshape(len(rows), BLOCK)
    block = np.repeat(np.arange(len(starts)), count)
    nth = np.arange(len(block)) - np.searchsorted(block, block)
    at = starts[block] + HEAD.itemsize + BLOCK // 8 * width[block]
    high = blocks[(at + count[block] + 4 * nth)[:, None] + np.arange(4)].view("<u4").reshape(-1)
    values[block, blocks[at + nth]] |= high.astype(np.uint64) << width[block].astype(np.uint64)
    return (values + head["minimum"][:, None]).astype(np.uint32).reshape(-1)


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _encode_rows(batches: Iterator[pa.RecordBatch], tokenizer, end_id: int) -> Iterator[pa.RecordBatch]:
    # a worker's copy of the broadcast lives on between tasks, and the encoder with it
    opened, written = tokenizer.value, 0
    encoder = opened.get("encoder") or Encoder(opened["json"])
    opened["encoder"] = encoder
    for block in text_blocks(batches):
        ids, bounds = encoder.encode(block)
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        packed, starts = compress(ids)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([written]),
                pa.array([len(ids)]),
                _list(block.rows.column("doc_id").cast(pa.int64())),
                _list(pa.array(bounds, pa.int32())),
                _list(pa.array(starts, pa.int32())),
                pa.array([packed.tobytes()], pa.binary()),
            ],
            names=[field.split()[0] for field in ROW.split(", ")],
        )
        written += len(ids)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode all documents into a new folder."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast({"json": file.read()})
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (
        docs.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: _encode_rows(batches, tokenizer, end_id), ROW)
        .withColumn("part", F.spark_partition_id())
        .write.parquet(path)
    )


def _decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            starts, bounds = (row[name].values.to_numpy().astype(np.int64) for name in ("block_starts", "doc_bounds"))
            ids = decompress(np.frombuffer(row["blocks"].as_buffer(), np.uint8), starts)[: bounds[-1]]
            content = pa.py_buffer(ids.astype("<u4"))
            offsets = pa.py_buffer((4 * bounds).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    row["doc_ids"].values,
                    pa.array(row["first"].as_py() + bounds[:-1]),
                    pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content]),
                ],
                names=["doc_id", "start", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: how many ids precede the document in the whole
    corpus, and its own as little-endian unsigned 32-bit integers."""
    rows = spark.read.parquet(path)
    # one row for each written partition, so their number bounds this table
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    return (
        rows.join(F.broadcast(parts), "part")
        .select((F.col("before") + F.col("first_in_part")).alias("first"), "doc_ids", "doc_bounds", "block_starts", "blocks")
        .mapInArrow(_decode_rows, "doc_id long, start long, ids binary")
    )


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents as token ids, and sum up what the files hold of each.

    The tokenizer is by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(spark, docs, tokenizer_file)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of documents written to the shared
    folder and read back."""
    path = fresh_dir(spark, "token-ids")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
