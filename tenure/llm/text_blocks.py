"""Texts as flat byte arrays, for counting without a Python object per word.

Record batches are cut into blocks of about ``BLOCK_BYTES`` of text (one text
longer than that is a block of its own), which bounds a task's memory by its
longest text. Positions in a block are byte offsets into its joined texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 20
#: So many rows at a time are copied out of a record batch.
SLICE_ROWS = 1024
#: An odd multiplier for polynomial hashes modulo 2^64, and its inverse.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class TextBlock:
    """Some rows of a batch: ``data`` holds their texts end to end, text ``i``
    at ``bounds[i]:bounds[i + 1]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each byte."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return runs(inside, self.bounds)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of flagged places; no run crosses
    from one of the parts that ``bounds`` marks into the next."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[:-1][bounds[:-1] < len(inside)]
    first[cuts] = inside[cuts]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = inside[cuts]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut record batches into blocks; a null text counts as empty."""
    slices = (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, batch.num_rows, SLICE_ROWS))
    for batch in slices:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(content or b"", np.uint8)
        first = 0
        while first < len(texts):
            after = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1)
            yield TextBlock(batch.slice(first, after - first), data[bounds[first] : bounds[after]], bounds[first : after + 1] - bounds[first])
            first = after


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one running sum.

    Equal spans have equal hashes wherever they lie; different ones agree by
    chance only, about once in 2^60 pairs. Sums modulo 2^64 of long spans can be
    made to agree on purpose, so spans above ``LONG`` bytes get an XXH64.
    """

    LONG = 512

    #: Powers of BASE and of its inverse, kept by each worker.
    powers = np.ones((2, 1), np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if SpanHashes.powers.shape[1] <= n:
            steps = np.ones((2, max(n + 1, BLOCK_BYTES)), np.uint64)
            steps[0, 1:], steps[1, 1:] = BASE, BASE_INVERSE
            SpanHashes.powers = np.cumprod(steps, axis=1)
        self.data = data
        self.sums = np.zeros(n + 1, np.uint64)
        np.multiply(data, self.powers[0, :n], out=self.sums[1:])
        self.sums[1:] += self.powers[0, :n]
        np.cumsum(self.sums, out=self.sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = scramble((self.sums[ends] - self.sums[starts]) * self.powers[1, starts])
        for i in np.flatnonzero(ends - starts > self.LONG):
            hashes[i] = xxhash.xxh64_intdigest(self.data[starts[i] : ends[i]].tobytes())
        return hashes


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combined(*parts: np.ndarray) -> np.ndarray:
    """One hash of several values, in order."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = scramble(total * np.uint64(BASE) + part.astype(np.uint64) + np.uint64(1))
    return total
