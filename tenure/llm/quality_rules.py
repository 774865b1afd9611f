"""Line-first cleaning: judge each line, drop the bad ones, then judge what is left.

A line with words fails one of three kinds of rule:

* punctuation: it neither ends like a sentence nor is long enough to be a
  wrapped one, or most of its words carry stray symbols;
* navigation: it is mostly separators between short labels, or shouted;
* boilerplate: it repeats an earlier line of the text, repeats one word over
  and over, or stock phrases of web pages make up much of it.

A document is kept if the lines that pass hold at least ``MIN_KEPT`` % of its
words and it passes two whole-text rules: at least ``MIN_WORDS`` words, and at
most ``MAX_REPEATED`` % of them in five-word windows that the text repeats.

A null or empty text has no words and is rejected. Every row is judged by
itself, so repeated rows and ids get a row each and an empty table gives none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.text_blocks import WHITE, SpanHashes, TextBlock, combined, text_blocks

MIN_WORDS = 10
#: In per cent of the words.
MAX_REPEATED = 20
MIN_KEPT = 50
WINDOW = 5
#: A line without closing punctuation passes from this many words on.
WRAPPED_LINE_WORDS = 8
SYMBOLS = b"#*$%&|<>"
CLOSING = ".!?:;\"')]…”»。！？"
SEPARATORS = b"|>"
#: A line fails if this share of its words belongs to stock phrases.
STOCK_SHARE = 0.25
STOCK_PHRASES = (
    b"accept cookies", b"all rights reserved", b"click here", b"cookie policy", b"enable javascript",
    b"lorem ipsum", b"privacy policy", b"sign in", b"subscribe to", b"terms of use",
)

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_failed_lines long, n_clean_words long, clean_text string"
)


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: Letters, digits and all characters beyond ASCII.
IN_WORDS = _members(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def _per_group(groups: np.ndarray, n: int, flags: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(groups if flags is None else groups[flags], minlength=n)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those came earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    many[order[:-1][same]] = True
    return many | again, again


def _closes(block: TextBlock, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each position ends a sentence."""
    found = np.zeros(len(ends), bool)
    for mark in (c.encode() for c in CLOSING):
        hit = ends >= len(mark)
        for back, byte in enumerate(reversed(mark), 1):
            hit &= block.data[np.maximum(ends - back, 0)] == byte
        found |= hit
    return found


def judge_block(block: TextBlock, with_text: bool) -> pa.RecordBatch:
    """The measures of each text of a block, and its text without the failing lines."""
    data, n = block.data, len(block)
    white = WHITE[data]
    starts, ends = block.runs(~white)
    texts = block.texts_of(starts)
    n_words = _per_group(texts, n)
    hashes = SpanHashes(data)
    words = hashes(starts, ends)

    # five-word windows that their text holds twice or more
    m = max(0, len(words) - WINDOW + 1)
    whole = texts[:m] == texts[WINDOW - 1 :]
    windows = combined(texts[:m], *(words[i : i + m] for i in range(WINDOW)))
    again = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(whole)[_repeats(windows[whole])[0]]
    np.add.at(again, at, 1)
    np.add.at(again, at + WINDOW, -1)
    repeated = np.cumsum(again)[:-1] > 0

    line_starts, line_ends = block.runs(data != 10)
    first_word, after_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    some = after_word > first_word
    line_starts, line_ends, first_word, after_word = (x[some] for x in (line_starts, line_ends, first_word, after_word))
    line_texts = block.texts_of(line_starts)
    duplicate = _repeats(combined(line_texts, hashes(line_starts, line_ends)))[1]

    def in_lines(flags: np.ndarray, a: np.ndarray = first_word, b: np.ndarray = after_word) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[b] - sums[a]

    length = after_word - first_word
    symbol = _members(SYMBOLS)[data]
    marked = np.concatenate([[0], np.cumsum(symbol, dtype=np.int64)])
    littered = marked[ends] - marked[starts] > 0
    separator = (ends - starts == 1) & _members(SEPARATORS)[data[starts]]
    same_word = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
    upper, lower = (in_lines((data >= a) & (data < a + 26), line_starts, line_ends) for a in (65, 97))

    last_word_end = ends[after_word - 1]
    punctuation = (~_closes(block, last_word_end) & (length < WRAPPED_LINE_WORDS)) | (in_lines(littered) > 0.5 * length)
    navigation = (in_lines(separator) >= 0.25 * length) | ((upper > lower) & (upper >= 10))
    boilerplate = duplicate | ((length >= 4) & (in_lines(same_word) > 0.5 * length))
    folded = data.tobytes().lower()
    stock = np.zeros(len(words), bool)
    for phrase in STOCK_PHRASES:
        at = folded.find(phrase)
        while at >= 0:
            after = at + len(phrase)
            line = int(np.searchsorted(line_starts, at, side="right")) - 1
            first, last = line_starts[line], line_ends[line]
            if after <= last and (at == first or not IN_WORDS[data[at - 1]]) and (after == last or not IN_WORDS[data[after]]):
                stock[np.searchsorted(ends, at, side="right") : np.searchsorted(starts, after)] = True
            at = folded.find(phrase, at + 1)
    boilerplate |= in_lines(stock) >= np.maximum(STOCK_SHARE * length, 1)
    failed = punctuation | navigation | boilerplate

    clean = None
    if with_text:
        keep = ~failed
        lines = [data[a:b].tobytes().decode() for a, b in zip(line_starts[keep], line_ends[keep], strict=True)]
        cuts = np.searchsorted(line_texts[keep], np.arange(n + 1))
        clean = ["\n".join(lines[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [
            block.rows.column("doc_id").cast(pa.int64()),
            pa.array(n_words),
            pa.array(block.totals(~white & ((data & 0xC0) != 0x80))),
            pa.array(block.totals(symbol)),
            pa.array(_per_group(line_texts, n, duplicate)),
            pa.array(_per_group(texts, n, repeated)),
            pa.array(_per_group(line_texts, n)),
            pa.array(_per_group(line_texts, n, failed)),
            pa.array(np.bincount(line_texts, length * ~failed, n).astype(np.int64)),
            pa.array(clean, pa.string()) if with_text else pa.nulls(n, pa.string()),
        ],
        names=[field.split()[0] for field in RESULT.split(", ")],
    )


def passes(judged: pa.RecordBatch) -> pa.Array:
    """The verdict on each row of ``judge_block``."""
    n_words, repeated, clean = (judged.column(name).to_numpy() for name in ("n_words", "n_repeat_words", "n_clean_words"))
    return pa.array((n_words >= MIN_WORDS) & (100 * repeated <= MAX_REPEATED * n_words) & (100 * clean >= MIN_KEPT * n_words))


def judge_documents(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """One row for each document: its measures, the verdict ``kept`` and, if
    asked for, ``clean_text``, its lines that passed."""
    judged = docs.select("doc_id", "text").mapInArrow(
        lambda batches: (judge_block(b, with_text) for b in text_blocks(batches)), RESULT
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & (100 * F.col("n_clean_words") >= MIN_KEPT * F.col("n_words"))})


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, without failing lines."""
    names = docs.columns

    def cleaned(batches):
        for block in text_blocks(batches):
            judged = judge_block(block, with_text=True)
            rows = block.rows.set_column(names.index("text"), "text", judged.column("clean_text"))
            yield rows.filter(passes(judged))

    return docs.mapInArrow(cleaned, docs.schema)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and whole-text quality measures of every document, with the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_documents(docs, with_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_failed_lines", "n_clean_words",
    )
