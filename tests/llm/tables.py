"""Small document tables for the tests, with the odd rows that jobs must bear.

All texts, addresses, numbers and secrets in these tests are made up.
"""

from __future__ import annotations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, word string"
SENTENCE = "The quick brown fox jumps over the lazy dog near the old river bank today."


def documents(spark, texts, sources=None):
    """Documents 0, 1, ... plus columns whose names the jobs use themselves."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), 7, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    return [None, "", " \n\t ", "word", "é è", SENTENCE, SENTENCE, f"{SENTENCE}\n{SENTENCE}", "long " * 40_000, "a\x0bb\x1cc  d"]
