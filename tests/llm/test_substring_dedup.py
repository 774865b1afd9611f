"""Repeated substrings, against a comparison of every string with all others."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from tables import documents, odd_texts

from tenure.llm.substring_dedup import LENGTH, remove_repeats, suffix_order


def test_suffixes_come_in_order():
    random.seed(1)
    for _ in range(3000):
        symbols = [random.randrange(random.choice([1, 2, 3, 5])) for _ in range(random.randrange(14))]
        assert suffix_order(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def expected(texts):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        yield len(d), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()


def texts_with_repeats():
    """Passages of about the length that counts, whole, edited and in different places."""
    random.seed(2)
    text = lambda n: "".join(random.choices("abcdé ", k=n))
    passages = [text(n) for n in (120, 170, 185, 190, 199, 200, 230, 400, 900)]
    texts = [text(300) + "".join(random.choice(passages) + text(random.choice([0, 1, 5, 150])) for _ in range(3)) for _ in range(120)]
    for passage in passages[-2:]:
        for _ in range(40):
            at = random.randrange(len(passage))
            texts.append(text(9) + passage[:at] + "X" + passage[at + 1 :])
    return [*texts, texts[0], texts[0], "ab" * 300, "a" * 199, "a" * 200, "b" * 201, *[t for t in odd_texts() if len(t or "") < 9999]]


@pytest.mark.parametrize("crowded", [1000, 3])
def test_repeats_go_and_the_rest_stays(spark, crowded):
    texts = texts_with_repeats()
    rows = remove_repeats(spark, documents(spark, texts), crowded).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows}
    assert got == dict(enumerate(expected(texts)))


def test_empty_table(spark):
    assert remove_repeats(spark, documents(spark, [None]).where("doc_id < 0")).count() == 0
