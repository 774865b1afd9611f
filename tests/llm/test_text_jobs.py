"""Jobs over single documents against plain Python versions."""

from __future__ import annotations

import gzip
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tables import LOWER, SENTENCE, documents, odd_texts

from tenure.llm import decontamination, personal_data, quality_rules, token_files, warc
from tenure.llm.text_blocks import text_blocks


def repeated_words(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    return len({i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)})


def test_quality_measures(spark):
    texts = [*odd_texts(), "Home | News | About | Sport\n" * 9 + SENTENCE, "A & B <c>\nA & B <c>\n"]
    got = {r.doc_id: r for r in quality_rules.judge_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
        lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines) == expected, text
        assert got[i].n_repeat_words == repeated_words(words), text
    assert {i for i in got if got[i].kept} == {5, 6}
    assert got[10].clean_text == SENTENCE and not got[10].kept


def test_stock_phrases_fail_lines_that_they_fill(spark):
    good = [
        f"{SENTENCE} Those who subscribe to this view read the privacy policy of each shop with care, and few others do so.",
        "They design in wood and assign into groups.",
        "We met to resign in protest.",
    ]
    bad = ["Click here to subscribe to our weekly letter.", "All rights reserved.", "(Sign in) or register to read on."]
    (row,) = quality_rules.judge_documents(documents(spark, ["\n".join([*good, *bad])])).collect()
    assert row.clean_text.split("\n") == good


def test_cleaned_documents_keep_their_columns(spark):
    docs = documents(spark, [f"Home | News | About\n{SENTENCE}", "junk | junk", None])
    rows = quality_rules.clean_documents(docs).collect()
    assert [(r.doc_id, r.text, r["count"], r.word) for r in rows] == [(0, SENTENCE, 7, "x")]


def test_index_finds_windows_as_a_scan_does(spark, tmp_path):
    random.seed(5)
    word = lambda: random.choice("ab Ab c é d7 e".split())
    texts = [" ".join(word() for _ in range(random.randint(0, 60))) for _ in range(150)] + [None, "..."]
    items = [(i, " ".join(word() for _ in range(random.choice([0, 2, 4, 5, 9])))) for i in range(40)] + [(None, "ab c d7 e"), (3, None)]
    index = decontamination.build_index(documents(spark, texts), str(tmp_path / "index"))
    found = decontamination.search_index(index, spark.createDataFrame(items, "item_id long, text string"), window=4, slack=1)
    split = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWER))
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(4, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    got = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        words, hit, held = split(text), set(), set()
        for window, of in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    held |= of
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(words), len(hit), held)
        assert held <= set(got[i].near_items)


def test_a_gap_in_a_passage_is_found_as_near(spark, tmp_path):
    docs = documents(spark, ["alpha beta gamma very delta epsilon"])
    index = decontamination.build_index(docs, str(tmp_path / "index"))
    items = spark.createDataFrame([(1, "alpha beta gamma delta epsilon")], "item_id long, text string")
    (row,) = decontamination.search_index(index, items, window=5, slack=1).collect()
    assert (row["items"], row.near_items) == ([], [1])


def test_packed_blocks_give_back_their_ids():
    rng = np.random.default_rng(0)
    for n in (1, 255, 256, 5000):
        ids = np.where(rng.random(n) < 0.05, rng.integers(0, 2**32, n), rng.integers(9, 300, n)).astype(np.uint32)
        assert (token_files.decompress(*token_files.compress(ids))[:n] == ids).all()


def test_pieces_are_encoded_as_whole_texts_are():
    from tokenizers import Tokenizer

    random.seed(1)
    parts = ["a", "é", " ", "  ", "\n", "'s", "'", ".", "9", " ", "»", "　", "the", "<|endoftext|>", "<|endof", "text|>", "中", "!"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(1000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    (block,) = text_blocks(iter([pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])]))
    with open(path, encoding="utf-8") as file:
        ids, bounds = token_files.Encoder(file.read()).encode(block)
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == expected
    assert any(50256 in e for e in expected)


def test_token_files_list_documents_in_order(spark):
    rows = sorted(token_files.encode_documents(spark, documents(spark, odd_texts())).collect())
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert rows[0].n_tokens == 1 and rows[0].ids_crc32 == zlib.crc32(b"\x02\0\0\0")


def test_personal_data_is_found_and_other_numbers_are_not(spark):
    texts = [
        "Write to jo.27@mail6.example.com or call +1 (301) 555-0346 now.",
        "é 4111 1111 1111 1111 and 4111 1111 1111 1112 from 10.0.0.255 not 10.0.0.256",
        'the token = "cb1a9fee807a05366fcb8b6c95c7c565ede51a72" here',
        "In 2024 some 1234567 people read 3.14 pages.", None, "9" * 50_000 + "@" * 10,
    ]
    found = personal_data.find_personal_data(spark, documents(spark, texts))
    rows = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.listed(found.spans).alias("spans")).collect()}
    assert rows[0] == "email:9:32,phone:41:58"
    assert rows[1].startswith("ip:") and "card:2:21" in rows[1]
    assert rows[2] == "secret:13:53"
    assert [rows[i] for i in (3, 4, 5)] == ["", "", ""]


def test_secrets_are_found_in_any_quotes_and_without(spark):
    # made up for this test, as are all secrets here
    key, random_hex = "cb1a9fee807a05366fcb8b6c95c7c565ede51a72", random.Random(7).randbytes(120).hex()
    web_token = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0.dozjgNryP4J3jVmNHl0w5N"
    texts = [
        f"key = '{key}' here", f"token = '{random_hex}'", f"Authorization: Bearer {web_token}", f'secret: "{key}=="',
        f"password={key}.", "The token economy keeps its secret ingredient, and a password protects it.",
    ]
    found = personal_data.find_personal_data(spark, documents(spark, texts))
    rows = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.listed(found.spans).alias("spans")).collect()}
    values = [key, random_hex, web_token, key + "==", key]
    places = [(text.index(value), value) for text, value in zip(texts, values)]
    assert [rows[i] for i in range(6)] == [*(f"secret:{at}:{at + len(value)}" for at, value in places), ""]


def test_derived_records_refer_to_their_response(spark):
    page = b"<title>A &amp; B</title><script>x</script><p>One<p>two <a href='/c'>three</a>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nLink: </a>\r\nLink: </b>\r\n\r\n" + page
    head = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:r:1>\r\nContent-Length: %d\r\n\r\n"
    records = [head % (b"response", len(http)) + http + b"\r\n\r\n", head % (b"request", 0), None, b"", b"junk"]
    rows = warc.derivatives(spark.createDataFrame([(r,) for r in records], "record binary")).collect()
    assert [(r.type, r.refers_to, r.source_digest) for r in rows] == [
        (kind, "<urn:r:1>", warc.digest(page)) for kind in ("metadata", "conversion")
    ]
    assert b"outlink: /c\r\n" in rows[0].record and b"title: A & B\r\n" in rows[0].record
    assert b"source-link: </a>\r\nsource-link: </b>\r\n" in rows[0].record
    assert rows[1].record.endswith(b"\r\n\r\nA & B\nOne\ntwo three\r\n\r\n")


def test_packed_pages_give_the_text_of_plain_ones():
    page = "<title>É</title><p>One <b>two</b>".encode() * 50
    halves = gzip.compress(page[:99]) + gzip.compress(page[99:])
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (halves[:40], halves[40:])) + b"0\r\n\r\n"
    raw_deflate = zlib.compressobj(wbits=-15)

    def text(headers, payload):
        http = b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + payload
        record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:r:1>\r\nContent-Length: %d\r\n\r\n" % len(http) + http
        return warc.derive(record)[1]["record"].split(b"\r\n\r\n", 1)[1]

    plain = text(b"Server: a", page)
    assert plain.count("É\nOne two".encode()) == 50
    assert text(b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunks) == plain
    assert text(b"Content-Encoding: deflate", zlib.compress(page)) == plain
    assert text(b"Content-Encoding: deflate", raw_deflate.compress(page) + raw_deflate.flush()) == plain
    # stored unpacked although the headers say otherwise, and cut off
    assert text(b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", page) == plain
    assert text(b"Content-Encoding: gzip", gzip.compress(os.urandom(9) + page)[:-9])


def test_broken_pages_take_time_in_proportion():
    for part in ("<!--", "<script>", "<title", "<a ", "<p", "<title>"):
        started = time.process_time()
        page = part * 100_000
        assert warc.title(page) == "" and not warc.LINK.findall(page)
        warc.plain_text(page)
        assert time.process_time() - started < 5
    assert warc.plain_text("a<!-- b -->c<script>d</script >e<!-- f") == "a c e<!-- f"
