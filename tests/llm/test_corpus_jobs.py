"""Jobs over whole tables: groups, shares, models and the pipeline."""

from __future__ import annotations

import random
from collections import Counter
from types import SimpleNamespace

import corpus_pipeline
import numpy as np
from pyspark.ml.linalg import Vectors
from tables import SENTENCE, documents, odd_texts

from tenure.llm import mixing, quality_model, simhash
from tenure.llm.shared_tables import components

SIGN = 1 << 63


def linked(prints, bits=2):
    """Every print's component by comparing all pairs."""
    component = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if component[a] != component[b] and (a ^ b).bit_count() <= bits:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {p: new if c == old else c for p, c in component.items()}
    return {frozenset(p for p in prints if component[p] == c) for c in set(component.values())}


def test_links_join_what_all_pairs_join(spark):
    random.seed(1)
    prints = [0]
    for _ in range(250):  # a walk that crowds some cells
        prints.append(random.choice(prints[-80:]) ^ 1 << random.randrange(64) ^ 1 << random.randrange(64) ^ (random.random() < 0.5) << 7)
    prints = sorted(set(prints))
    signed = {p - 2 * SIGN if p >= SIGN else p: p for p in prints}
    links = simhash.links(spark, spark.createDataFrame([(p,) for p in signed], "print long"))
    of = {r.node: r.component for r in components(spark, links).collect()}
    groups = {}
    for s, p in signed.items():
        groups.setdefault(of.get(s, s), set()).add(p)
    assert {frozenset(g) for g in groups.values()} == linked(prints)


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.component for r in components(spark, links).collect()} == {0, 100}


def test_copies_share_a_component(spark):
    rows = {r.doc_id: r for r in simhash.near_duplicates(spark, documents(spark, odd_texts())).collect()}
    assert rows[5].component_id == rows[6].component_id == 5
    assert {rows[i].component_id for i in range(3)} == {0} and rows[0].print == 0


def test_sources_give_their_share(spark):
    random.seed(3)
    sources = random.choices(["a", "b", "c", None], [60, 25, 10, 5], k=4000)
    docs = documents(spark, ["w " * random.randint(0, 20) for _ in sources], sources)
    rows = mixing.mix_counts(spark, docs).collect()
    total = sum(r["size"] for r in rows)
    own = {s: sum(r["size"] for r in rows if r.source == s) for s in set(sources)}
    target, free = {}, dict(zip(["a", "b", "c", None], [1, 2, 3, 1], strict=True))
    while free:
        level = (total - sum(target.values())) / sum(free.values())
        full = [s for s in free if level * free[s] > 3 * own[s]]
        target |= {s: 3 * own[s] for s in full} or {s: level * w for s, w in free.items()}
        free = {s: w for s, w in free.items() if s not in target}
    for s, wanted in target.items():
        assert all(abs(r.target - wanted) < 1e-6 * total for r in rows if r.source == s)
        assert abs(sum(r.times * r["size"] for r in rows if r.source == s) - wanted) <= 20
    assert max(r.times for r in rows) == 3
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in rows)


def test_quality_model_tells_held_out_documents_apart(spark):
    random.seed(4)
    words = SENTENCE.split()
    texts = [" ".join(random.choices(words, k=40)) if i % 3 else "| ".join(random.choices(words, k=40)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    docs = documents(spark, [*texts, None])
    rows = quality_model.score_documents(docs, quality_model.train(spark, docs, labels)).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows if 300 <= r.doc_id < 600) >= 290
    assert len(rows) == 601
    one_class = quality_model.train(spark, docs, labels.where("quality = 1"))
    assert all(r.score > 0.5 for r in quality_model.score_documents(docs, one_class).collect())


def test_few_telling_words_give_toxic_documents_away(spark):
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefghij", k=5))
    insults = ["zounds", "knave", "varlet"]  # made up for the test
    texts = [" ".join([*(word() for _ in range(60)), *(random.sample(insults, 2) if i % 4 == 0 else [])]) for i in range(800)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts)
    rows = quality_model.score_documents(docs, quality_model.train(spark, docs, labels, ("quality", "toxic"))).collect()
    assert sum((r.toxic_score > 0.5) == (r.doc_id % 4 == 0) for r in rows if r.doc_id >= 400) >= 396
    assert all(r.score > 0.5 for r in rows)
    none = quality_model.train(spark, docs, labels.where("quality = 0"), ("quality", "toxic"))
    assert {(r.score, r.toxic_score) for r in quality_model.score_documents(docs, none).collect()} == {(0.5, 0.5)}


def test_rare_sources_teach_however_many_documents_there_are(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "SAMPLE", 100)
    sources = ["rare" if i % 500 == 0 else "common" for i in range(3000)]
    docs = documents(spark, [SENTENCE] * 3000, sources)
    views = quality_model.document_views(spark, docs, np.array([], np.uint64))
    sure = SimpleNamespace(coefficients=Vectors.dense(np.zeros(11)), intercept=9.0)
    unsure = SimpleNamespace(coefficients=Vectors.dense(np.zeros(2 * quality_model.PLACE_BUCKETS + 2)), intercept=0.0)
    rows = quality_model._taught(spark, views, spark.createDataFrame([(1,), (2,)], "doc_id long"), sure, unsure).collect()
    assert 60 < len(rows) < 150 and {(r.text_label, r.place_label) for r in rows} == {(None, 1.0)}
    assert sorted(Counter(bytes(r.place) for r in rows).values())[0] == 6


def test_jobs_take_empty_tables(spark):
    docs = documents(spark, [None]).where("doc_id < 0")
    assert simhash.near_duplicates(spark, docs).count() == 0
    assert mixing.mix_counts(spark, docs).count() == 0


def test_pipeline_drops_copies_junk_and_benchmark_text(spark, tmp_path):
    random.seed(6)
    word = lambda: "".join(random.choices("abcdefghij", k=6))
    text = lambda: " ".join(word() for _ in range(50)).capitalize() + "."
    clean, passage = [text() for _ in range(8)], " ".join(word() for _ in range(20))
    docs = documents(spark, [*clean, clean[0], f"{clean[1]} {passage} {text()}", "x | y | z\n" * 30, None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == list(range(8))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(range(8))
