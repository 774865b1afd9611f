"""A classifier of two views that teach each other, for quality and toxicity.

One logistic model sees what a text is like, the other where it comes from
(source, language, length). Both start from the labelled documents. In each
round, each view labels the documents without a label that it is sure of, and
the other learns from these labels too. At the end the views' scores are
calibrated together on labelled documents that neither has learned from, and
all documents are scored.

Every document without a label is judged in each round; labelled ones never get
another label. A model learns from at most about ``SAMPLE`` labelled documents
and ``SAMPLE`` of those that a view is sure of, drawn across sources and
languages. The words that the first view looks for are the ``TELLING`` ones that
go with each label most clearly among the labelled documents.
A null text is empty; a null source or language is a value of its own. With
labels of one class only, that class is the answer for every document, and
without labels the score is one half. Repeated ids in the labels: the highest
label counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shared_tables import stored
from tenure.llm.text_blocks import WHITE, SpanHashes, TextBlock, combined, text_blocks

SAMPLE = 10_000
ROUNDS = 3
SURE = 0.95
#: Words looked for, for each label, and labelled documents that must have such a word.
TELLING = 128
TIMES = 5
PLACE_BUCKETS = 64
COLUMNS = ("doc_id", "text", "source", "lang", "n_chars")


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, SpanHashes]:
    """Text number and hash of each run of letters and digits, in lower case."""
    data = block.data
    low = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
    hashes = SpanHashes(low)
    starts, ends = block.runs(((low >= 97) & (low <= 122)) | ((low >= 48) & (low <= 57)) | (low >= 128))
    return block.texts_of(starts), hashes(starts, ends), hashes


def text_view(block: TextBlock, telling: np.ndarray) -> np.ndarray:
    """Shares of kinds of characters, words and lines, and which of the sorted
    ``telling`` words occur."""
    data, n = block.data, len(block)
    starts, ends = block.runs(~WHITE[data])
    texts = block.texts_of(starts)
    n_words, n_bytes = np.bincount(texts, minlength=n), np.diff(block.bounds)
    word_texts, word_hashes, hashes = _words(block)
    words = hashes(starts, ends)
    line_starts, _ = block.runs(data != 10)
    n_lines = np.bincount(block.texts_of(line_starts), minlength=n)
    distinct = np.unique(np.column_stack([texts.astype(np.uint64), words]), axis=0)[:, 0].astype(np.int64)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (texts[1:] == texts[:-1])])[: len(words)]
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    kinds = {
        "capitals": letter & (data < 97),
        "digits": (data >= 48) & (data < 58),
        "points": np.isin(data, np.frombuffer(b".,;:?", np.uint8)),
        "marks": (data > 32) & (data < 127) & ~letter & ~((data >= 48) & (data < 58)) & ~np.isin(data, np.frombuffer(b".,;:?", np.uint8)),
        "beyond ASCII": data >= 128,
    }
    per_byte = [block.totals(flags) / np.maximum(n_bytes, 1) for flags in kinds.values()]
    some_words = np.maximum(n_words, 1)
    per_word = [
        np.bincount(distinct, minlength=n) / some_words,
        np.bincount(texts[again], minlength=n) / some_words,
        n_lines / some_words,
        np.bincount(texts, ends - starts, n) / some_words / 10,
        np.bincount(texts[ends - starts == 1], minlength=n) / some_words,
    ]
    occurs = np.zeros((n, len(telling)))
    place = np.searchsorted(telling, word_hashes)
    known = place < len(telling)
    known[known] = telling[place[known]] == word_hashes[known]
    occurs[word_texts[known], place[known]] = 1
    return np.column_stack([*per_byte, *per_word, np.log1p(n_words) / 10, occurs])


def _hashed(values: pa.Array) -> np.ndarray:
    filled = pa.RecordBatch.from_arrays([values.cast(pa.string()).fill_null("\0")], names=["text"])
    parts = [SpanHashes(b.data)(b.bounds[:-1], b.bounds[1:]) for b in text_blocks(iter([filled]))]
    return np.concatenate(parts) % np.uint64(PLACE_BUCKETS)


def place_view(rows: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and the length."""
    source, lang = _hashed(rows.column("source")), _hashed(rows.column("lang"))
    length = np.log1p(np.maximum(rows.column("n_chars").cast(pa.float64()).fill_null(0).to_numpy(), 0)) / 10
    return np.column_stack([np.eye(PLACE_BUCKETS)[source.astype(int)], np.eye(PLACE_BUCKETS)[lang.astype(int)], length, length**2])


def telling_words(docs: DataFrame, known: DataFrame, names: Sequence[str]) -> np.ndarray:
    """Hashes of the words that go with each label most clearly, by the
    chi-squared statistic of occurring in a document and its label."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts, words, _ = _words(block)
            pairs = np.unique(np.column_stack([texts.astype(np.uint64), words]), axis=0)
            labels = [block.rows.column(name).take(pa.array(pairs[:, 0].astype(np.int64))) for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1].copy().view(np.int64)), *labels], names=["word", *names])

    rates = known.agg(*(F.avg(name).alias(name) for name in names)).first()
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", *names)
    counts = labelled.mapInArrow(distinct, ", ".join(["word long", *(f"{name} double" for name in names)])).groupBy("word").agg(
        *(F.count(name).alias(f"{name}_n") for name in names), *(F.sum(name).alias(name) for name in names)
    ).persist()
    found: set[int] = set()
    for name in names:
        if 0 < (rates[name] or 0) < 1:
            n, expected = F.col(f"{name}_n"), F.col(f"{name}_n") * rates[name]
            clear = (F.col(name) - expected) ** 2 / (expected * (1 - rates[name]))
            found |= {row["word"] for row in counts.where(n >= TIMES).orderBy(clear.desc(), "word").limit(TELLING).collect()}
    counts.unpersist()
    return np.sort(np.array(sorted(found), np.int64).view(np.uint64))


def document_views(spark: SparkSession, docs: DataFrame, telling: np.ndarray) -> DataFrame:
    """Both views of every document, as packed numbers, and a number for its source and language."""

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, place = (view.astype(np.float32) for view in (text_view(block, telling), place_view(block.rows)))
            origin = place[:, :PLACE_BUCKETS].argmax(axis=1) * PLACE_BUCKETS + place[:, PLACE_BUCKETS : 2 * PLACE_BUCKETS].argmax(axis=1)
            packed = [pa.array([row.tobytes() for row in view], pa.binary()) for view in (text, place)]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(origin), *packed], names=["doc_id", "origin", "text", "place"])

    return stored(spark, docs.select(*COLUMNS).mapInArrow(view, "doc_id long, origin long, text binary, place binary"), "document-views")


def _unpacked(views: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(views.to_pylist()), np.float32).reshape(len(views), -1)


def _vectors(rows: DataFrame) -> DataFrame:
    """The rows with their views as vectors."""
    names = [name for name in rows.columns if name not in ("text", "place")]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                lists = [pa.array(list(_unpacked(part.column(name)).astype(np.float64)), pa.list_(pa.float64())) for name in ("text", "place")]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *lists], names=[*names, "text_view", "place_view"])

    kinds = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in names)
    unpacked = rows.mapInArrow(unpack, f"{kinds}, text_view array<double>, place_view array<double>")
    return unpacked.withColumns({view: array_to_vector(view) for view in ("text_view", "place_view")})


def _share(column: str | Column, wanted: int, there: int) -> Column:
    """A condition that about ``wanted`` of ``there`` ids meet."""
    return F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(min(1.0, wanted / max(there, 1)) * 1_000_000)


#: Weights and constant of the text view, of the place view, and of both together.
Weights = tuple[list[float], float]
Model = tuple[Weights, Weights, Weights]


@dataclass
class Scorer:
    """The words to look for and a model for each label."""

    telling: np.ndarray
    models: dict[str, Model]

    def columns(self) -> list[str]:
        """The first label's scores have plain names, others begin with the label."""
        prefixes = ["", *(f"{name}_" for name in list(self.models)[1:])]
        return [f"{prefix}{kind}" for prefix in prefixes for kind in ("text_score", "place_score", "score")]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            seen, scores = (text_view(block, self.telling), place_view(block.rows)), []
            for *views, (weights, constant) in self.models.values():
                each = [rows @ np.array(w) + b for rows, (w, b) in zip(seen, views, strict=True)]
                total = np.column_stack(each) @ np.array(weights) + constant
                scores += [pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30)))) for x in (*each, total)]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *scores], names=["doc_id", *self.columns()])


def _fitted(rows: DataFrame, features: str, label: str) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=0.001, maxIter=15).fit(rows.where(F.col(label).isNotNull()))


def _weights(model) -> Weights:
    return model.coefficients.toArray().tolist(), float(model.intercept)


def _level(counts: list[int], wanted: int) -> float:
    """How many rows to take of each group at most, for about ``wanted`` in all."""
    level = float(wanted)
    for number, count in enumerate(sorted(counts)):
        level = wanted / (len(counts) - number)
        if count >= level:
            break
        wanted -= count
    return level


def _taught(spark: SparkSession, views: DataFrame, labelled: DataFrame, text, place) -> DataFrame:
    """Documents that a view is sure of, with the labels for the other view.

    All documents are scored, and those whose ids are ``labelled`` left out. Of those with a sure label about ``SAMPLE`` are
    drawn, as evenly as can be from each source, language and label.
    """
    weights, limit = [_weights(text), _weights(place)], float(np.log(SURE / (1 - SURE)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                by = [_unpacked(batch.column(name)) @ np.array(w) + b for name, (w, b) in zip(("text", "place"), weights, strict=True)]
                by_text, by_place = (np.where(np.abs(x) > limit, x > 0, -1).astype(np.int64) for x in by)
                group = (batch.column("origin").to_numpy() * 3 + by_text + 1) * 3 + by_place + 1
                rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(group)], names=["doc_id", "group"])
                yield rows.filter(pa.array((by_text >= 0) | (by_place >= 0)))

    sure = stored(spark, views.mapInArrow(judge, "doc_id long, group long").join(labelled, "doc_id", "left_anti"), "sure-labels")
    # at most 9 groups for each pair of a source's and a language's bucket
    counts = {row["group"]: row["count"] for row in sure.groupBy("group").count().collect()}
    level = _level(list(counts.values()), SAMPLE)
    shares = spark.createDataFrame([(g, min(1.0, level / n)) for g, n in counts.items()], "group long, share double")
    drawn = sure.join(F.broadcast(shares), "group").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    label = {"place_label": F.pmod(F.floor(F.col("group") / 3), F.lit(3)) - 1, "text_label": F.pmod("group", F.lit(3)) - 1}
    drawn = drawn.select("doc_id", *(F.when(x >= 0, x.cast("double")).alias(name) for name, x in label.items()))
    return stored(spark, views.join(F.broadcast(drawn), "doc_id").select("text", "place", "text_label", "place_label"), "taught-labels")


def _learned(spark: SparkSession, views: DataFrame, known: DataFrame, labelled: DataFrame, n_telling: int) -> Model:
    """Fit both views in turns to the ``label`` of the ``known`` documents and calibrate them."""
    held_out = _held_out()
    seen = stored(spark, views.join(F.broadcast(known), "doc_id").select("text", "place", "label", held_out.alias("held_out")), "labelled-views")
    counts = {row["label"]: row["count"] for row in seen.groupBy("label").count().collect()}
    if len(counts) < 2:
        constant = {0.0: -30.0, 1.0: 30.0}[next(iter(counts))] if counts else 0.0
        return ([0.0] * (11 + n_telling), constant), ([0.0] * (2 * PLACE_BUCKETS + 2), constant), ([0.0, 0.0], constant)
    learned = seen.where("not held_out").select("text", "place", F.col("label").alias("text_label"), F.col("label").alias("place_label"))
    state = learned
    for number in range(ROUNDS):
        rows = _vectors(state.coalesce(4)).persist()
        text, place = _fitted(rows, "text_view", "text_label"), _fitted(rows, "place_view", "place_label")
        rows.unpersist()
        if number < ROUNDS - 1:
            # each view learns from what the other is sure of
            state = learned.union(_taught(spark, views, labelled, text, place))
    scored = _vectors(seen.where("held_out").select("text", "place", "label").coalesce(4))
    for name, model in (("text", text), ("place", place)):
        model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"{name}_p")
        scored = model.transform(scored).withColumn(f"{name}_p", vector_to_array(f"{name}_p")[1])
    logit = {p: F.log(F.greatest(F.col(p), F.lit(1e-12)) / F.greatest(1 - F.col(p), F.lit(1e-12))) for p in ("text_p", "place_p")}
    held = scored.select("label", array_to_vector(F.array(*logit.values())).alias("logits")).persist()
    combination = _weights(_fitted(held, "logits", "label")) if held.select("label").distinct().count() == 2 else ([1.0, 0.0], 0.0)
    held.unpersist()
    return _weights(text), _weights(place), combination


def _held_out() -> Column:
    """Labelled documents that only calibrate the views."""
    return F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, names: Sequence[str] = ("quality",)) -> Scorer:
    """Learn each of the labels ``names``, columns of ``labels`` with 0 or 1."""
    labels = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(*(F.max(name).cast("double").alias(name) for name in names))
    known = stored(spark, labels.where(_share("doc_id", SAMPLE, labels.count())), "known-labels")
    telling = telling_words(docs, known.where(~_held_out()), names)
    views = document_views(spark, docs, telling)
    models = {}
    for name in names:
        one = known.where(F.col(name).isNotNull()).select("doc_id", F.col(name).alias("label"))
        labelled = labels.where(F.col(name).isNotNull()).select("doc_id")
        models[name] = _learned(spark, views, one, labelled, len(telling))
    return Scorer(telling, models)


def score_documents(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id, text_score, place_score, score``, each from 0 (bad) to 1
    (good), and the same for each further label that the scorer has learned."""
    return docs.select(*COLUMNS).mapInArrow(scorer.__call__, ", ".join(["doc_id long", *(f"{name} double" for name in scorer.columns())]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, learned from the labelled ones.
    Those ``kept`` score one half or more for quality and no more for toxicity."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scores = score_documents(docs, train(spark, docs, labels, ("quality", "toxic")))
    return scores.withColumn("kept", (F.col("score") >= 0.5) & (F.col("toxic_score") <= 0.5))
