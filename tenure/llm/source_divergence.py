"""How far the sources of a corpus differ in their words, and in which ones.

One translation of a text's bytes lower-cases A-Z and blanks all ASCII that is
no letter; what is left between the blanks are its terms. A counter per
document gives how often it has each term, and so in how many documents each
term stands. Both are added up by language and source.

A language keeps the terms that at least ``MIN_DOCS`` of its documents have.
Each source of the language, and the language as a whole, gives a kept term a
share in thousand millionths, smoothed so that no term has none. Two shares
``p`` and ``q`` differ by ``(p - q)^2 / (p + q)``, rounded down, so a sum over
all terms is exact.

* part ``pair``: the sum over all kept terms for each other source, the most
  different first;
* part ``term``: the terms that a source uses more than its language does, the
  most telling ``TOP_TERMS`` of them.

A null text, language or source counts as an empty one. Sources without terms
have shares from smoothing alone. Repeated rows count each, and an empty table
gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenure.llm.shared_tables import stored

MIN_DOCS = 10
TOP_TERMS = 10
#: Letters A-Z become small ones, other ASCII becomes blank, the rest stays.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: A task passes its counts on when it holds so many.
HELD_TERMS = 400_000
#: Shares of so many terms and sources are compared at a time.
BLOCK_SHARES = 1 << 18


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # in how many documents a term stands, and how often beyond once in each
    docs, repeats = defaultdict(Counter), defaultdict(Counter)

    def added_up() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in docs.items():
            again = repeats[lang, source]
            in_docs = pa.array(terms.values(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang], pa.string()).take(pa.array([0] * len(terms), pa.int32())),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([source], pa.string()).take(pa.array([0] * len(terms), pa.int32())),
                    pc.add(in_docs, pa.array([again.get(term, 0) for term in terms], pa.int64())),
                    in_docs,
                ],
                names=["lang", "term", "source", "n", "docs"],
            )

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text")), strict=True):
            group = lang.as_py(), source.as_py()
            terms = Counter(text.as_py().encode().translate(TERM_BYTES).split())
            docs[group].update(terms.keys())
            again = repeats[group]
            for term, n in terms.items():
                if n > 1:
                    again[term] += n - 1
        if sum(map(len, docs.values())) >= HELD_TERMS:
            yield from added_up()
            docs.clear()
            repeats.clear()
    yield from added_up()


def _by_term(min_docs: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each term, whose rows come one after the other, and
    leave out the terms that too few documents have."""

    def added_up(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """One row for each term and source, with a number for the term; the last term has 0."""
        codes = [rows.column(name).combine_chunks().dictionary_encode() for name in ("lang", "term", "source")]
        lang, term, source = (code.indices.to_numpy() for code in codes)
        key = lang.astype(np.int64) * len(codes[1].dictionary) + term
        key = np.where(key == key[-1], 0, key + 1)
        cells, first, cell = np.unique(key * len(codes[2].dictionary) + source, return_index=True, return_inverse=True)
        sums = {name: pa.array(np.bincount(cell, rows.column(name).to_numpy()).astype(np.int64)) for name in ("n", "docs")}
        merged = rows.select(["lang", "term", "source"]).take(pa.array(first))
        return pa.table({**dict(zip(merged.schema.names, merged.columns, strict=True)), **sums}), cells // len(codes[2].dictionary)

    def frequent(rows: pa.Table, term: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
        n, docs = (rows.column(name).to_numpy() for name in ("n", "docs"))
        keep = np.add.reduceat(docs, starts) >= min_docs
        ends = np.append(starts[1:], len(n))
        inside = np.repeat(keep, ends - starts)
        bounds = pa.array(np.append(0, np.cumsum((ends - starts)[keep])), pa.int32())
        names = rows.select(["lang", "term"]).take(pa.array(starts[keep]))
        lists = (pa.ListArray.from_arrays(bounds, rows.column(name).filter(pa.array(inside)).combine_chunks()) for name in ("source", "n"))
        total = pa.array(np.add.reduceat(n, starts)[keep])
        columns = [*(column.combine_chunks() for column in names.columns), total, *lists]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "term", "total", "sources", "counts"])

    rest = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows, term = added_up(rows if rest is None else pa.concat_tables([rest, rows]))
            # the last term may go on
            size = int(np.searchsorted(term, 1))
            rest = rows.slice(0, size)
            if size < len(term):
                yield frequent(rows.slice(size), term[size:])
    if rest is not None:
        yield frequent(rest, np.zeros(len(rest)))


def kept_terms(spark: SparkSession, docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term, total, sources, counts``: how often a language has each kept
    term, and how often each of the sources that have it."""
    found = docs.mapInArrow(_count_terms, "lang string, term string, source string, n long, docs long")
    together = found.repartition("lang", "term").sortWithinPartitions(F.xxhash64("lang", "term"))
    kept = together.mapInArrow(
        lambda batches: _by_term(min_docs, batches), "lang string, term string, total long, sources array<string>, counts array<long>"
    )
    return stored(spark, kept, "kept-terms")


def _by_source(terms: DataFrame) -> DataFrame:
    return terms.select("lang", "term", "total", F.inline(F.arrays_zip("sources", "counts")).alias("source", "n"))


def language_sizes(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, size, lang_size, n_terms`` for each source: occurrences of
    kept terms in it and in its language, and the number of these terms."""
    by_source = _by_source(terms).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    by_lang = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    whole = Window.partitionBy("lang")
    nothing = {"size": 0, "lang_size": 0, "n_terms": 0}
    return (
        docs.select("lang", "source").distinct()
        .join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
        .withColumn("lang_size", F.sum("size").over(whole)).fillna(nothing)
    )


def _shares(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The smoothed shares of terms that occur ``n`` times, ``size`` being
    smoothed too: three digits at a time, so that no product passes 64 bits."""
    rest, share = n + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + digits
    return share + 1


def _share(n: str, size: str) -> Column:
    """The same for columns."""
    billionfold = (F.col(n) + 2).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", billionfold, (F.col(size) + 2 * F.col("n_terms")).cast("decimal(19,0)"))


def _pair_sums(sources: dict[str, dict[str, int]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The differences between the sources of each language, summed over terms.
    ``sources`` has the smoothed sizes of the sources of each language."""
    sums = {lang: np.zeros((len(sizes), len(sizes)), np.int64) for lang, sizes in sources.items()}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            terms = batch.filter(pa.array(langs.indices.to_numpy() == number))
            names = pa.array(sources[lang], pa.string())
            sizes = np.array(list(sources[lang].values()))
            step = max(1, BLOCK_SHARES // len(sizes))
            for at in range(0, terms.num_rows, step):
                found, n = (terms.slice(at, step).column(name) for name in ("sources", "counts"))
                counts = np.zeros((len(found), len(sizes)), np.int64)
                counts[pc.list_parent_indices(found).to_numpy(), pc.index_in(found.flatten(), names).to_numpy()] = n.flatten().to_numpy()
                shares = _shares(counts, sizes)
                for source in range(len(sizes)):
                    own = shares[:, source, None]
                    sums[lang][source] += ((own - shares) ** 2 // (own + shares)).sum(axis=0)
    for lang, total in sums.items():
        names = list(sources[lang])
        for source, values in zip(names, total, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names)), pa.array([source] * len(names)), pa.array(names), pa.array(values)],
                names=["lang", "source", "item", "value"],
            )


def source_pairs(sizes: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each two sources of a language.

    The driver and each task hold a number for every source, the result a row
    for every two of them.
    """
    sources = defaultdict(dict)
    for row in sizes.orderBy("lang", "source").collect():
        sources[row.lang][row.source] = row.size + 2 * row.n_terms
    sums = (
        terms.select("lang", "sources", "counts")
        .mapInArrow(lambda batches: _pair_sums(sources, batches), "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    own = sizes.select("lang", "source")
    pairs = own.join(own.withColumnRenamed("source", "item"), "lang").where("source != item")
    return pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, "value")


def telling_terms(sizes: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each term that a source uses more than its language."""
    shares = _share("n", "size").alias("p"), _share("total", "lang_size").alias("q")
    return (
        _by_source(terms).join(sizes, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), *shares)
        .where("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div (p + q) as value")
    )


def audit_sources(spark: SparkSession, docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: both parts for every source."""
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = kept_terms(spark, docs, min_docs)
    sizes = stored(spark, language_sizes(docs, terms), "source-sizes")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = {"pair": source_pairs(sizes, terms).withColumn("rank", rank)}
    parts["term"] = telling_terms(sizes, terms).withColumn("rank", rank).where(F.col("rank") <= top_terms)
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.union(term)


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of each language over all documents."""
    return audit_sources(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
