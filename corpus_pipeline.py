"""From raw documents to token files, in five stages.

1. quality rules: bad lines go, and documents that lose too much with them;
2. near-duplicates: one document of each SimHash component stays;
3. decontamination: documents that share a passage with the benchmark go;
4. mixing: sources give their target share of the words, so that documents
   may be left out or repeated;
5. token ids: what is left is written in compressed blocks.

``run`` applies them to the ``documents`` of a folder. Each stage's result is
written to the shared folder, where the next one starts. A stage takes
``(spark, docs, sf_dir)``; all but the last return the columns of ``docs``.

Rows with the same id count as one document. A document without an id gets a
negative one, a hash of its text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm import decontamination, mixing, quality_rules, simhash, token_files
from tenure.llm.shared_tables import stored


def with_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.coalesce("doc_id", -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cleaned = quality_rules.clean_documents(with_ids(docs))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    docs = with_ids(docs)
    chosen = simhash.near_duplicates(spark, docs).select(F.col("component_id").alias("doc_id")).distinct()
    return docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    docs = with_ids(docs)
    found = decontamination.find_contamination(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    contaminated = stored(spark, found.where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return docs.join(contaminated, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(spark, docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_files.encode_documents(spark, docs)


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
