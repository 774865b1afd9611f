"""Secrets in texts, told from copied examples by who has them.

Three kinds of span are always reported: what is assigned to a name such as
``token``, access key ids and long hexadecimal runs. Further candidates, long
runs of key characters and private key blocks, look alike in a live credential
and in an example of a manual. Their spread tells them apart: the hash of each
candidate is counted over the whole corpus, by distinct repositories and
distinct owners. What many owners have is an example that people copied; what
one owner or two have, and no placeholder word or poor mix of characters gives
away, is reported as their own.

Positions count characters. A null text is empty; a null repository or owner
counts as one. Each row is judged as a document, so repeated ids keep their rows,
and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.located import matches
from tenure.llm.shared_tables import stored

#: In the order of reports; the first three are reported wherever they are.
KINDS = ("assign", "access", "hex", "key", "private_key")
PLAIN_KINDS = KINDS[:3]
#: A candidate that more owners or more repositories have is a copied example.
MAX_OWNERS = 2
MAX_REPOSITORIES = 20
#: Rows with a copied example are spread over so many tasks.
SALTS = 16

KEY = "A-Za-z0-9+/_-"
ASSIGNED = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?"
PATTERNS = {
    "assign": ASSIGNED + r"[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "key": rf"(?<![{KEY}])[{KEY}]{{20,}}+={{0,2}}",
    "private_key": r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END (?:[A-Z0-9]+ )*PRIVATE KEY-----",
}
#: Characters before a match that tell whether it is an assigned value.
CONTEXT = 24
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change.?me|your|x{4}|\.{3}|0{6}|12345|abcdef"


def _passes(kind: str, found: Column, secret: Column) -> Column:
    return {
        "assign": lambda: F.char_length(secret) >= 6,
        "access": lambda: F.char_length(secret) >= 20,
        "hex": lambda: F.lit(True),
        # others are among the plain kinds already
        "key": lambda: ~F.regexp_like(found.before, F.lit(ASSIGNED + "$")) & ~F.regexp_like(secret, F.lit("^([0-9a-f]{24,}|AKIA[A-Z0-9]{16,})$")),
        "private_key": lambda: F.lit(True),
    }[kind]()


def _looks_live(secret: Column) -> Column:
    """A good mix of characters, with letters and digits, and no placeholder word."""
    variety = F.size(F.array_distinct(F.split(secret, ""))) >= 10
    mixed = F.regexp_like(secret, F.lit("[0-9].*[0-9].*[0-9]")) & F.regexp_like(secret, F.lit("[A-Za-z].*[A-Za-z].*[A-Za-z]"))
    return variety & mixed & ~F.regexp_like(secret, F.lit(PLACEHOLDER))


def _candidates(text: Column, kind: str) -> Column:
    def secret(found: Column) -> Column:
        return F.regexp_replace(found.value, "^" + ASSIGNED, "") if kind == "assign" else found.value

    return F.transform(
        F.filter(matches(text, PATTERNS[kind], CONTEXT), lambda found: _passes(kind, found, secret(found))),
        lambda found: F.struct(
            found.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), found.end.alias("end"),
            F.xxhash64(secret(found)).alias("secret"), _looks_live(secret(found)).alias("live"),
        ),
    )


def copied_examples(live: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``secret, repositories, owners`` of the secrets that too many have."""
    spread = live.groupBy("secret").agg(
        F.count_distinct(F.struct("repository")).alias("repositories"), F.count_distinct(F.struct("owner")).alias("owners")
    )
    return spread.where((F.col("owners") > max_owners) | (F.col("repositories") > max_repositories))


def find_secrets(spark: SparkSession, docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``doc_id, spans, n_owned, n_copied``: the spans of each document by place,
    and how many live-looking candidates are its owner's or copied examples.

    ``repository`` and ``owner`` name the columns that tell where a document
    was found and whose it is.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = stored(
        spark,
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"),
            F.concat(*(_candidates(text, kind) for kind in KINDS)).alias("spans"),
        ),
        "secret-candidates",
    )
    live = candidates.select("row", "repository", "owner", F.inline("spans")).where("live")
    copied = copied_examples(live).select("secret", F.lit(True).alias("copied"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    judged = live.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(copied, ["secret", "salt"], "left")
    owned = F.col("copied").isNull()
    per_row = judged.groupBy("row").agg(
        F.collect_list(F.when(owned & (F.col("kind") >= len(PLAIN_KINDS)), F.struct("start", "kind", "end"))).alias("added"),
        F.count_if(owned).alias("n_owned"),
        F.count_if(~owned).alias("n_copied"),
    )
    plain = F.transform(
        F.filter("spans", lambda span: span.kind < len(PLAIN_KINDS)),
        lambda span: F.struct(span.start.alias("start"), span.kind.alias("kind"), span.end.alias("end")),
    )
    spans = F.array_sort(F.when(F.col("added").isNull(), plain).otherwise(F.concat(plain, "added")))
    none = F.lit(0).cast("long")
    return candidates.join(per_row, "row", "left").select(
        "doc_id", spans.alias("spans"), F.coalesce("n_owned", none).alias("n_owned"), F.coalesce("n_copied", none).alias("n_copied")
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.element_at(names, span.kind + 1), span.start, span.end)), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("spans", lambda span: span.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}") for number, kind in enumerate(PLAIN_KINDS)
    ]
    plain = F.filter("spans", lambda span: span.kind < len(PLAIN_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "n_owned", "n_copied")
