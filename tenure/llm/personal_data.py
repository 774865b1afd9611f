"""Personal data in texts, found by labelers that vote.

Candidates are spans with the look of an e-mail address, IP address, payment
card, phone number or access secret. A secret is a long run of key characters in
quotes, or what follows a word such as token or password. Three labelers vote on each, or abstain:

* form: the value passes the checks of its kind (ranges, check digit, length);
* gazetteer: its domain ending, card issuer or country code is a known one;
* context: the text before it names what follows.

How far each labeler can be trusted is estimated from all votes by expectation
maximisation: nobody has labelled the spans, so the labelers' agreement has to
tell. The estimates then label the kinds of span that occur, and a logistic
classifier learns from them what a span's own shape and context say.

Spans that pass the form check of the four plain kinds are always reported;
the classifier adds others. Positions count code points. A null text is empty.
Rows are judged one by one, so repeated ids keep their rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.located import matches
from tenure.llm.shared_tables import stored

#: In the order of reports.
KINDS = ("email", "ip", "card", "phone", "secret")
PLAIN_KINDS = KINDS[:4]
CONTEXT_CHARACTERS = 24
ROUNDS = 50

# Possessive loops keep long runs from costing more than one pass. A match can
# only begin where a run does, or where the match before it ended.
LOCAL = "A-Za-z0-9._%+-"
KEY = "A-Za-z0-9_/+.~-"
SECRET_NAMES = r"token|secret|passw(?:or)?d|passphrase|(?:api|access|secret|private).?key|bearer|credentials?"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # a whole run of 13 to 19 digits with single separators
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # in quotes, with the padding of base64; or after a name, then with a digit or
    # an assignment sign, and without the punctuation that ends a sentence
    "secret": rf"(?<![{KEY}])[{KEY}]{{20,}}+={{0,2}}(?=[\"'])"
    rf"|(?<![{KEY}])(?:(?<=[:=][\s\"']{{0,3}})|(?=[^\s\"'0-9]*+[0-9]))(?<=(?i:{SECRET_NAMES})[^A-Za-z0-9]{{1,6}})"
    r"[^\s\"'<>]{7,}[^\s\"'<>.,;:)\]}]",
}
#: What a text must hold for a pattern to be tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+", "secret": ""}

DOMAIN_ENDINGS = "com|org|net|edu|gov|io|info|de|fr|es|it|uk|eu|nl|ch|at|ca|us|br|mx|jp|cn|in|au"
GAZETTEER = {
    "email": rf"\.({DOMAIN_ENDINGS})$",
    "ip": r"^(?!0|127\.|2[3-5][0-9]\.|22[4-9]\.)",
    "card": r"^(3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"[0-9].*[0-9].*[0-9].*[0-9]",
}
CONTEXT = {
    "email": r"mail|contact|write to|reach",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|payment|account",
    "phone": r"phone|call|tel|mobile|fax",
    "secret": rf"({SECRET_NAMES})\W*$",
}


def _located(text: Column, kind: str) -> Column:
    """All matches with their places, if the text holds what they need."""
    hinted = F.when(F.contains(text, F.lit(HINTS[kind])), text).otherwise(F.lit(""))
    return matches(hinted, PATTERNS[kind], CONTEXT_CHARACTERS)


def _check_digit_fits(value: Column) -> Column:
    """Luhn: every second digit from the right counts double, less 9 above 9."""
    digits = F.reverse(F.translate(value, " -", ""))
    total = F.aggregate(
        F.sequence(F.lit(1), F.char_length(digits)),
        F.lit(0),
        lambda total, place: total
        + F.element_at(
            F.when(place % 2 == 1, F.array(*map(F.lit, range(10)))).otherwise(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))),
            F.substr(digits, place, F.lit(1)).cast("int") + 1,
        ),
    )
    return total % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    byte = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: F.regexp_like(value, F.lit(rf"^{byte}(\.{byte}){{3}}$")),
        "card": lambda: _check_digit_fits(value),
        "phone": lambda: F.char_length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15),
        "secret": lambda: F.regexp_like(value, F.lit("[0-9]")) & F.regexp_like(value, F.lit("[A-Za-z]")),
    }[kind]()


def _candidates(text: Column, kind: str) -> Column:
    """Spans of a kind with the votes on them: 1 for, 0 against, -1 for none."""

    def judged(span: Column) -> Column:
        known = F.regexp_like(F.translate(span.value, " -", "") if kind == "card" else span.value, F.lit(GAZETTEER[kind]))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            _passes(kind, span.value).cast("int").alias("form"),
            known.cast("int").alias("gazetteer"),
            F.when(F.regexp_like(span.before, F.lit(CONTEXT[kind])), 1).otherwise(0 if kind == "secret" else -1).alias("context"),
            F.least(F.floor(F.char_length(span.value) / 8), F.lit(7)).cast("int").alias("length"),
        )

    return F.transform(_located(text, kind), judged)


VOTES = ("form", "gazetteer", "context")


def labeler_reliability(patterns: list[dict], rounds: int = ROUNDS) -> Callable[[dict], float]:
    """The probability that a span with given votes is personal data.

    ``patterns`` has each combination of votes with its ``count``. Alternates
    between the spans' probabilities and, for each labeler, how often it votes
    for true and for false ones; both counts start from a prior that labelers
    are right four times in five.
    """
    right = {vote: [0.8, 0.2] for vote in VOTES}
    share = 0.5

    def probability(pattern: dict) -> float:
        odds = math.log(share / (1 - share))
        for vote, (if_true, if_false) in right.items():
            if pattern[vote] >= 0:
                odds += math.log(if_true / if_false) if pattern[vote] else math.log((1 - if_true) / (1 - if_false))
        return 1 / (1 + math.exp(-odds))

    for _ in range(rounds):
        believed = [(p, probability(p)) for p in patterns]
        total = sum(p["count"] for p in patterns)
        new_share = (sum(p["count"] * b for p, b in believed) + 1) / (total + 2)
        new_right = {}
        for vote in VOTES:
            cast = [(p, b) for p, b in believed if p[vote] >= 0]
            new_right[vote] = [
                (sum(p["count"] * w(b) * p[vote] for p, b in cast) + 10 * prior) / (sum(p["count"] * w(b) for p, b in cast) + 10)
                for w, prior in ((lambda b: b, 0.8), (lambda b: 1 - b, 0.2))
            ]
        right, share = new_right, new_share
    return probability


def _features(span: Column) -> Column:
    """A span's kind, its length class, and its form and context."""
    return F.array(
        *((span.kind == number).cast("double") for number in range(len(KINDS))),
        *((span.length == length).cast("double") for length in range(1, 8)),
        (span.form == 1).cast("double"),
        (span.context == 1).cast("double"),
    )


def span_classifier(spark: SparkSession, patterns: list[dict]) -> Callable[[Column], Column]:
    """Fit the classifier; returns a condition on candidate spans."""
    believed = labeler_reliability(patterns)
    rows = [
        (*(p[name] for name in ("kind", "length", "form", "context")), label, p["count"] * (b if label else 1 - b))
        for p in patterns
        for b in [believed(p)]
        for label in (0.0, 1.0)
    ]
    table = spark.createDataFrame(rows, "kind int, length int, form int, context int, label double, weight double").coalesce(1)
    span = F.struct("kind", "length", "form", "context")
    data = table.select("label", "weight", span.alias("span")).select(
        "label", "weight", array_to_vector(_features(F.col("span"))).alias("features")
    )
    model = LogisticRegression(maxIter=25, regParam=0.001, weightCol="weight").fit(data)
    weights = model.coefficients.toArray().tolist()

    def accepts(span: Column) -> Column:
        terms = F.zip_with(_features(span), F.array(*map(F.lit, weights)), lambda a, b: a * b)
        return F.aggregate(terms, F.lit(model.intercept), lambda total, term: total + term) > 0

    return accepts


def _is_plain(span: Column) -> Column:
    return (span.kind < len(PLAIN_KINDS)) & (span.form == 1)


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the spans of each document by kind and start, with
    ``plain`` telling those that are reported without the classifier."""
    text = F.coalesce("text", F.lit(""))
    candidates = stored(
        spark, docs.select("doc_id", F.concat(*(_candidates(text, kind) for kind in KINDS)).alias("spans")), "span-candidates"
    )
    # kinds, votes and length classes: some hundred combinations at most
    columns = ["kind", "length", *VOTES]
    votes = candidates.select(F.explode("spans").alias("span")).select("span.*").groupBy(*columns).count()
    patterns = [row.asDict() for row in votes.orderBy(*columns).collect()]
    accepts = span_classifier(spark, patterns) if patterns else _is_plain
    found = F.transform(
        F.filter("spans", lambda span: _is_plain(span) | accepts(span)),
        lambda span: F.struct(span.kind.alias("kind"), span.start.alias("start"), span.end.alias("end"), _is_plain(span).alias("plain")),
    )
    return candidates.select("doc_id", found.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", F.element_at(names, span.kind + 1), span.start, span.end)), ","
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain = F.filter("spans", lambda span: span.plain)
    kinds = F.transform(plain, lambda span: span.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
        for number, kind in enumerate(PLAIN_KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
