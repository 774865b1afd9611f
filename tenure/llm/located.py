"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Places are added up over so many matches at a time, so that the time for a
#: text grows with its matches and not with their square.
RUN = 256
MATCH = "array<struct<start:int,end:int,value:string,before:string>>"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """All matches of a pattern from left to right, none overlapping: ``start``
    and ``end`` in characters, the ``value``, and up to ``context`` characters
    ``before`` it in lower case. The pattern must not match an empty string."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(
            F.char_length(gap).alias("gap"), F.coalesce(F.char_length(value), F.lit(0)).alias("size"),
            value.alias("value"), F.lower(F.right(gap, F.lit(context))).alias("before"),
        ),
    )

    def step(seen: Column, part: Column) -> Column:
        start = seen.upto + part.gap
        end = start + part.size
        found = F.struct(start.alias("start"), end.alias("end"), part.value.alias("value"), part.before.alias("before"))
        return F.struct(end.alias("upto"), F.concat(seen.found, F.array(found)).cast(MATCH).alias("found"))

    def in_run(run: Column) -> Column:
        return F.aggregate(run, F.struct(F.lit(0).alias("upto"), F.array().cast(MATCH).alias("found")), step)

    def moved(runs: Column) -> Column:
        offsets = F.aggregate(
            runs, F.array(F.lit(0)), lambda offsets, run: F.concat(offsets, F.array(F.element_at(offsets, -1) + run.upto))
        )
        return F.flatten(F.zip_with(runs, F.slice(offsets, F.lit(1), F.size(runs)), lambda run, offset: F.transform(run.found, lambda found: F.struct(
            (found.start + offset).alias("start"), (found.end + offset).alias("end"), found.value.alias("value"), found.before.alias("before")
        ))))

    def located(parts: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN).cast("int")), lambda n: in_run(F.slice(parts, n * RUN + 1, F.lit(RUN))))
        return F.filter(_let(runs, moved), lambda found: found.value.isNotNull())

    return F.when(F.regexp_like(text, F.lit(pattern)), _let(parts, located)).otherwise(F.array().cast(MATCH))
