"""Joins of raw rows to a per-key table when a few keys hold most rows.

One member of the listening logs (a service account) can hold a large share
of all rows; a plain shuffle join would send all of its rows to one task.

``salted_join`` spreads such keys. The per-key side carries each key's row
count, taken from the same partial aggregate that builds it, and is written
to the shared checkpoint folder once so the big table is not re-scanned for
it. A key is hot when it holds more than ``rows_per_split`` rows, however large
the table is. There is at most one hot key for so many rows (half a million of
them in 10^12 rows), and their list is broadcast to tag the rows (a map-side
join, no shuffle). A hot key is split ``ceil(count / rows_per_split)`` ways: its rows get a salt from
a hash of the whole row and its per-key row is repeated once per salt. The
join then shuffles on (key, salt), so every task receives a bounded share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.sources.workspace import shared_root

ROWS_PER_SPLIT = 2_000_000
SALT = "_salt"
SPLITS = "_splits"


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    count_col: str,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Inner-join ``rows`` to ``per_key`` on ``key``, splitting hot keys.

    ``per_key`` has one row per key and ``count_col``, the number of ``rows``
    with that key. The result has the columns of ``rows`` followed by those
    of ``per_key`` other than the key and the count.
    """
    shared_root(per_key.sparkSession)
    stats = per_key.checkpoint()
    splits = F.greatest(F.lit(1), F.ceil(F.col(count_col) / F.lit(rows_per_split)))
    keyed = stats.withColumn(SPLITS, splits.cast("int"))
    hot_keys = keyed.where(F.col(SPLITS) > 1).select(key, SPLITS)
    salt = F.when(F.col(SPLITS).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col(SPLITS)).cast("int")
    )
    tagged = rows.join(F.broadcast(hot_keys), key, "left").withColumn(SALT, salt).drop(SPLITS)
    copies = keyed.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.col(SPLITS) - 1))).drop(SPLITS, count_col)
    return tagged.join(copies, [key, SALT]).drop(SALT)
