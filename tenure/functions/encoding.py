"""Fixed-width one-hot blocks and the code recodings of the feature vector."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration channels in the order of their one-hot slots: channel 9 is
# slot 0, 3 is slot 1, 4 is 2, 7 is 3, 16 is 4, 13 is 5, 10 is 6; any other
# code (or none) falls into slot 7.
CHANNEL_ORDER = (9, 3, 4, 7, 16, 13, 10)
CHANNEL_OTHER = 7

CITY_WIDTH = 22
CHANNEL_WIDTH = 8
METHOD_WIDTH = 42
MONTH_WIDTH = 12


def one_hot(index, width: int) -> Column:
    """An ARRAY<DOUBLE> of ``width`` slots with 1.0 at the zero-based ``index``.

    An index that is NULL or outside ``[0, width)`` gives all zeros, so a
    stray code never fails a job.
    """
    idx = F.col(index) if isinstance(index, str) else index
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def zeros(width: int) -> Column:
    return F.array_repeat(F.lit(0.0), width)


def recode_channel(c) -> Column:
    """Registration channel code to its slot 0-7."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(CHANNEL_OTHER)
    for slot, code in reversed(list(enumerate(CHANNEL_ORDER))):
        expr = F.when(c == code, F.lit(slot)).otherwise(expr)
    return expr
