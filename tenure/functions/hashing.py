"""Reproducible per-member uniform draws for sampling and splitting.

``unit_hash(salt, msno)`` reads the first eight hex digits of the md5 digest of
``salt + msno`` as an integer and divides it by 2^32. The draw depends only on
the member id, so a sample or split is the same under any partitioning, row
order or rerun, and the same rule is easy to state in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_SALT = "sample:"
SPLIT_SALT = "split:"


def unit_hash(salt: str, key="msno") -> Column:
    key = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(F.concat(F.lit(salt), key)), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
