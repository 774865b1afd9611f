"""Dates arrive as ``yyyyMMdd`` text and are parsed strictly.

A value is a real date only when it is exactly eight digits and names a day of
the calendar; ``20170231`` or ``2017023`` give NULL instead of rolling over or
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c) -> Column:
    """``yyyyMMdd`` text to DATE; NULL when it is not a real calendar date.

    A cast of ``yyyy-MM-dd`` takes a fraction of the time of a date pattern.
    It also takes a day of one digit with other text after it, hence the last
    character must be a digit.
    """
    c = _c(c)
    iso = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    return F.when((F.octet_length(c) == 8) & F.substring(c, 8, 1).between("0", "9"), iso.try_cast("date"))


def is_real_date(c) -> Column:
    return parse_ymd(c).isNotNull()


def days_between(later, earlier) -> Column:
    """Signed whole calendar days ``later - earlier`` of two DATE columns."""
    return F.datediff(_c(later), _c(earlier))


def month_start(d) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(_c(d), "month")


def week_start(d) -> Column:
    """The Monday on or before a DATE."""
    return F.trunc(_c(d), "week")


def day_number(d) -> Column:
    """Days since 1970-01-01, for regressions against time."""
    return F.datediff(_c(d), F.lit("1970-01-01").cast("date"))
