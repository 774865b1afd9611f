"""Small tables built by the tests. All ids, dates and amounts are made up."""

from __future__ import annotations

from tenure import schemas

# A worked history per member, newest first (the order is shuffled before
# use): (msno, transaction_date, membership_expire_date, is_auto_renew, is_cancel)
HISTORY_ROWS = [
    ("A", "20170301", "20170331", 1, 0),  # first anchor
    ("A", "20170210", "20170305", 1, 1),  # suspension by cancelling
    ("A", "20170201", "20170303", 1, 0),  # renewed 2 days early
    ("A", "20170101", "20170131", 1, 0),  # early-renewal walk skips it, keeps the anchor
    ("A", "20161201", "20170205", 1, 0),  # 4 days early against the kept anchor
    ("A", "20161101", "20161201", 0, 0),  # suspension by manual payment
    ("B", "20170105", "20170204", 1, 0),  # single row
    ("C", "20170215", "20170215", 1, 1),  # a cancellation as the anchor
    ("C", "20170116", "20170215", 1, 0),  # expiry equals the anchor date: not early
    ("D", "20170110", "20170311", 1, 0),  # same-day tie
    ("D", "20170110", "20170209", 1, 0),  # zero-day gap
    ("E", "20170231", "20170301", 1, 0),  # not a real date: leaves the history
    ("E", "20170120", "20170219", 1, 0),
    ("E", "20161220", "19700101", 1, 0),  # expiry placeholder
]

# Expected (last, mean, sqrt of mean, population deviation) per member and series.
EXPECTED_SUMMARIES = {
    ("A", "renewal"): (28, 30, 5.477226, 1.414214),
    ("A", "suspension"): (19, 60, 7.745967, 41),
    ("A", "early_renewal"): (2, 3, 1.732051, 1),
    ("C", "renewal"): (30, 30, 5.477226, 0),
    ("D", "renewal"): (0, 0, 0, 0),
    ("D", "early_renewal"): (30, 30, 5.477226, 0),
    ("E", "renewal"): (31, 31, 5.567764, 0),
}


def transactions(spark, rows=HISTORY_ROWS, shuffle_seed: int = 7):
    import random

    rows = list(rows)
    random.Random(shuffle_seed).shuffle(rows)
    data = [(m, 41, 30, 99, 99, a, t, e, c) for m, t, e, a, c in rows]
    return spark.createDataFrame(data, schemas.TRANSACTIONS).repartition(3)
