"""Transaction kinds.

A renewal is an auto-renewing payment that was not cancelled; a suspension is
a manual payment or a cancellation. With 0/1 flags every row is exactly one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_renewal(auto_renew="is_auto_renew", cancel="is_cancel") -> Column:
    a = F.col(auto_renew) if isinstance(auto_renew, str) else auto_renew
    c = F.col(cancel) if isinstance(cancel, str) else cancel
    return (a == 1) & (c == 0)


def is_suspension(auto_renew="is_auto_renew", cancel="is_cancel") -> Column:
    a = F.col(auto_renew) if isinstance(auto_renew, str) else auto_renew
    c = F.col(cancel) if isinstance(cancel, str) else cancel
    return (a == 0) | (c == 1)
