"""Per-member transaction histories and the interval features built on them.

A member's history is its transactions with a real transaction date, newest
first, in one total order: transaction date, expiry date (unparseable last),
cancel flag, auto-renew flag, payment method, plan days and list price, all
descending. Rows equal in all of these are interchangeable copies.

The walks over a history are sequential: each step depends on the anchor the
previous step left. Rows with the same dates and flags lie next to each other
and take the same step, so they are counted first and walked as one group. A
member then has at most as many groups as there are pairs of dates and flags,
however many rows it holds, and the count combines on the map side.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenure.functions.dates import days_between, parse_ymd
from tenure.functions.flags import is_renewal, is_suspension

# Sort keys of the history order, all descending.
ORDER_FIELDS = (
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
    "is_auto_renew",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
)

# What a step of a walk depends on, and the rest.
STEP_FIELDS, PAYMENT_FIELDS = ORDER_FIELDS[:4], ORDER_FIELDS[4:]

# Repeated values are written out in pieces of this many rows.
PIECE = 10_000

LATEST_COLUMNS = (
    "msno",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "is_auto_renew",
    "transaction_date",
    "membership_expire_date",
    "is_cancel",
)


def dated(tx: DataFrame) -> DataFrame:
    """Transactions with both dates parsed; rows without a real transaction
    date are left out (an unparseable expiry stays as NULL)."""
    return (
        tx.withColumn("transaction_date", parse_ymd("transaction_date"))
        .withColumn("membership_expire_date", parse_ymd("membership_expire_date"))
        .where(F.col("transaction_date").isNotNull())
    )


def history_order() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in ORDER_FIELDS]


def order_history(tx: DataFrame) -> DataFrame:
    """Number each member's transactions ``rn`` = 1, 2, ... newest first."""
    w = Window.partitionBy("msno").orderBy(*history_order())
    return dated(tx).select(
        "msno",
        F.row_number().over(w).alias("rn"),
        "transaction_date",
        "membership_expire_date",
        "is_auto_renew",
        "is_cancel",
        "payment_method_id",
        "payment_plan_days",
        "plan_list_price",
    )


def latest_transaction(tx: DataFrame) -> DataFrame:
    """Each member's first row in the history order, cancellations included.

    ``max`` over a struct of the sort keys compares them in order, with a
    NULL expiry below any date, so a partial aggregate on each map task keeps
    one row per member before the shuffle.
    """
    newest = F.max(F.struct(*ORDER_FIELDS)).alias("t")
    return dated(tx).groupBy("msno").agg(newest).select(
        "msno", *[F.col(f"t.{c}").alias(c) for c in LATEST_COLUMNS[1:]]
    )


def classify_transactions(tx: DataFrame) -> DataFrame:
    """Flag each row as a renewal or a suspension; dates stay text."""
    return tx.select(
        "msno",
        "transaction_date",
        "membership_expire_date",
        "is_auto_renew",
        "is_cancel",
        is_renewal().alias("is_renewal"),
        is_suspension().alias("is_suspension"),
    )


def member_histories(tx: DataFrame) -> DataFrame:
    """One row per member: ``history``, its groups of equal steps with their
    number of rows ``n``, newest first, and ``newest``, its first row.

    Sorting structs descending compares their fields in the history order,
    and a NULL expiry sorts below any date, so the array is in history order.
    """
    groups = dated(tx).groupBy("msno", *STEP_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(*PAYMENT_FIELDS)).alias("payment")
    )
    return groups.groupBy("msno").agg(
        F.sort_array(F.collect_list(F.struct(*STEP_FIELDS, "n")), asc=False).alias("history"),
        F.max(F.struct(*STEP_FIELDS, "payment")).alias("newest"),
    )


@dataclass(frozen=True)
class Series:
    """Day counts that a walk to older rows emits.

    The newest row is the first anchor. An older row ``x`` that ``moves`` the
    anchor emits ``days(x, anchor date)``, unless that is below ``least``, and
    becomes the anchor.
    """

    days: Callable[[Column, Column], Column]
    moves: Callable[[Column, Column], Column]
    least: int


def _renewal(x: Column) -> Column:
    return (x["is_auto_renew"] == 1) & (x["is_cancel"] == 0)


def _suspension(x: Column) -> Column:
    return (x["is_auto_renew"] == 0) | (x["is_cancel"] == 1)


def _since(x: Column, anchor: Column) -> Column:
    return days_between(anchor, x["transaction_date"])


SERIES = {
    # days between successive renewals, and between successive suspensions
    "renewal": Series(_since, lambda x, days: _renewal(x), 0),
    "suspension": Series(_since, lambda x, days: _suspension(x), 0),
    # days still left on a renewal when the anchor transaction was made; a
    # renewal that had run out by then is passed over
    "early_renewal": Series(
        lambda x, anchor: days_between(x["membership_expire_date"], anchor), lambda x, days: _renewal(x) & (days > 0), 1
    ),
}

# Days without a membership between an expiry and the next transaction.
LAPSES = Series(
    lambda x, anchor: F.coalesce(days_between(anchor, x["membership_expire_date"]), F.lit(0)), lambda x, days: F.lit(True), 1
)

INTERVAL_COLUMNS = [f"{s}_{stat}" for s in SERIES for stat in ("last", "mean", "spread", "std")]


def _walked(series: Series, start: Column, add: Callable[..., Column]) -> Column:
    """Fold ``history`` into a total that begins as ``start``.

    The first copy of a row in a group meets the anchor of an older step, all
    further copies meet the first. ``add(total, days, once, again, more)``
    takes in ``days`` (``once`` is 1, or 0 if nothing is emitted) and ``more``
    times ``again``.
    """
    first = F.element_at("history", 1)
    # the newest row is the anchor, only its further copies are walked
    others = F.filter(F.transform("history", lambda x, i: x.withField("n", x["n"] - (i == 0).cast("bigint"))), lambda x: x["n"] > 0)

    def step(acc: Column, x: Column) -> Column:
        days, again = series.days(x, acc["anchor"]), series.days(x, x["transaction_date"])
        once = F.when(days >= series.least, F.lit(1)).otherwise(0).cast("bigint")
        more = F.when(again >= series.least, x["n"] - 1).otherwise(0)
        moved = F.struct(x["transaction_date"].alias("anchor"), add(acc["total"], days, once, again, more).alias("total"))
        return F.when(series.moves(x, days), moved).otherwise(acc)

    init = F.struct(first["transaction_date"].alias("anchor"), start.alias("total"))
    return F.aggregate(others, init, step, lambda acc: acc["total"])


def _moments(series: Series) -> Column:
    """The newest value of a series, and the number, sum and sum of squares of all."""

    def add(total, days, once, again, more):
        newest = F.when(once > 0, days).when(more > 0, again)
        return F.struct(
            F.coalesce(total["last"], newest).alias("last"),
            (total["n"] + once + more).alias("n"),
            (total["sum"] + days * once + again * more).alias("sum"),
            (total["squares"] + days.cast("double") * days * once + again.cast("double") * again * more).alias("squares"),
        )

    zero = F.lit(0).cast("bigint")
    start = F.struct(F.lit(None).cast("int").alias("last"), zero.alias("n"), zero.alias("sum"), F.lit(0.0).alias("squares"))
    return _walked(series, start, add)


def _runs(series: Series) -> Column:
    """The values of a series, newest first, as runs of ``copies`` equal
    ``days``; ``before`` counts the values of earlier runs."""

    def run(before, days, copies):
        return F.struct(before.alias("before"), days.alias("days"), copies.alias("copies"))

    def add(total, days, once, again, more):
        made = F.array(run(total["n"], days, once), run(total["n"] + once, again, more))
        return F.struct(
            (total["n"] + once + more).alias("n"), F.concat(total["runs"], F.filter(made, lambda r: r["copies"] > 0)).alias("runs")
        )

    empty = F.array().cast("array<struct<before:bigint,days:int,copies:bigint>>")
    return _walked(series, F.struct(F.lit(0).cast("bigint").alias("n"), empty.alias("runs")), add)["runs"]


def _mean(total: Column) -> Column:
    return F.when(total["n"] > 0, total["sum"] / total["n"]).otherwise(F.lit(0.0))


def with_interval_columns(histories: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the last value, mean, spread (square root of the mean) and
    population deviation of each gap series; all 0 for an empty series."""
    totals = histories.select(*keep, *[_moments(series).alias(f"_{s}") for s, series in SERIES.items()])
    out = []
    for s in SERIES:
        total = F.col(f"_{s}")
        n, mean = total["n"].cast("double"), _mean(total)
        # whole numbers up to here, so equal values have no deviation
        scaled = n * total["squares"] - total["sum"].cast("double") * total["sum"]
        out += [
            F.coalesce(total["last"].cast("double"), F.lit(0.0)).alias(f"{s}_last"),
            mean.alias(f"{s}_mean"),
            F.sqrt(mean).alias(f"{s}_spread"),
            F.when(n > 0, F.sqrt(F.greatest(scaled, F.lit(0.0))) / n).otherwise(F.lit(0.0)).alias(f"{s}_std"),
        ]
    return totals.select(*keep, *out)


def interval_features(tx: DataFrame) -> DataFrame:
    """Nine interval summaries (plus the population deviation of each series)
    for every member with a history; members without gaps get zeros."""
    return with_interval_columns(member_histories(tx), ["msno"])


def history_features(tx: DataFrame) -> DataFrame:
    """Latest row and interval summaries of each member, from one scan."""
    newest = [
        F.col(f"newest.payment.{c}" if c in PAYMENT_FIELDS else f"newest.{c}").alias(c) for c in LATEST_COLUMNS[1:]
    ]
    return with_interval_columns(member_histories(tx).select("msno", "history", *newest), list(LATEST_COLUMNS))


def _listed(tx: DataFrame, series: Series, value_name: str) -> DataFrame:
    """One row per value, numbered by ``seq`` from the newest; long runs are
    written out piece by piece."""
    runs = member_histories(tx).select("msno", F.explode(_runs(series)).alias("run"))
    pieces = runs.select("msno", "run", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("run.copies"), F.lit(PIECE).cast("bigint"))).alias("at"))
    last = F.least(F.col("at") + PIECE - 1, F.col("run.copies"))
    return pieces.select("msno", "run", F.explode(F.sequence("at", last)).alias("copy")).select(
        "msno", (F.col("run.before") + F.col("copy")).cast("int").alias("seq"), F.col("run.days").alias(value_name)
    )


def renewal_gaps(tx: DataFrame) -> DataFrame:
    """One row per renewal gap: ``seq`` 1 is the newest."""
    return _listed(tx, SERIES["renewal"], "gap_days")


def suspension_gaps(tx: DataFrame) -> DataFrame:
    return _listed(tx, SERIES["suspension"], "gap_days")


def early_renewal_days(tx: DataFrame) -> DataFrame:
    return _listed(tx, SERIES["early_renewal"], "days_left")


def suspension_length(tx: DataFrame) -> DataFrame:
    """Number and mean length of the positive lapses between an expiry and the
    member's next transaction."""
    lapses = F.col("lapses")
    return member_histories(tx).select("msno", _moments(LAPSES).alias("lapses")).select(
        "msno", lapses["n"].alias("lapses"), _mean(lapses).alias("mean_lapse_days")
    )


def subscription_length(latest: DataFrame) -> DataFrame:
    """Days from the newest transaction to the expiry it set."""
    return latest.select(
        "msno",
        days_between("membership_expire_date", "transaction_date").alias("length_days"),
    )


def expiry_month(latest: DataFrame) -> DataFrame:
    return latest.select("msno", F.month("membership_expire_date").alias("expire_month"))


def membership_span_days(tx: DataFrame) -> DataFrame:
    """Signed calendar days from transaction to expiry, per raw row."""
    span = days_between(parse_ymd("membership_expire_date"), parse_ymd("transaction_date"))
    return tx.select(
        "msno",
        "transaction_date",
        "membership_expire_date",
        "payment_plan_days",
        span.alias("span_days"),
    )


def invalid_date_transactions(tx: DataFrame) -> DataFrame:
    """Raw rows whose transaction or expiry date is not a real date."""
    bad_tx = parse_ymd("transaction_date").isNull()
    bad_exp = parse_ymd("membership_expire_date").isNull()
    which = (
        F.when(bad_tx & bad_exp, F.lit("both"))
        .when(bad_tx, F.lit("transaction_date"))
        .when(bad_exp, F.lit("membership_expire_date"))
    )
    return tx.withColumn("bad_column", which).where(F.col("bad_column").isNotNull())


def transactions_by_month(tx: DataFrame) -> DataFrame:
    """Rows, members, cancellations, auto-renewals and amount paid per month."""
    d = dated(tx).withColumn("month_start", F.trunc("transaction_date", "month"))
    return d.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("msno").alias("members"),
        F.count_if(F.col("is_cancel") == 1).alias("cancels"),
        F.count_if(F.col("is_auto_renew") == 1).alias("auto_renews"),
        F.sum(F.col("actual_amount_paid").cast("bigint")).alias("paid"),
    )
