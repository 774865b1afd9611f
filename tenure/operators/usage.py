"""Listening-log aggregates.

user_logs is the largest table and its per-member size is not bounded: one
service account can hold a large share of all rows. Every operator here is
therefore an aggregate with a partial (map-side) step, so a hot member is
combined inside each map task before anything is shuffled. Statistics over a
member's recent days start from one row per member and day, of which no member
has more than there are days. Where the rows themselves must meet a per-member
value (the recent window), the per-member side is aggregated first and the row
side is joined to it, with the heaviest members salted over many tasks so no
task receives all of a hot member's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenure.functions.dates import day_number, parse_ymd
from tenure.operators.skew import salted_join
from tenure.schemas import USAGE_MEASURES

# Words of the filter that tells the rows of given members.
MEMBER_WORDS = 1 << 20

SONG_COLUMNS = ("num_25", "num_50", "num_75", "num_985", "num_100")


def dated_logs(logs: DataFrame) -> DataFrame:
    """Logs with ``log_date`` parsed in place of ``date``; rows without a real
    date are dropped."""
    cols = [c for c in logs.columns if c != "date"]
    out = logs.select(cols[0], parse_ymd("date").alias("log_date"), *cols[1:])
    return out.where(F.col("log_date").isNotNull())


def logs_of_members(logs: DataFrame, members: DataFrame) -> DataFrame:
    """All rows of the ``members`` and those of a few others, for aggregates
    that are joined to the members afterwards.

    Each member sets one of 64 bits in one of ``MEMBER_WORDS`` words by the
    hash of its id. The words are sent to every task, so that other rows are
    dropped while reading, without a shuffle. They stay small however many
    members there are; with 7 million a tenth of the others pass.
    """
    hashed = F.xxhash64("msno")
    word, bit = F.pmod(hashed, F.lit(MEMBER_WORDS)), F.shiftrightunsigned(hashed, 58).cast("int")
    marks = members.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("mark"))
    words = marks.groupBy("_word").agg(F.bit_or("mark").alias("_marks"))
    return logs.join(F.broadcast(words), (word == F.col("_word")) & (F.getbit("_marks", bit) == 1), "left_semi")


def usage_sums(logs: DataFrame) -> DataFrame:
    """Sum of every measure and number of rows per member, over all rows."""
    aggs = [
        F.sum(F.col(c).cast("bigint" if c != "total_secs" else "double")).alias(f"sum_{s}")
        for c, s in USAGE_MEASURES
    ]
    return logs.groupBy("msno").agg(*aggs, F.count(F.lit(1)).alias("log_rows"))


def usage_totals(logs: DataFrame) -> DataFrame:
    """Total seconds and number of log rows per member."""
    return logs.groupBy("msno").agg(
        F.sum("total_secs").alias("total_secs"),
        F.count(F.lit(1)).alias("log_rows"),
    )


def usage_means(logs: DataFrame) -> DataFrame:
    """Mean of every measure per log row, per member."""
    return logs.groupBy("msno").agg(*[F.avg(c).alias(f"avg_{s}") for c, s in USAGE_MEASURES])


def last_log_dates(logs: DataFrame) -> DataFrame:
    """Each member's greatest real log date."""
    return dated_logs(logs).groupBy("msno").agg(F.max("log_date").alias("last_date"))


def recent_usage(logs: DataFrame, days: int = 60) -> DataFrame:
    """Rows less than ``days`` days before the member's own last log day.

    The last day and row count per member come from one partial aggregate;
    the rows then meet them in a join that splits the heaviest members over
    many tasks (:func:`tenure.operators.skew.salted_join`).
    """
    rows = dated_logs(logs)
    last = rows.groupBy("msno").agg(F.max("log_date").alias("last_date"), F.count(F.lit(1)).alias("n"))
    kept = salted_join(rows, last, "msno", "n").where(F.datediff("last_date", "log_date") < days)
    return kept.select(
        "msno", "log_date", "num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"
    )


def recent_days(logs: DataFrame, days: int = 60) -> DataFrame:
    """One row per member and log day less than ``days`` days before the
    member's last: of each measure the number of values (``n_``), their sum
    (``sum_``) and their squared distances from the day's mean (``sq_``)."""
    moments = []
    for c, s in USAGE_MEASURES:
        total = F.sum(F.col(c).cast("double" if c == "total_secs" else "bigint"))
        moments += [F.count(c).alias(f"n_{s}"), total.alias(f"sum_{s}"), (F.var_pop(c) * F.count(c)).alias(f"sq_{s}")]
    daily = dated_logs(logs).groupBy("msno", "log_date").agg(*moments)
    last = F.max("log_date").over(Window.partitionBy("msno"))
    return daily.withColumn("last_date", last).where(F.datediff("last_date", "log_date") < days).drop("last_date")


def usage_window_stats(recent: DataFrame) -> DataFrame:
    """Mean and population deviation of every measure per member, from
    :func:`recent_days`.

    The deviation adds to the distances within each day those of the days'
    means from the member's mean, so nothing is lost to large values.
    """
    member = Window.partitionBy("msno")
    means = {
        f"avg_{s}": F.try_divide(F.sum(f"sum_{s}").over(member), F.sum(f"n_{s}").over(member)) for _, s in USAGE_MEASURES
    }
    stats = []
    for _, s in USAGE_MEASURES:
        apart = F.try_divide(f"sum_{s}", f"n_{s}") - F.col(f"avg_{s}")
        spread = F.try_divide(F.sum(F.col(f"sq_{s}") + F.col(f"n_{s}") * apart * apart), F.sum(f"n_{s}"))
        stats += [F.first(f"avg_{s}").alias(f"avg_{s}"), F.coalesce(F.sqrt(spread), F.lit(0.0)).alias(f"std_{s}")]
    return recent.withColumns(means).groupBy("msno").agg(*stats)


def usage_trends(logs: DataFrame) -> DataFrame:
    """Least-squares slope per day of every measure over each member's rows.

    ``regr_slope`` keeps only sums of x, y, x*x and x*y, so it aggregates
    partially like a sum. Fewer than two distinct dates give slope 0.
    """
    rows = dated_logs(logs).withColumn("day", day_number("log_date").cast("double"))
    slopes = [
        F.coalesce(F.regr_slope(F.col(c).cast("double"), "day"), F.lit(0.0)).alias(f"trend_{s}")
        for c, s in USAGE_MEASURES
    ]
    flat = F.min("day") == F.max("day")
    out = rows.groupBy("msno").agg(*slopes, flat.alias("_flat"))
    return out.select(
        "msno",
        *[F.when(F.col("_flat"), F.lit(0.0)).otherwise(F.col(f"trend_{s}")).alias(f"trend_{s}") for _, s in USAGE_MEASURES],
    )


def daily_listeners(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct members per log day (HyperLogLog++)."""
    return dated_logs(logs).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("msno", rsd).cast("double").alias("listeners"),
    )


def usage_quantiles(
    logs: DataFrame, labels: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of seconds per log row for all rows and for the
    rows of churners and stayers.

    One global aggregate holds three quantile sketches: percentiles ignore
    NULLs, so each class sketch sees only its own rows and no row is
    duplicated to serve several groups. Each sketch is merged from per-task
    partial sketches.
    """
    tagged = logs.select("msno", "total_secs").join(labels.select("msno", "is_churn"), "msno", "left")
    secs = F.col("total_secs")
    groups = {
        "all": secs,
        "churner": F.when(F.col("is_churn") == 1, secs),
        "stayer": F.when(F.col("is_churn") == 0, secs),
    }
    sketches = tagged.agg(
        *[F.percentile_approx(v, list(qs), accuracy).alias(g) for g, v in groups.items()],
        *[F.count(v).alias(f"n_{g}") for g, v in groups.items()],
    )
    qarr = F.array(*[F.lit(float(x)) for x in qs])
    rows = F.array(*[
        F.struct(F.lit(g).alias("group_name"), F.col(g).alias("values"), F.col(f"n_{g}").alias("n"))
        for g in groups
    ])
    per_group = sketches.select(F.inline(rows)).where(F.col("n") > 0)
    return (
        per_group.select("group_name", F.arrays_zip(qarr.alias("q"), F.col("values").alias("value")).alias("z"))
        .select("group_name", F.explode("z").alias("z"))
        .select("group_name", F.col("z.q").alias("q"), F.col("z.value").alias("value"))
    )


def heavy_listeners(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` members with most log rows and their share of all rows.

    Counting per member is a partial aggregate; the top ``n`` is a bounded
    take-ordered, and the table total comes in as a scalar subquery.
    """
    total = logs.select(F.count(F.lit(1))).scalar()
    counts = logs.groupBy("msno").agg(F.count(F.lit(1)).alias("log_rows"))
    top = counts.orderBy(F.col("log_rows").desc(), F.col("msno").asc()).limit(n)
    w = Window.orderBy(F.col("log_rows").desc(), F.col("msno").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "msno",
        "log_rows",
        (F.col("log_rows") / total).alias("share"),
    )


def sampled_usage_profile(logs: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Estimate mean seconds and songs per log row from a Bernoulli sample.

    Also reports the sample size and the standard error of each estimate, so
    the reader can judge the estimate; only the sample is aggregated.
    """
    songs = sum((F.col(c) for c in SONG_COLUMNS[1:]), F.col(SONG_COLUMNS[0])).cast("double")
    s = logs.sample(withReplacement=False, fraction=fraction, seed=seed)
    return s.agg(
        F.lit(fraction).alias("fraction"),
        F.count(F.lit(1)).alias("sampled_rows"),
        F.avg("total_secs").alias("mean_secs"),
        (F.stddev_samp("total_secs") / F.sqrt(F.count(F.lit(1)))).alias("mean_secs_stderr"),
        F.avg(songs).alias("mean_songs"),
        (F.stddev_samp(songs) / F.sqrt(F.count(F.lit(1)))).alias("mean_songs_stderr"),
    )
