"""Classification metrics over scored rows.

All metrics are aggregates over the scored rows; the area under the ROC curve
is the exact, unbinned one (ties counted one half) computed by Spark's
distributed evaluator, which sorts the scores once across the cluster.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exact_auc(scored: DataFrame, score: str, label: str) -> float | None:
    """Unbinned ROC area of ``score`` against a 0/1 ``label``; None when one
    class is missing."""
    counts = scored.agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    ).first()
    if not counts["p"] or not counts["n"]:
        return None
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    return float(ev.evaluate(data))


def stand_in_margin() -> F.Column:
    """A score from the latest transaction's flags: cancelled counts 2,
    manual payment 1, shifted so an auto-renewing, uncancelled member is -1."""
    return 2 * F.col("is_cancel") + (1 - F.col("is_auto_renew")) - 1


def area_under_roc(spark: SparkSession, scored: DataFrame, score: str = "margin", label: str = "is_churn") -> DataFrame:
    """One row: members, churners and exact AUC (NULL if a class is empty)."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col(label) == 1).alias("churners")
    ).first()
    auc = exact_auc(scored, score, label)
    schema = T.StructType([
        T.StructField("members", T.LongType()),
        T.StructField("churners", T.LongType()),
        T.StructField("auc", T.DoubleType()),
    ])
    return spark.createDataFrame([(counts["members"], counts["churners"], auc)], schema)


def margin_error(scored: DataFrame, score: str = "margin", label: str = "is_churn") -> DataFrame:
    """Share of rows where ``score >= 0`` disagrees with ``label == 1``."""
    wrong = (F.col(score) >= 0) != (F.col(label) == 1)
    return scored.agg(
        F.count(F.lit(1)).alias("members"), F.avg(wrong.cast("double")).alias("error")
    )


def error_by_class(scored: DataFrame, predicted: str = "predicted", label: str = "is_churn") -> DataFrame:
    """Error of ``predicted`` for all rows, churners and stayers."""
    wrong = (F.col(predicted) != F.col(label).cast("double")).cast("double")
    churn = F.col(label) == 1
    stay = F.col(label) == 0
    row = scored.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.avg(wrong).alias("all_error"),
        F.count_if(churn).alias("churners_rows"),
        F.avg(F.when(churn, wrong)).alias("churners_error"),
        F.count_if(stay).alias("stayers_rows"),
        F.avg(F.when(stay, wrong)).alias("stayers_error"),
    )
    groups = F.array(*[
        F.struct(F.lit(g).alias("group_name"), F.col(f"{g}_rows").alias("rows"), F.col(f"{g}_error").alias("error"))
        for g in ("all", "churners", "stayers")
    ])
    return row.select(F.inline(groups))


def split_errors(scored: DataFrame, predicted: str = "predicted", label: str = "label") -> DataFrame:
    """Rows and error of the 'train' and the 'test' split; an empty split has
    no rows and a NULL error."""
    wrong = (F.col(predicted) != F.col(label)).cast("double")
    parts = []
    for split in ("train", "test"):
        inside = F.col("split") == split
        parts.append(F.struct(
            F.lit(split).alias("split"), F.count_if(inside).alias("rows"), F.avg(F.when(inside, wrong)).alias("error")
        ))
    return scored.agg(F.array(*parts).alias("parts")).select(F.inline("parts"))
