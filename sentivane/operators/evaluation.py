"""Hold-out evaluation and readable prediction reports.

Every metric is an aggregate over the scored hold-out rows; the confusion
matrix has at most one row per (actual, predicted) pair, so the per-class
metrics are computed from a table of at most a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentivane.functions.records import LABEL_NAMES, PROBABILITY_COLUMNS, label_name
from sentivane.operators.bayes import NaiveBayesModel

PROBABILITIES = list(PROBABILITY_COLUMNS.values())


def holdout_scoring(rows: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """``row_no, label, text`` plus the prediction and probabilities of every row."""
    return model.predict(rows.select("row_no", "label", "text"), text_col="text")


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: ``test_rows``, ``correct`` and ``accuracy`` (null without rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).select("test_rows", "correct",
             F.try_divide(F.col("correct") * 100.0, F.col("test_rows")).alias("accuracy"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows per (actual label, predicted label) pair that occurs."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def class_precision_recall(confusion: DataFrame) -> DataFrame:
    """Precision, recall and F1 per class among 0, 1, 2 that occurs as actual or predicted."""
    sides = confusion.select(F.explode(F.array(
        F.struct(F.col("label").alias("c"), F.col("rows").alias("actual"),
                 F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("rows"))
                 .otherwise(F.lit(0)).cast("long").alias("tp")),
        F.struct(F.col("prediction").alias("c"), F.lit(0).cast("long").alias("actual"),
                 F.col("rows").alias("predicted"), F.lit(0).cast("long").alias("tp")),
    )).alias("s")).select("s.*")
    totals = (sides.where(F.col("c").isin(list(LABEL_NAMES)))
              .groupBy("c").agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"),
                                F.sum("tp").alias("tp")))
    precision = F.try_divide(F.col("tp").cast("double"), F.col("predicted"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("actual"))
    staged = totals.select(F.col("c").alias("label"), precision.alias("precision"),
                           recall.alias("recall"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return staged.select("label", "precision", "recall", f1.alias("f1"))


def rounded_probabilities(digits: int = 2) -> list:
    """The three probabilities rounded half away from zero."""
    return [F.round(F.col(c), digits).alias(c) for c in PROBABILITIES]


def prediction_report(scored: DataFrame, id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """Id, text, predicted class name and probabilities to two decimals."""
    return scored.select(id_col, text_col, label_name("prediction").alias("name"),
                         *rounded_probabilities())


def holdout_sample(scored: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` hold-out rows in file order with actual and predicted names."""
    return (scored.where(F.col("row_no") <= n)
            .select("row_no", "text", label_name("label").alias("actual"),
                    label_name("prediction").alias("predicted"), *rounded_probabilities()))


def confidence(digits: int = 3) -> F.Column:
    """The largest of the three probabilities, rounded."""
    return F.round(F.greatest(*PROBABILITIES), digits)


def honest_curve(points: DataFrame) -> list[tuple[float, float]]:
    """How often predictions are right at each confidence, never falling as confidence rises.

    ``points`` has ``confidence``, rounded, and ``right`` (0 or 1). Equal
    confidences are counted together first, so the driver gets as many rows as
    there are rounded values. Neighbours whose shares fall are pooled until none
    do, which has the least squared error of all such curves.
    """
    counted = points.groupBy("confidence").agg(F.sum("right").alias("right"), F.count("*").alias("n"))
    pools: list[list] = []  # right, all, confidences
    for row in counted.orderBy("confidence").collect():
        pools.append([row["right"], row["n"], [row["confidence"]]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            right, n, members = pools.pop()
            pools[-1] = [pools[-1][0] + right, pools[-1][1] + n, pools[-1][2] + members]
    return [(c, right / n) for right, n, members in pools for c in members]


def calibrated(value: F.Column, curve: list[tuple[float, float]]) -> F.Column:
    """The curve at the largest of its confidences not above ``value``, else at the smallest; null without a curve."""
    if not curve:
        return F.lit(None).cast("double")
    steps = [point for i, point in enumerate(curve) if i == 0 or point[1] != curve[i - 1][1]]
    reached = F.filter(F.array(*[F.struct(F.lit(c).alias("c"), F.lit(v).alias("v")) for c, v in steps[1:]]).cast(
        "array<struct<c: double, v: double>>"), lambda s: s["c"] <= value)
    return F.coalesce(F.array_max(reached)["v"], F.lit(steps[0][1]))
