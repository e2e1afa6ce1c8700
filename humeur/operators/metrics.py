"""Evaluation of binary predictions: confusion matrix, report, loss and accuracy.

All three read a DataFrame with integer ``label`` and ``predicted`` columns
(and ``prediction`` for the loss).  They aggregate in one distributed pass;
only the four cells of the matrix are combined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = 1e-7


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts of every (label, predicted) pair in {0, 1}, zero cells included."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "label int, predicted int")
    counts = (scored.where(F.col("label").isin(0, 1))
              .groupBy(F.col("label").cast("int").alias("label"),
                       F.col("predicted").cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (grid.join(counts, ["label", "predicted"], "left")
            .select("label", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _row(name, precision, recall, f1, support):
    return F.struct(F.lit(name).alias("row"), precision.cast("double").alias("precision"),
                    recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                    support.cast("bigint").alias("support"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages."""
    cells = confusion_matrix(scored)
    c = cells.agg(*[
        F.sum(F.when((F.col("label") == a) & (F.col("predicted") == b), F.col("n")).otherwise(0))
        .alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)])

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    stats = c.select(
        "*",
        div(F.col("n00"), F.col("n00") + F.col("n10")).alias("p0"),
        div(F.col("n00"), F.col("n00") + F.col("n01")).alias("r0"),
        div(F.col("n11"), F.col("n11") + F.col("n01")).alias("p1"),
        div(F.col("n11"), F.col("n11") + F.col("n10")).alias("r1"),
        (F.col("n00") + F.col("n01")).alias("s0"),
        (F.col("n10") + F.col("n11")).alias("s1"),
        total.alias("total"))
    stats = stats.select(
        "*",
        div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")).alias("f0"),
        div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")).alias("f1"),
        div(F.col("n00") + F.col("n11"), F.col("total")).alias("acc"))

    def weighted(a, b):
        return div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    rows = F.array(
        _row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        _row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        _row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
             F.col("acc"), F.col("total")),
        _row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
             (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        _row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"),
             weighted("f0", "f1"), F.col("total")),
    )
    return stats.select(F.inline(rows)).select(
        "row", "precision", "recall", "f1", F.col("support").cast("bigint"))


def log_loss(label, prediction):
    """Binary cross-entropy of one row, the probability clipped to [1e-7, 1 - 1e-7]."""
    p = F.least(F.greatest(prediction, F.lit(_EPS)), F.lit(1 - _EPS))
    y = label.cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def loss_and_accuracy(scored: DataFrame) -> DataFrame:
    """Row count, mean binary cross-entropy and accuracy."""
    rows = scored.where(F.col("label").isin(0, 1))
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(log_loss(F.col("label"), F.col("prediction"))).alias("loss"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
