import math

from humeur.functions.text import predicted_class
from humeur.operators import metrics as M
from pyspark.sql import functions as F

LABELS = [0, 0, 0, 1, 1]
PREDICTIONS = [0.1, 0.5, 0.8, 0.9, 0.6]


def scored(spark):
    df = spark.createDataFrame(list(zip(LABELS, PREDICTIONS)), "label int, prediction double")
    return df.withColumn("predicted", predicted_class(F.col("prediction")))


def test_confusion_matrix(spark):
    got = {(r.label, r.predicted): r.n for r in M.confusion_matrix(scored(spark)).collect()}
    assert got == {(0, 0): 2, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_classification_report(spark):
    rows = {r.row: r for r in M.classification_report(scored(spark)).collect()}
    c0 = rows["0"]
    assert (c0.precision, round(c0.recall, 6), round(c0.f1, 6), c0.support) == (1.0, 0.666667, 0.8, 3)
    assert rows["accuracy"].precision is None and math.isclose(rows["accuracy"].f1, 0.8)
    assert rows["weighted avg"].support == 5


def test_loss_and_accuracy(spark):
    r = M.loss_and_accuracy(scored(spark)).collect()[0]
    assert r.n == 5 and round(r.loss, 6) == 0.604826 and math.isclose(r.accuracy, 0.8)
