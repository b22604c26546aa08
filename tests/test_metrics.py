"""Metrics on a hand-computed example and against MLlib's evaluators."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from winscore.operators import metrics

# (label, score); the prediction is score > 0.5.
EXAMPLE = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (1, 0.4), (0, 0.4), (1, 0.3), (0, 0.1)]


@pytest.fixture
def scored(spark):
    df = spark.createDataFrame(EXAMPLE, "label int, score double")
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def test_count_metrics_example(scored):
    c = metrics.confusion_counts(scored).first()
    assert (c.tp, c.fp, c.tn, c.fn, c.positives) == (3, 1, 2, 2, 5)
    m = metrics.count_metrics(scored).first()
    assert m.accuracy == pytest.approx(0.625)
    assert m.precision == pytest.approx(0.75)
    assert m.recall == pytest.approx(0.6)
    assert m.weighted_f1 == pytest.approx(0.630952, abs=1e-6)
    assert m.f1_won == pytest.approx(0.666667, abs=1e-6)


def test_auc_example(scored):
    assert metrics.roc_auc_exact(scored).first().auc == pytest.approx(2 / 3)
    assert metrics.roc_auc_binned(scored, bins=1000).first().auc == pytest.approx(2 / 3)


def test_empty_denominators_give_null(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.2, 0)], "label int, score double, prediction int")
    m = metrics.count_metrics(df).first()
    assert m.precision is None and m.recall is None
    assert metrics.roc_auc_exact(df).first().auc is None


def test_roc_curve_points_example(scored):
    pts = {r.threshold: (r.tpr, r.fpr) for r in metrics.roc_curve_points(scored).collect()}
    assert pts[0.1] == (1.0, 1.0)
    assert pts[0.9] == (0.2, 0.0)
    assert pts[0.8] == (pytest.approx(0.4), pytest.approx(1 / 3))


def test_metrics_match_mllib(spark):
    rows = [(float(i % 2 == 0 or i % 7 == 0), ((i * 37) % 101) / 100.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "label double, score double").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)
    ).withColumn("rawPrediction", F.col("score"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(df)
    ours = metrics.roc_auc_exact(df, "label", "score").first().auc
    assert ours == pytest.approx(auc, abs=1e-12)
    f1 = MulticlassClassificationEvaluator(labelCol="label", metricName="f1").evaluate(df)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(df)
    m = metrics.count_metrics(df, "label", "prediction").first()
    assert m.weighted_f1 == pytest.approx(f1, abs=1e-12)
    assert m.accuracy == pytest.approx(acc, abs=1e-12)


def test_binned_auc_is_within_stated_error(spark):
    rows = [(i % 3 == 0, math.sin(i) * 0.5 + 0.5 + (i % 3 == 0) * 0.1) for i in range(20000)]
    df = spark.createDataFrame([(int(a), float(b)) for a, b in rows], "label int, score double")
    exact = metrics.roc_auc_exact(df).first().auc
    binned = metrics.roc_auc_binned(df, bins=1000).first().auc
    assert abs(exact - binned) < 0.01
