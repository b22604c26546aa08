"""Invariants of the trained win model on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from winscore.operators.encode import sanitizer
from winscore.operators.model import fit_win_model, near_widest, round_margins, score
from winscore.plans import training
from winscore.plans import win_model as W
from winscore.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from winscore.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, tiny_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="winscore-model-")
    raw = read_table(spark, tiny_dir, "crm_export")
    return training.train_and_evaluate(spark, raw, folder), raw


def test_metrics_and_trees(spark, trained):
    folder, _ = trained
    metrics = {r.split: r for r in spark.read.parquet(folder.metrics).collect()}
    assert set(metrics) == {"train", "test"}
    for m in metrics.values():
        assert 0.0 <= m.auc <= 1.0 and 0.0 <= m.accuracy <= 1.0
    model = PipelineModel.load(folder.model)
    assert len(model.stages[-1].trees) == 10


def test_importances_sum_to_one(spark, trained):
    folder, _ = trained
    imp = spark.read.parquet(folder.importance)
    total, low = imp.agg(F.sum("importance"), F.min("importance")).first()
    assert total == pytest.approx(1.0) and low >= 0.0
    slots = spark.read.parquet(folder.vocabulary).count() + len(NUMERIC_FEATURES)
    assert imp.count() == slots
    top = spark.read.parquet(folder.top_features).orderBy("rank").collect()
    assert len(top) == 15 and all(a.importance >= b.importance for a, b in zip(top, top[1:]))


def test_scoring_keeps_every_open_row(spark, trained):
    folder, raw = trained
    scored = W.score_open(spark, raw, folder)
    opened = raw.where(F.col("item_status") == "In Progress").count()
    assert scored.count() == opened
    bad = scored.where(
        F.col("win_probability").isNull() | (F.col("win_probability") < 0) | (F.col("win_probability") > 1)
    )
    assert bad.count() == 0


def test_reloaded_model_scores_identically(spark, trained):
    folder, _ = trained
    rows = spark.read.parquet(folder.closed)
    fresh = training.IN_MEMORY[folder.root]
    a = score(fresh, rows).select("item_id", F.col("win_probability").alias("a"))
    b = score(PipelineModel.load(folder.model), rows).select("item_id", F.col("win_probability").alias("b"))
    assert a.join(b, "item_id").where("a != b").count() == 0


def test_round_margins_reproduce_model(spark, trained):
    folder, _ = trained
    margins = round_margins(W.named_trees(spark, folder))
    rows = spark.read.parquet(folder.closed)
    mine = sanitizer(CATEGORICAL_FEATURES, NUMERIC_FEATURES).transform(rows).select(
        "item_id", (1 / (1 + F.exp(-2 * margins[-1]))).alias("p")
    )
    theirs = score(PipelineModel.load(folder.model), rows).select("item_id", "win_probability")
    diff = mine.join(theirs, "item_id").where(F.abs(F.col("p") - F.col("win_probability")) > 1e-9)
    assert diff.count() == 0


def test_probability_means_won_when_won_is_the_majority(spark):
    rows = [(f"i{i}", "x" if i % 5 else "y", float(i % 3), 1 if i % 5 else 0) for i in range(300)]
    df = spark.createDataFrame(rows, "item_id string, c string, n double, won int")
    model = fit_win_model(df, {"c": ["x", "y"]}, ["c"], ["n"])
    by_c = {r.c: r.p for r in score(model, df).groupBy("c").agg(F.avg("win_probability").alias("p")).collect()}
    assert by_c["x"] > 0.8 and by_c["y"] < 0.2


def test_rows_are_dealt_without_reading_them_twice(spark):
    """A customer with half of all rows is spread, other customers stay together."""
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 99 + 1).cast("double").alias("i"), "id")
    dealt = near_widest(rows, {"i": 100}, 8)
    assert "rangepartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()
    parts = dealt.select("i", F.spark_partition_id().alias("part")).groupBy("i").agg(F.count_distinct("part").alias("parts")).collect()
    assert all(r.parts == 1 for r in parts if r.i >= 8) and {r.parts for r in parts if r.i == 0} == {8}
