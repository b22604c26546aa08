"""Boosted trees grown from sums per category value, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from winscore.operators.boosting import chunks, first_best, left_sums, row_codes, thresholds
from winscore.operators.encode import encoding_stages
from winscore.operators.model import BoostingParams, fit_win_model, score


def test_trees_equal_those_over_dense_slots(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        city, kind, days = int(rng.integers(9)), int(rng.integers(4)), int(rng.integers(20))
        chance = 1 / (1 + np.exp(1.5 - 0.9 * (city in (2, 5)) - 1.7 * (kind == 3) - 0.11 * days))
        rows.append((f"i{i}", f"c{city}" if city else None, f"k{kind}", float(days), float(rng.random() < chance)))
    df = spark.createDataFrame(rows, "item_id string, city string, kind string, days double, won double")
    labels = {"city": [f"c{k}" for k in range(1, 9)], "kind": [f"k{k}" for k in range(4)]}
    params = BoostingParams(rounds=4, depth=3)
    mine = score(fit_win_model(df, labels, ["city", "kind"], ["days"], params), df)
    dense = GBTClassifier(labelCol="won", maxIter=4, maxDepth=3, stepSize=params.step)
    theirs = score(Pipeline(stages=[*encoding_stages(labels, ["city", "kind"], ["days"]), dense]).fit(df), df)
    both = mine.select("item_id", "win_probability").join(theirs.select("item_id", F.col("win_probability").alias("p")), "item_id")
    assert both.count() == 600
    assert both.agg(F.max(F.abs(F.col("p") - F.col("win_probability")))).first()[0] < 1e-9


def test_work_follows_the_rows_and_not_the_values_of_a_column():
    codes = np.array([[7, 9_999_999, 7, 50_000_000], [1, 0, 1, 1]])
    parts = list(left_sums(codes, np.array([0, 1, 0, 1]), 2, np.array([1.0, -1.0, 0.5, 1.0]), [50_000_001], 1))
    (node, column, code, count, total, squares), = parts
    # The last code stands for a missing value, which has no slot.
    assert list(zip(node, column, code, count, total, squares)) == [(0, 0, 7, 2, 1.5, 1.25), (1, 0, 9_999_999, 1, -1.0, 1.0)]


def test_thresholds_lie_between_values():
    assert thresholds([1.0, 1.0, 2.0, 4.0], 32).tolist() == [1.5, 3.0]
    assert thresholds([3.0, 3.0], 32).tolist() == [] == thresholds([], 32).tolist()
    many = thresholds([float(v) for v in range(1000)], 4)
    assert many.tolist() == pytest.approx([250, 500, 750], abs=1)


def test_codes_of_many_rows_share_a_cell(spark):
    rows = spark.range(1000, numPartitions=1).selectExpr("double(id % 300) AS a", "double(id) AS n", "id % 2 AS won")
    cells = row_codes(rows, ["a"], ["n"], "won", [np.array([9.5, 499.5])], [301, 3])
    stored = cells.toArrow().to_batches()
    assert sum(b.num_rows for b in stored) == 1
    (codes,) = chunks(iter(stored), [301, 3])
    k = np.arange(1000)
    assert (codes == np.stack([k % 300, np.searchsorted([9.5, 499.5], k), k % 2])).all()


def test_equal_gains_go_to_the_first_split_whatever_the_order_of_sums():
    node, column, code = np.array([0, 0, 0, 1]), np.array([30, 2, 1, 5]), np.array([20, 3, 0, 1])
    for noise in (-1e-15, 1e-15):
        # Halfway between two roundings, the smallest difference would decide.
        gain = np.array([0.1234567890125, 0.1234567890125 + noise, 0.1, 0.0])
        assert first_best(node, gain, column, code).tolist() == [1, 3]
