"""Vocabulary order, unseen categories, slots and sparse vectors on small made-up rows."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder

from winscore.operators.encode import (
    category_vocabulary,
    feature_slots,
    indexers,
    labels_by_column,
    sanitizer,
    sparse_entries,
)


def test_vocabulary_orders_by_frequency_then_value(spark):
    rows = spark.createDataFrame(
        [("b", "x"), ("a", "x"), ("c", "y"), ("a", None), ("b", ""), ("c", "x")], "c1 string, c2 string"
    )
    vocab = {(r.column_name, r.value): (r.value_index, r.rows) for r in category_vocabulary(rows, ["c1", "c2"]).collect()}
    assert vocab == {
        ("c1", "a"): (0, 2), ("c1", "b"): (1, 2), ("c1", "c"): (2, 2),
        ("c2", "x"): (0, 3), ("c2", "y"): (1, 1),
    }
    capped = category_vocabulary(rows, ["c1", "c2"], max_values=2)
    assert sorted((r.column_name, r.value) for r in capped.collect()) == [
        ("c1", "a"), ("c1", "b"), ("c2", "x"), ("c2", "y")
    ]


def test_unseen_and_null_get_no_slot(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",)], "c string")
    labels = labels_by_column(category_vocabulary(train, ["c"]), ["c"])
    assert labels == {"c": ["a", "b", "c"]}
    rows = spark.createDataFrame([("a",), ("c",), ("zzz",), (None,), ("",)], "c string")
    prepared = sanitizer(["c"], []).transform(rows)
    for stage in indexers(labels, ["c"]):
        prepared = stage.transform(prepared)
    encoded = OneHotEncoder(inputCols=["c__i"], outputCols=["c__v"]).fit(prepared).transform(prepared)
    got = [(r.c, r.c__i, r.c__v.toArray().tolist()) for r in encoded.collect()]
    assert got == [
        ("a", 0.0, [1.0, 0.0, 0.0]),
        ("c", 2.0, [0.0, 0.0, 1.0]),
        ("zzz", 3.0, [0.0, 0.0, 0.0]),
        (None, 3.0, [0.0, 0.0, 0.0]),
        ("", 3.0, [0.0, 0.0, 0.0]),
    ]


def test_slots_and_sparse_entries(spark):
    train = spark.createDataFrame(
        [("r1", "a", "x", 2.0), ("r2", "b", "x", None), ("r3", "a", None, float("nan"))],
        "item_id string, c1 string, c2 string, n1 double",
    )
    vocab = category_vocabulary(train, ["c1", "c2"])
    slots = {r.slot: (r.feature, r.kind, r.source_column) for r in feature_slots(spark, vocab, ["c1", "c2"], ["n1"]).collect()}
    assert slots == {
        0: ("c1=a", "binary", "c1"), 1: ("c1=b", "binary", "c1"),
        2: ("c2=x", "binary", "c2"), 3: ("n1", "numeric", "n1"),
    }
    labels = labels_by_column(vocab, ["c1", "c2"])
    entries = sorted(tuple(r) for r in sparse_entries(train, labels, ["c1", "c2"], ["n1"]).collect())
    assert entries == [("r1", 0, 1.0), ("r1", 2, 1.0), ("r1", 3, 2.0), ("r2", 1, 1.0), ("r2", 2, 1.0), ("r3", 0, 1.0)]
