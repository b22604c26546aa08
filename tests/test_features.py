"""What the feature table and the report on repeated items shuffle, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from winscore.operators.profile import repeated_keys
from winscore.plans.features import prepare_features
from winscore.schema import EXPORT_COLUMNS


def test_statistics_go_to_the_rows_and_not_the_rows_to_them(spark, capsys):
    given = {"item_status": "Won", "expected_value": "2.50", "sales_org": "S1", "product": "Air", "lane_position": "Origin", "local_industry": "Food"}
    raw = spark.range(5000).select(*[F.lit(given.get(c, "1")).alias(c) for c in EXPORT_COLUMNS if c != "item_id"], F.col("id").cast("string").alias("item_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Less than a guess by the number of rows, and more than the one segment takes.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50KB")
    try:
        features = prepare_features(raw)
        features.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert features.groupBy("value_won", "hit_rate").count().collect() == [(12500.0, 1.0, 5000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_keys_are_told_apart_by_short_digests(spark, capsys):
    rows = [("a", "Won", "x", None), ("a", "Won", None, "x"), ("a", "Won", "x", None), ("b", "Won", "1", "2"), ("c", None, "1:1", ""), ("c", "Lost", "1", "1:")]
    found = repeated_keys(spark.createDataFrame(rows, "item_id string, item_status string, one string, two string"))
    assert sorted(found.collect()) == [("a", 3, 2, 1), ("c", 2, 2, 1)]
    found.explain()
    shuffled = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("one" in line or "row#" in line for line in shuffled)
