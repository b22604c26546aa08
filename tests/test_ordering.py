"""Running totals and sequences across ranges equal their single-window definitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from winscore.operators.ordering import previous_values, row_numbers, running_totals


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: [(v is None, str(v)) for v in t])


def _rows(spark):
    # One hot group holding most rows, a few small ones, and a NULL group.
    data = [("hot", i, i % 7) for i in range(400)]
    data += [("a", i, 1) for i in range(5)] + [("b", 3, 2)] + [(None, i, 3) for i in range(4)]
    return spark.createDataFrame(data, "g string, o int, v int")


def test_running_totals_match_window(spark):
    df = _rows(spark)
    got = running_totals(df, ["g"], [F.col("o")], ["v"], partitions=16)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum_v", F.sum("v").over(w))
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_row_numbers_descending_order(spark):
    df = _rows(spark)
    got = row_numbers(df, ["g"], [F.col("v").desc(), F.col("o")], "rn", partitions=16)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("o"))
    want = df.withColumn("rn", F.row_number().over(w).cast("bigint"))
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_previous_values_match_lag(spark):
    df = _rows(spark)
    got = previous_values(df, ["g"], [F.col("o")], "v", "seq", "prev", partitions=16)
    w = Window.partitionBy("g").orderBy("o")
    want = df.select(
        "*", F.row_number().over(w).cast("int").alias("seq"), F.lag("v").over(w).alias("prev")
    )
    assert _sorted(got.collect()) == _sorted(want.collect())
