"""Column functions on small hand-made inputs, including the awkward values exports contain."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from winscore.functions import (
    collapse_status,
    lenient_double,
    lenient_int,
    month_year_key,
    opportunity_bucket,
    repair_date,
    replace_sentinel,
    rounded_share,
    strict_date,
)

NAN = float("nan")


@pytest.mark.parametrize(
    "text, as_int, as_double",
    [
        ("#", None, None),
        ("1,5", None, None),
        ("", None, None),
        ("12.7", 12, 12.7),
        ("-12.7", -12, -12.7),
        (".5", 0, 0.5),
        ("  7 ", 7, 7.0),
        ("\t7\n", 7, 7.0),
        ("1e3", None, 1000.0),
        ("3000000000", None, 3000000000.0),
        ("-2147483648", -2147483648, -2147483648.0),
        ("2147483648", None, 2147483648.0),
        ("NaN", None, NAN),
        ("10525,76", None, None),
        ("+4", 4, 4.0),
        (None, None, None),
    ],
)
def test_lenient_casts(spark, text, as_int, as_double):
    row = spark.createDataFrame([(text,)], "t string").select(
        lenient_int(F.col("t")).alias("i"), lenient_double(F.col("t")).alias("d")
    ).first()
    assert row["i"] == as_int
    if as_double is not None and as_double != as_double:
        assert row["d"] != row["d"]
    else:
        assert row["d"] == as_double


def test_lenient_int_matches_each_text_once(spark):
    """Patterns take most of the time of a cast; the export has millions of such texts."""
    plan = spark.range(1).select(lenient_int(F.col("id").cast("string")).alias("i"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 1 and "regexp" not in plan and "decimal" not in plan


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05.03.2020", dt.date(2020, 3, 5)),
        ("31.12.9999", dt.date(9999, 12, 31)),
        ("#", None),
        ("5.3.2020", None),
        ("31.02.2020", None),
        ("00.00.0000", None),
        ("2020-03-05", None),
        ("05.03.2020 10:00", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(strict_date(F.col("t")).alias("d")).first()
    assert row["d"] == expected


@pytest.mark.parametrize(
    "created, decided, repaired, key",
    [
        (dt.date(2020, 1, 15), dt.date(2020, 3, 5), dt.date(2020, 3, 5), "3_2020"),
        (dt.date(2020, 1, 15), None, dt.date(2020, 4, 14), "4_2020"),
        (dt.date(2020, 11, 15), dt.date(9999, 12, 31), dt.date(2021, 2, 13), "2_2021"),
        (dt.date(2020, 1, 15), dt.date(2050, 12, 31), dt.date(2050, 12, 31), "12_2050"),
        (dt.date(2020, 1, 15), dt.date(2051, 1, 1), dt.date(2020, 4, 14), "4_2020"),
        (None, None, None, ""),
    ],
)
def test_repair_date_and_month_key(spark, created, decided, repaired, key):
    df = spark.createDataFrame([(created, decided)], "c date, d date")
    fixed = repair_date(F.col("d"), F.col("c"))
    row = df.select(fixed.alias("r"), month_year_key(fixed).alias("k")).first()
    assert row["r"] == repaired
    assert row["k"] == key


def test_status_rules(spark):
    raw = ["Won", "Lost", "Stopped", "#", "won", "Won ", "In Progress", "In progress", None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r["c"] for r in df.select(collapse_status(F.col("s")).alias("c")).collect()]
    assert got == ["Won", "Lost", "Lost", "Lost", "Lost", "Lost", "In Progress", "Lost", None]


def test_replace_sentinel(spark):
    df = spark.createDataFrame([("#",), ("C",), (None,)], "t string")
    got = [r["t"] for r in df.select(replace_sentinel(F.col("t")).alias("t")).collect()]
    assert got == ["P", "C", None]


@pytest.mark.parametrize(
    "won, lost, expected",
    [(300.0, 100.0, 0.75), (1.0, 1.0, 0.5), (145.0, 855.0, 0.15), (0.0, 0.0, None), (1.0, 9.0, 0.1)],
)
def test_rounded_share(spark, won, lost, expected):
    df = spark.createDataFrame([(won, lost)], "w double, l double")
    assert df.select(rounded_share(F.col("w"), F.col("l")).alias("r")).first()["r"] == expected


def test_opportunity_bucket_matches_md5_rule(spark):
    import hashlib

    ids = [1, 100002219, 2**31 - 1, 42]
    df = spark.createDataFrame([(i,) for i in ids], "o int")
    got = [r["b"] for r in df.select(opportunity_bucket(F.col("o")).alias("b")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want
