"""Profiles of the raw and cleaned export: sizes, frequencies, gaps and hot keys.

Every profile is an aggregation with map-side partial results, so counting over a
very large export shuffles only one small row per group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winscore.functions import opportunity_bucket
from winscore.schema import LOST, OPEN, WON


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value) for each column; NULL is a value of its own.

    The columns are unpivoted into one stream and counted in a single aggregation.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("kv")
    )
    return stacked.groupBy("kv.column_name", "kv.value").agg(F.count(F.lit(1)).alias("rows"))


def count_by_year(df: DataFrame, date_col: str, name: str = "decision_year") -> DataFrame:
    """Rows per calendar year of a date column; NULL dates form one group."""
    return df.groupBy(F.year(F.col(date_col)).alias(name)).agg(F.count(F.lit(1)).alias("rows"))


def row_counts(clean: DataFrame) -> DataFrame:
    """Sizes of the raw, closed, train, test, open and unassigned sets, in one pass."""
    status = F.col("status")
    closed = status.isin(WON, LOST)
    train = closed & (opportunity_bucket(F.col("opportunity_id")) < 70)
    return clean.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(closed).alias("closed_rows"),
        F.count_if(train).alias("train_rows"),
        F.count_if(closed & ~train).alias("test_rows"),
        F.count_if(status == OPEN).alias("open_rows"),
        F.count_if(status.isNull()).alias("unassigned_rows"),
    )


def null_nan_audit(df: DataFrame) -> DataFrame:
    """NULL and NaN counts per column; NaN is counted only for floating-point columns."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x_{f.name}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`n_{f.name}`").alias("null_count"),
                F.col(f"`x_{f.name}`").alias("nan_count"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.inline(rows))


def marker_and_failures(
    raw: DataFrame, cast_fns: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Per raw column: NULLs, '#' markers, blank text, and non-NULL text its cast turns to NULL.

    ``cast_fns`` maps a column name to the function that types it; other columns stay
    text and never fail.
    """
    names = list(raw.columns)
    aggs = []
    for c in names:
        r = F.col(f"`{c}`")
        failed = r.isNotNull() & cast_fns[c](r).isNull() if c in cast_fns else F.lit(False)
        aggs += [
            F.count_if(r.isNull()).alias(f"n_{c}"),
            F.count_if(r == "#").alias(f"m_{c}"),
            F.count_if(F.regexp_replace(r, r"\s", "") == "").alias(f"e_{c}"),
            F.count_if(failed).alias(f"f_{c}"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"`n_{c}`").alias("null_count"),
                F.col(f"`m_{c}`").alias("marker_count"),
                F.col(f"`e_{c}`").alias("empty_count"),
                F.col(f"`f_{c}`").alias("failed_count"),
            )
            for c in names
        ]
    )
    return wide.select(F.inline(rows))


def ordered_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column in table order, NULL first.

    A top-n sort: each partition keeps its own n best rows before one small merge.
    """
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).limit(n)


def repeated_keys(df: DataFrame, key: str = "item_id", status: str = "item_status") -> DataFrame:
    """Keys found in more than one row, with row, version and distinct-status counts.

    Versions are distinct whole rows (NULL equal to NULL). A SHA-256 digest stands for the row, so
    that only keys, statuses and digests are shuffled; copies are counted before that.
    """
    # Each value follows its length, so that no two rows have the same text.
    texts = [F.col(f"`{c}`").cast("string") for c in df.columns if c != key]
    whole = F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])
    versions = df.select(F.col(key), F.col(status).alias("_status"), F.unhex(F.sha2(whole, 256)).alias("_version"))
    versions = versions.groupBy(key, "_status", "_version").agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("_status").alias("statuses"),
    )
    return per_key.where(F.col("rows") > 1)


def fanout(df: DataFrame, key: str = "opportunity_id") -> DataFrame:
    """For keys with n rows: how many keys have each n, their rows, and self-join pairs."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    by_n = per_key.groupBy("n").agg(F.count(F.lit(1)).alias("opportunities"))
    return by_n.select(
        "n",
        "opportunities",
        (F.col("opportunities") * F.col("n")).alias("open_rows"),
        (F.col("opportunities") * F.col("n") * F.col("n")).alias("pair_rows"),
    )


def key_shares(df: DataFrame, kinds: dict[str, Sequence[str]]) -> DataFrame:
    """Rows per key and their share of all rows, for several kinds of key at once.

    Multi-column keys are joined with '|', a NULL part written as ''. The total is a
    one-row aggregate used as a scalar subquery.
    """
    parts = []
    for kind, cols in kinds.items():
        if len(cols) > 1:
            value = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        else:
            value = F.col(cols[0]).cast("string")
        parts.append(F.struct(F.lit(kind).alias("key_kind"), value.alias("key_value")))
    stacked = df.select(F.explode(F.array(*parts)).alias("k"))
    counts = stacked.groupBy("k.key_kind", "k.key_value").agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "key_kind", "key_value", "rows", (F.col("rows") / total).cast("double").alias("share")
    )
