"""Pipeline rollups of the cleaned export: per opportunity, customer, competitor, month.

All are single aggregations (distinct counts included) whose partial results are
combined before the shuffle, so the dominant key account is no slower than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winscore.functions import rounded_share
from winscore.schema import LOST, OPEN, SEGMENT_KEYS, STAGE_DURATIONS, WON


def _count_status(wanted: str) -> Column:
    return F.count_if(F.col("status") == wanted)


def _value_of(wanted: str, measure: str = "expected_value") -> Column:
    """Sum of the measure over rows with this status; 0 when there is none."""
    return F.coalesce(F.sum(F.when(F.col("status") == wanted, F.col(measure))), F.lit(0.0))


def opportunity_rollup(clean: DataFrame) -> DataFrame:
    """One row per opportunity: item counts by status, value by status, distinct customers."""
    return clean.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("items"),
        _count_status(OPEN).alias("open_items"),
        _count_status(WON).alias("won_items"),
        _count_status(LOST).alias("lost_items"),
        _value_of(OPEN).alias("open_value"),
        _value_of(WON).alias("won_value"),
        _value_of(LOST).alias("lost_value"),
        F.count_distinct("customer_id").alias("customers"),
    )


def customer_rollup(clean: DataFrame) -> DataFrame:
    """One row per customer: distinct opportunities, items, and value by status."""
    return clean.groupBy("customer_id").agg(
        F.count_distinct("opportunity_id").alias("opportunities"),
        F.count(F.lit(1)).alias("items"),
        _value_of(OPEN).alias("open_value"),
        _value_of(WON).alias("won_value"),
        _value_of(LOST).alias("lost_value"),
    )


def stage_duration_profile(
    clean: DataFrame, stages: Sequence[str] = tuple(STAGE_DURATIONS)
) -> DataFrame:
    """Mean days per sales stage for each (product, status)."""
    names = [f"avg_{s.removeprefix('days_')}" for s in stages]
    return clean.groupBy("product", "status").agg(
        F.count(F.lit(1)).alias("items"),
        *[F.avg(F.col(s).cast("double")).alias(n) for s, n in zip(stages, names)],
    )


def competitor_outcomes(clean: DataFrame) -> DataFrame:
    """Won and lost items and value per named competitor, with the unrounded value hit rate."""
    closed = clean.where(F.col("status").isin(WON, LOST))
    out = closed.groupBy("competitor").agg(
        _count_status(WON).alias("won_items"),
        _count_status(LOST).alias("lost_items"),
        _value_of(WON).alias("won_value"),
        _value_of(LOST).alias("lost_value"),
    )
    return out.withColumn(
        "hit_rate", F.try_divide(F.col("won_value"), F.col("won_value") + F.col("lost_value"))
    )


def open_value_by_month(clean: DataFrame) -> DataFrame:
    """Open items and value per sales org and expected decision month."""
    return (
        clean.where(F.col("status") == OPEN)
        .groupBy("sales_org", "decision_month")
        .agg(
            F.count(F.lit(1)).alias("open_items"),
            F.coalesce(F.sum("expected_value"), F.lit(0.0)).alias("open_value"),
        )
    )


def count_weighted_hit_rate(clean: DataFrame, keys: Sequence[str] = tuple(SEGMENT_KEYS)) -> DataFrame:
    """Share of closed items won per segment, beside the value-weighted hit rate.

    Item counts and value sums come from one aggregation; the value rate follows the
    segment rule (empty sums count as 1, two decimals, NULL on a zero total).
    """
    sums = clean.groupBy(*keys).agg(
        _count_status(WON).alias("won_items"),
        _count_status(LOST).alias("lost_items"),
        F.sum(F.when(F.col("status") == WON, F.col("expected_value"))).alias("_won"),
        F.sum(F.when(F.col("status") == LOST, F.col("expected_value"))).alias("_lost"),
    )
    closed = sums.where((F.col("won_items") + F.col("lost_items")) > 0)
    won = F.coalesce(F.col("_won"), F.lit(1.0))
    lost = F.coalesce(F.col("_lost"), F.lit(1.0))
    return closed.select(
        *keys,
        "won_items",
        "lost_items",
        (F.col("won_items") / (F.col("won_items") + F.col("lost_items"))).alias("win_share"),
        rounded_share(won, lost).alias("hit_rate"),
    )
