"""Closed and open sets, the 0/1 label and the seeded train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winscore.functions import binary_label, opportunity_bucket, split_name
from winscore.operators.segments import hit_rate_by
from winscore.schema import LOST, OPEN, SEGMENT_KEYS, WON


def closed_items(df: DataFrame, status: str = "status") -> DataFrame:
    """Rows with a known outcome (Won or Lost). NULL and open statuses are left out."""
    return df.where(F.col(status).isin(WON, LOST))


def open_items(df: DataFrame, status: str = "status") -> DataFrame:
    """Rows still in progress, without the status column."""
    return df.where(F.col(status) == OPEN).drop(status)


def with_split(
    df: DataFrame, key: str = "opportunity_id", seed: int = 42, train_below: int = 70
) -> DataFrame:
    """Add ``bucket`` and ``split``: a seeded hash of the opportunity, below 70 is 'train'.

    The split is a pure function of each row, so it needs no shuffle, repeats exactly
    on every run, and never places one opportunity on both sides.
    """
    bucket = opportunity_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn("split", split_name(F.col("bucket"), train_below))


def labeled(df: DataFrame, status: str = "status") -> DataFrame:
    """Closed rows with ``won`` = 1 for Won, 0 for Lost, and without the status."""
    return closed_items(df, status).withColumn("won", binary_label(F.col(status))).drop(status)


def train_only_segment_stats(clean: DataFrame, seed: int = 42, train_below: int = 70) -> DataFrame:
    """Segment statistics from open rows and training rows only, so no held-out outcome leaks."""
    split = with_split(clean, seed=seed, train_below=train_below)
    keep = (F.col("status") == OPEN) | (
        F.col("status").isin(WON, LOST) & (F.col("split") == "train")
    )
    return hit_rate_by(split.where(keep), SEGMENT_KEYS)
