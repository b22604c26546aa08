"""Business rules of the win model as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from winscore.schema import LOST, OPEN, WON


def replace_sentinel(col: Column, sentinel: str = "#", value: str = "P") -> Column:
    """Map a marker value to a default; other values and NULL stay as they are."""
    return F.when(col == sentinel, F.lit(value)).otherwise(col)


def collapse_status(col: Column, keep: Sequence[str] = (WON, OPEN), other: str = LOST) -> Column:
    """Keep the exact statuses in ``keep``; any other non-NULL text becomes ``other``.

    The comparison is exact, so 'won' or 'Won ' count as lost; NULL stays NULL.
    """
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col.isin(*keep), col).otherwise(
        F.lit(other)
    )


def binary_label(col: Column, positive: str = WON) -> Column:
    """1 for the positive status, else 0."""
    return F.when(col == positive, F.lit(1)).otherwise(F.lit(0))


def rounded_share(part: Column, other: Column, scale: int = 2) -> Column:
    """part / (part + other) rounded half away from zero; NULL when the total is 0."""
    return F.round(F.try_divide(part, part + other), scale)


def opportunity_bucket(opportunity_id: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Seeded hash bucket of an opportunity: md5('<seed>:<id>'), first 8 hex digits, mod ``buckets``.

    Every item of one opportunity gets the same bucket, so a split never puts an
    opportunity on both sides. The hash needs no shuffle and no random state.
    """
    text = F.concat(F.lit(f"{seed}:"), opportunity_id.cast("string"))
    prefix = F.substring(F.md5(text), 1, 8)
    return (F.conv(prefix, 16, 10).cast("bigint") % buckets).cast("int")


def split_name(bucket: Column, train_below: int = 70) -> Column:
    """'train' for buckets below ``train_below``, else 'test'."""
    return F.when(bucket < train_below, F.lit("train")).otherwise(F.lit("test"))
