"""Value-weighted win rates per group and the status pivot they are built from.

A group's rate is won value / (won + lost value). All of it is one conditional
aggregation: partial sums are combined before the shuffle, so a hot key (one key
account holding a large share of the rows) costs no more than any other group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winscore.functions import rounded_share
from winscore.schema import LOST, OPEN, SEGMENT_KEYS, SEGMENT_VALUES, WON

_STATUS_SUMS = [("In Progress", OPEN), ("Lost", LOST), ("Won", WON)]


def _sum_where(status: Column, value: Column, wanted: str) -> Column:
    return F.sum(F.when(status == wanted, value))


def status_value_pivot(
    df: DataFrame,
    keys: Sequence[str] = tuple(SEGMENT_KEYS),
    status: str = "status",
    measure: str = "expected_value",
    names: Sequence[str] = ("sum_in_progress", "sum_lost", "sum_won"),
) -> DataFrame:
    """Sum of ``measure`` per group with one column per status, always the same three.

    A status with no non-NULL value in the group gives NULL. Rows with a NULL status
    make their group exist but add to no column.
    """
    s, v = F.col(status), F.col(measure)
    aggs = [_sum_where(s, v, wanted).alias(n) for (_, wanted), n in zip(_STATUS_SUMS, names)]
    return df.groupBy(*keys).agg(*aggs)


def hit_rate_by(
    df: DataFrame,
    keys: Sequence[str] = tuple(SEGMENT_KEYS),
    status: str = "status",
    measure: str = "expected_value",
    fill: float = 1.0,
    scale: int = 2,
) -> DataFrame:
    """Open, lost and won value per group and the value-weighted hit rate.

    Empty status sums are filled with ``fill`` (1, so a group with no closed value has
    a rate of 0.5), and the rate is rounded half away from zero to ``scale`` decimals;
    it is NULL when won + lost is 0.
    """
    pivot = status_value_pivot(df, keys, status, measure, SEGMENT_VALUES[:3])
    filled = [F.coalesce(F.col(c), F.lit(float(fill))).alias(c) for c in SEGMENT_VALUES[:3]]
    out = pivot.select(*[F.col(k) for k in keys], *filled)
    return out.withColumn("hit_rate", rounded_share(F.col("value_won"), F.col("value_lost"), scale))


def attach_segment_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str] = tuple(SEGMENT_KEYS),
    unseen_fill: dict[str, float] | None = None,
) -> DataFrame:
    """Left-join a group's statistics onto each row (many-to-one equi-join on ``keys``).

    A row with a NULL key matches nothing and gets NULL statistics. With
    ``unseen_fill``, a row whose keys are all present but whose group has no statistics
    gets those values instead (an empty group: sums of 1 and a rate of 0.5).

    The statistics are one row per group; Spark's adaptive execution sees their real
    size at run time and broadcasts them when small, otherwise it shuffles both sides
    and splits skewed partitions of the large side.
    """
    value_cols = [c for c in stats.columns if c not in keys]
    joined = df.join(stats.withColumn("_matched", F.lit(True)), list(keys), "left")
    if unseen_fill:
        all_keys = F.lit(True)
        for k in keys:
            all_keys = all_keys & F.col(k).isNotNull()
        fill_unseen = all_keys & F.col("_matched").isNull()
        for c, v in unseen_fill.items():
            joined = joined.withColumn(c, F.when(fill_unseen, F.lit(float(v))).otherwise(F.col(c)))
    ordered = [c for c in df.columns] + value_cols
    return joined.select(*ordered)


# Statistics of a group that has no rows: every sum 1, so the rate is 1 / (1 + 1).
EMPTY_SEGMENT = {"value_open": 1.0, "value_lost": 1.0, "value_won": 1.0, "hit_rate": 0.5}


def _status_parts(df: DataFrame, keys: Sequence[str], status: str, measure: str) -> DataFrame:
    """Per group: value sum and count of non-NULL values for each of the three statuses."""
    s, v = F.col(status), F.col(measure)
    aggs = []
    for name, wanted in zip(("open", "lost", "won"), (OPEN, LOST, WON)):
        aggs.append(F.sum(F.when(s == wanted, v)).alias(f"_sum_{name}"))
        aggs.append(F.count(F.when(s == wanted, v)).alias(f"_cnt_{name}"))
    return df.groupBy(*keys).agg(*aggs)


def out_of_fold_stats(
    df: DataFrame,
    fold: str,
    keys: Sequence[str] = tuple(SEGMENT_KEYS),
    status: str = "status",
    measure: str = "expected_value",
    fill: float = 1.0,
    scale: int = 2,
) -> DataFrame:
    """Group statistics for each (group, fold) computed without that fold's rows.

    ``df`` holds every row that feeds the statistics; rows whose ``fold`` is NULL (such
    as open items) count for every fold. A fold's statistics are the group totals
    minus the fold's own part, with the usual fill for a status left with no value.
    Used as training features, they keep a row's own outcome out of its features.
    Both inputs of the subtraction are aggregates, one row per group and fold.
    """
    totals = _status_parts(df, keys, status, measure)
    parts = _status_parts(df.where(F.col(fold).isNotNull()), [*keys, fold], status, measure)
    renamed = totals.select(
        *[F.col(k).alias(f"_t_{k}") for k in keys],
        *[F.col(c).alias(f"_t{c}") for c in totals.columns if c.startswith("_")],
    )
    # Group keys may be NULL and still form a group, so they match NULL-safely.
    match = [parts[k].eqNullSafe(renamed[f"_t_{k}"]) for k in keys]
    joined = parts.join(renamed, match, "inner")
    out = [F.col(k) for k in keys] + [F.col(fold)]
    for name, target in zip(("open", "lost", "won"), SEGMENT_VALUES[:3]):
        left = F.col(f"_t_cnt_{name}") - F.coalesce(F.col(f"_cnt_{name}"), F.lit(0))
        rest = F.coalesce(F.col(f"_t_sum_{name}"), F.lit(0.0)) - F.coalesce(
            F.col(f"_sum_{name}"), F.lit(0.0)
        )
        # Money has two decimals; what is left beyond them is a residue of the subtraction.
        rest = F.round(rest, 2)
        out.append(F.when(left > 0, rest).otherwise(F.lit(float(fill))).alias(target))
    stats = joined.select(*out)
    return stats.withColumn("hit_rate", rounded_share(F.col("value_won"), F.col("value_lost"), scale))
