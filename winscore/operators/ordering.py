"""Running totals and row numbers within groups, without putting a group in one task.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to a single task. When
one group holds a large share of the data (a dominant score value, a hot key, a wide
vocabulary), that task is the whole job. These helpers instead range-partition the
rows by (group, order), so Spark's sampling splits even a huge group over many tasks,
compute the running total inside each range, and add an offset per (range, group):
the sum of the same group's totals in the earlier ranges. The offsets table has at
most one row per range and group present in it, a size fixed by the number of ranges
rather than by the data.

Range bounds are sampled when the shuffle runs, so the ranged rows are checkpointed
once (to the session's shared checkpoint folder) and both the rows and their
per-range totals are read from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winscore.checkpoints import shared_root


def _range_count(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _ranged(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int) -> DataFrame:
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_cols)
    return ranged.withColumn("_range", F.spark_partition_id())


def _pinned(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint folder.

    Range bounds come from sampling when the data is shuffled; every evaluation of a
    plan would sample again, so the rows and the per-range totals derived from them
    must read one stored copy.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group up to this row.

    Rows are ordered by ``order_cols`` within each group; rows that tie on every order
    column are ordered arbitrarily, so give a unique order when ties matter.
    """
    n = partitions or _range_count(df)
    ranged = _ranged(df, group_cols, order_cols, n)
    chunk = Window.partitionBy("_range", *group_cols)
    running = chunk.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _pinned(
        ranged.select(
            "*",
            *[F.sum(F.col(v)).over(running).alias(f"_local_{v}") for v in value_cols],
            *[F.sum(F.col(v)).over(chunk).alias(f"_total_{v}") for v in value_cols],
        )
    )
    totals = local.groupBy("_range", *group_cols).agg(
        *[F.first(f"_total_{v}").alias(f"_total_{v}") for v in value_cols]
    )
    earlier = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        F.col("_range").alias("_o_range"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        *[
            F.coalesce(F.sum(F.col(f"_total_{v}")).over(earlier), F.lit(0)).alias(f"_offset_{v}")
            for v in value_cols
        ],
    )
    # Group keys may be NULL, so they are matched NULL-safely.
    cond = [local["_range"] == offsets["_o_range"]] + [
        local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group_cols
    ]
    joined = local.join(offsets, cond, "left")
    return joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


def row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order_cols`` order (a running count)."""
    counted = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(counted, group_cols, order_cols, ["_one"], "_cum", partitions)
    return ranked.withColumn(name, F.col("_cum_one")).drop("_one", "_cum_one")


def previous_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_col: str,
    seq_name: str = "seq",
    previous_name: str = "previous",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based sequence number and the previous row's ``value_col`` within each group.

    Like ``row_number()`` and ``lag()`` over ``Window.partitionBy(group)``, but a group
    may span several ranges: the first row of a group in a range takes its previous
    value from the last row of the same group in the nearest earlier range. The order
    must be unique within a group.
    """
    n = partitions or _range_count(df)
    ranged = _ranged(df, group_cols, order_cols, n)
    w = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    local = _pinned(
        ranged.select(
            "*",
            F.row_number().over(w).alias("_local_seq"),
            F.lag(F.col(value_col)).over(w).alias("_local_prev"),
        )
    )
    order_key = F.struct(*order_cols)
    chunks = local.groupBy("_range", *group_cols).agg(
        F.count(F.lit(1)).alias("_size"), F.max_by(F.col(value_col), order_key).alias("_last")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_range")
    chunk_info = chunks.select(
        F.col("_range").alias("_c_range"),
        *[F.col(g).alias(f"_c_{g}") for g in group_cols],
        F.coalesce(
            F.sum("_size").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lag("_last").over(earlier).alias("_carry"),
    )
    cond = [local["_range"] == chunk_info["_c_range"]] + [
        local[g].eqNullSafe(chunk_info[f"_c_{g}"]) for g in group_cols
    ]
    joined = local.join(chunk_info, cond, "left")
    previous = F.when(F.col("_local_seq") == 1, F.col("_carry")).otherwise(F.col("_local_prev"))
    return joined.select(
        *[local[c] for c in df.columns],
        (F.col("_local_seq") + F.col("_before")).cast("int").alias(seq_name),
        previous.alias(previous_name),
    )
