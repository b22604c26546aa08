"""Segment hit rates kept current while item changes stream in.

The stream maintains the current-items table (see :mod:`winscore.streaming.item_table`).
Beside it, a table of partial segment sums holds, for every item bucket and segment,
the value sum and count of non-NULL values per status and the number of live items.
After a batch, only the touched buckets' partial sums are recomputed from their
merged items and overwritten. The hit rates are the partial sums added up over
buckets (a table of segments x buckets rows), with the usual fill, rounding and NULL
rules; a segment whose items were all deleted has no live item and disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.functions import collapse_status, lenient_double, rounded_share
from winscore.operators import updates as U
from winscore.plans.workspace import dataset_folder, mark_step, step_done
from winscore.schema import LOST, OPEN, SEGMENT_KEYS, SEGMENT_VALUES, WON
from winscore.sources.tables import read_table, table_path
from winscore.streaming.item_table import LAYOUT, ItemTable
from winscore.streaming.item_updates import default_buckets, run_item_updates, stream_source

_PARTS = (("open", OPEN), ("lost", LOST), ("won", WON))


def bucket_partials(items: DataFrame, buckets: list[int]) -> DataFrame:
    """Per (bucket, segment) of live items: value sums and non-NULL counts per status, items.

    Every bucket in ``buckets`` gets at least a row with 0 items, so overwriting the
    buckets also clears one whose items were all deleted.
    """
    current = U.current_view(items, keep=["bucket"])
    status = collapse_status(F.col("item_status"))
    value = lenient_double(F.col("expected_value"))
    aggs = [F.count(F.lit(1)).alias("items")]
    for name, wanted in _PARTS:
        aggs.append(F.sum(F.when(status == wanted, value)).alias(f"sum_{name}"))
        aggs.append(F.count(F.when(status == wanted, value)).alias(f"cnt_{name}"))
    partials = current.groupBy("bucket", *SEGMENT_KEYS).agg(*aggs)
    spark = items.sparkSession
    empty = spark.createDataFrame([(b,) for b in buckets], "bucket int").select(
        "bucket",
        *[F.lit(None).cast("string").alias(k) for k in SEGMENT_KEYS],
        F.lit(0).cast("bigint").alias("items"),
        *[
            x
            for name, _ in _PARTS
            for x in (
                F.lit(None).cast("double").alias(f"sum_{name}"),
                F.lit(0).cast("bigint").alias(f"cnt_{name}"),
            )
        ],
    )
    return partials.unionByName(empty)


def write_partials(partials: DataFrame, path: str) -> None:
    """Overwrite only the buckets present in ``partials``."""
    (
        partials.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def hit_rates_from_partials(partials: DataFrame) -> DataFrame:
    """Segment sums and hit rate from per-bucket partial sums; segments without items drop out."""
    aggs = [F.sum("items").alias("items")]
    for name, _ in _PARTS:
        aggs += [F.sum(f"sum_{name}").alias(f"sum_{name}"), F.sum(f"cnt_{name}").alias(f"cnt_{name}")]
    totals = partials.groupBy(*SEGMENT_KEYS).agg(*aggs).where(F.col("items") > 0)
    values = [
        F.when(F.col(f"cnt_{name}") > 0, F.col(f"sum_{name}")).otherwise(F.lit(1.0)).alias(target)
        for (name, _), target in zip(_PARTS, SEGMENT_VALUES[:3])
    ]
    out = totals.select(*SEGMENT_KEYS, *values)
    return out.withColumn("hit_rate", rounded_share(F.col("value_won"), F.col("value_lost")))


def run_segment_hit_rates(
    spark: SparkSession, export: DataFrame, events: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Drain ``events`` while keeping segment partial sums current; return the hit rates."""
    partial_path = f"{folder}/segment_partials"
    table = ItemTable(spark, folder, buckets or default_buckets(spark))
    table.initialize(export)
    if not step_done(spark, folder, "partials"):
        write_partials(bucket_partials(table.read(), list(range(table.buckets))), partial_path)
        mark_step(spark, folder, "partials")

    def refresh(spark: SparkSession, merged: DataFrame, touched: list[int], epoch: int) -> None:
        write_partials(bucket_partials(merged, touched), partial_path)

    run_item_updates(spark, export, events, folder, table.buckets, refresh)
    return hit_rates_from_partials(spark.read.parquet(partial_path))


def stream_segment_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = dataset_folder(spark, data_dir, "stream_segment_hit_rate", LAYOUT)
    events = stream_source(spark, table_path(data_dir, "crm_item_updates"))
    return run_segment_hit_rates(spark, read_table(spark, data_dir, "crm_export"), events, folder)
