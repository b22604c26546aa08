"""Streaming daily counts of status changes, each event counted once, late ones left out.

An event is the copy of an ``update_id`` that arrived first (see
:func:`winscore.operators.updates.dedup_events`). It counts for (day of ``changed_at``,
collapsed status) when it is a status update that arrived at most ``max_delay`` after it
happened.

Copies of an event may arrive in any batch and in any order. Each batch stores its best copy
of every ``update_id`` in a folder of its own and compares it with the copies that earlier
batches stored. Where it brings a better copy, the old one is taken off the counted (day,
status) and the new one added. These corrections are summed into a versioned totals table,
so the totals after the stream is drained do not depend on batch sizes, arrival order or
restarts from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winscore.functions import collapse_status
from winscore.operators.updates import dedup_events
from winscore.plans.workspace import dataset_folder
from winscore.schema import UPDATE_COLUMNS
from winscore.sources.tables import table_path
from winscore.streaming.item_updates import stream_source
from winscore.streaming.results import latest_result, write_result

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("change_day", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)
#: How late an event may arrive and still count.
MAX_DELAY = dt.timedelta(days=3)


def counted_events(events: DataFrame, max_delay: dt.timedelta = MAX_DELAY) -> DataFrame:
    """(change_day, status, events) of deduplicated events that are status updates and not too late."""
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    counted = events.where(
        (F.col("change_type") == "U") & F.col("item_status").isNotNull() & (delay <= max_delay // dt.timedelta(microseconds=1))
    )
    day, status = F.to_date("changed_at").alias("change_day"), collapse_status(F.col("item_status")).alias("status")
    return counted.groupBy(day, status).agg(F.count(F.lit(1)).alias("events"))


def add_batch(batch: DataFrame, folder: str, epoch: int, retention: dt.timedelta | None) -> None:
    """Store a batch's copies; totals of epoch n = totals of the latest earlier epoch + its corrections.

    A batch replayed after a failure overwrites its own copies and looks at earlier batches only.
    """
    spark = batch.sparkSession
    dedup_events(batch.select(*UPDATE_COLUMNS)).write.mode("overwrite").parquet(f"{folder}/copies/epoch={epoch}")
    copies = spark.read.parquet(f"{folder}/copies")
    best = copies.where(F.col("epoch") == epoch).select(*UPDATE_COLUMNS)
    earlier = copies.where(F.col("epoch") < epoch).select(*UPDATE_COLUMNS)
    if earlier.isEmpty():
        changes = counted_events(best)
    else:
        if retention is not None:
            since = best.agg(F.min("received_at")).scalar() - F.lit(retention)
            earlier = earlier.where(F.col("received_at") >= since)
        before = dedup_events(earlier.join(best.select("update_id"), "update_id", "left_semi"))
        after = dedup_events(before.unionByName(best))
        changes = counted_events(after).unionByName(counted_events(before).withColumn("events", -F.col("events")))
    previous = latest_result(spark, f"{folder}/results", COUNTS_SCHEMA, before=epoch)
    totals = previous.unionByName(changes).groupBy("change_day", "status").agg(F.sum("events").alias("events"))
    write_result(totals.where(F.col("events") != 0), f"{folder}/results", epoch)


def run_status_counts(
    events: DataFrame, folder: str, retention: dt.timedelta | None = None
) -> DataFrame:
    """Drain ``events`` into per-day status counts under ``folder``; return the totals.

    Without ``retention`` a batch is compared with all earlier copies, and the counts are the
    same for any arrival order. With ``retention`` (at least ``MAX_DELAY``) it is compared only
    with those that arrived at most that long before its own first arrival. A copy that comes
    later than that after the first one would not count anyway, so only a feed out of arrival
    order by more than the retention can change the result.
    """
    if retention is not None and retention < MAX_DELAY:
        raise ValueError("retention must be at least the delay up to which events count")
    query = (
        events.writeStream.foreachBatch(lambda batch, epoch: add_batch(batch, folder, epoch, retention))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_result(events.sparkSession, f"{folder}/results", COUNTS_SCHEMA)


def stream_status_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = dataset_folder(spark, data_dir, "stream_status_counts")
    events = stream_source(spark, table_path(data_dir, "crm_item_updates"))
    return run_status_counts(events, folder)
