"""The current-items table kept up to date by a stream of change events.

Two bucketed tables live under one folder:

* ``items``  - every item of the deduplicated export with its change summary (see
  :func:`winscore.operators.updates.item_changes`), partitioned by a hash bucket of
  ``item_id``;
* ``events`` - the winning copy of every ``update_id`` seen so far (the earliest
  arrival), partitioned by a hash bucket of ``update_id``.

A micro-batch reduces its copies to one per update_id and compares them with the
winners of the same ids. Events that are new or now have a better copy merge into
their items' summaries (a max/min of ordering structs, so order and repetition do not
matter). When a better copy displaces one that was already applied to another item,
that item's summary is rebuilt from its remaining winning events. Only the buckets a
batch touches are read and overwritten (dynamic partition overwrite).

A batch first stages both results under ``staging/epoch-<n>`` and marks them done,
then publishes them. A batch replayed after a failure publishes its staged results
again instead of recomputing them from tables it may already have changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winscore.operators import updates as U
from winscore.plans.workspace import mark_step, step_done
from winscore.schema import EXPORT_COLUMNS, UPDATABLE_FIELDS, UPDATE_COLUMNS

#: Version of the stored tables; streams start afresh in a new folder when it is raised.
LAYOUT = 2

# Winning copies of events, partitioned by the bucket of their update_id.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("opportunity_id", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("item_status", T.StringType()),
        T.StructField("status_reason", T.StringType()),
        T.StructField("expected_value", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

# Called after a batch with the published rows of the item buckets it touched.
BucketHook = Callable[[SparkSession, DataFrame, list[int], int], None]

# Types of the change summary columns of an item.
_ORDER = "struct<changed_at:timestamp_ntz,update_id:bigint>"
CHANGE_TYPES = {
    **{
        f"_f_{f}": "struct<changed_at:timestamp_ntz,update_id:bigint,v:string>"
        for f in UPDATABLE_FIELDS
    },
    "_delete": _ORDER,
    "_last": _ORDER,
}


def bucket_of(key: Column, buckets: int) -> Column:
    """Hash bucket of a key: the partition key of both tables.

    Spark deals the rows of a join or an aggregation by this same hash. With as many buckets as
    shuffle partitions, each task then writes its own few buckets instead of a small file in all.
    """
    return F.pmod(F.hash(key), F.lit(buckets)).cast("int")


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


class ItemTable:
    """A bucketed current-items table and its table of winning events under ``folder``.

    ``buckets`` counts only for a new table. An existing one keeps the number it was
    created with, as its rows would otherwise be looked for in the wrong buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.folder = spark, folder
        self.buckets = self._stored_buckets() or buckets
        self.path = f"{folder}/items"
        self.events_path = f"{folder}/events"

    def _stored_buckets(self) -> int | None:
        if not step_done(self.spark, self.folder, "initialized"):
            return None
        return self.spark.read.parquet(f"{self.folder}/bucket_count").first()["buckets"]

    def initialize(self, export: DataFrame) -> bool:
        """Write the deduplicated export with empty change summaries, once. True if written now."""
        if step_done(self.spark, self.folder, "initialized"):
            return False
        base = U.current_export_base(export)
        nulls = [F.lit(None).cast(t).alias(c) for c, t in CHANGE_TYPES.items()]
        bucket = bucket_of(F.col("item_id"), self.buckets).alias("bucket")
        base.select(*EXPORT_COLUMNS, *nulls, bucket).write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(self.path)
        empty = self.spark.createDataFrame([], EVENT_SCHEMA)
        empty.write.mode("overwrite").partitionBy("bucket").parquet(self.events_path)
        count = self.spark.createDataFrame([(self.buckets,)], "buckets int")
        count.write.mode("overwrite").parquet(f"{self.folder}/bucket_count")
        mark_step(self.spark, self.folder, "initialized")
        return True

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def winners(self) -> DataFrame:
        """The winning copy of every update_id applied so far."""
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.events_path)

    def current(self) -> DataFrame:
        """The current items: 46 export columns as text and ``updated_at``."""
        return U.current_view(self.read())

    def apply_batch(self, copies: DataFrame, epoch: int, hook: BucketHook | None = None) -> None:
        """Merge one micro-batch of raw change events into the table."""
        staging = f"{self.folder}/staging/epoch-{epoch}"
        if not step_done(self.spark, staging, "staged"):
            if not self._stage(copies, staging):
                return
        item_buckets = sorted(
            r["bucket"] for r in self.spark.read.parquet(f"{staging}/item_buckets").collect()
        )
        _overwrite_buckets(self.spark.read.parquet(f"{staging}/events"), self.events_path)
        items = self.spark.read.parquet(f"{staging}/items")
        _overwrite_buckets(items, self.path)
        if hook is not None:
            hook(self.spark, items, item_buckets, epoch)

    def _stage(self, copies: DataFrame, staging: str) -> bool:
        """Compute the batch's new winners and items under ``staging``; False if nothing to do."""
        spark = self.spark
        cols = list(UPDATE_COLUMNS)
        best = U.dedup_events(copies.select(*cols)).withColumn(
            "bucket", bucket_of(F.col("update_id"), self.buckets)
        )
        best.write.mode("overwrite").parquet(f"{staging}/batch")
        best = spark.read.parquet(f"{staging}/batch")
        # At most ``buckets`` numbers, whatever the batch size.
        event_buckets = [r["bucket"] for r in best.select("bucket").distinct().collect()]
        if not event_buckets:
            return False
        prior = self.winners().where(F.col("bucket").isin(event_buckets))
        winners = U.dedup_events(prior.unionByName(best).select(*cols)).withColumn(
            "bucket", bucket_of(F.col("update_id"), self.buckets)
        )
        winners.write.mode("overwrite").parquet(f"{staging}/events")
        winners = spark.read.parquet(f"{staging}/events")
        prior_ids = prior.select(*cols)
        fresh = winners.select(*cols).exceptAll(prior_ids)
        displaced = prior_ids.exceptAll(winners.select(*cols))
        rebuilt_ids = displaced.select("item_id").distinct()

        state = self.read()
        touched_items = fresh.select("item_id").unionByName(rebuilt_ids).distinct()
        touched_items = touched_items.join(state.select("item_id", "bucket"), "item_id")
        touched_items.select("bucket").distinct().write.mode("overwrite").parquet(
            f"{staging}/item_buckets"
        )
        item_buckets = [
            r["bucket"] for r in spark.read.parquet(f"{staging}/item_buckets").collect()
        ]
        rows = state.where(F.col("bucket").isin(item_buckets)) if item_buckets else state.limit(0)

        # Items whose applied event lost to a better copy: rebuild from all their winners.
        # This reads every winner, so it only runs when a batch displaced an event.
        if rebuilt_ids.isEmpty():
            rebuilt = U.item_changes(fresh.limit(0))
        else:
            others = self.winners().where(~F.col("bucket").isin(event_buckets))
            all_winners = others.select(*cols).unionByName(winners.select(*cols))
            rebuilt = U.item_changes(all_winners.join(rebuilt_ids, "item_id", "left_semi"))
        added = U.item_changes(fresh.join(rebuilt_ids, "item_id", "left_anti"))

        base_cols = [F.col(c) for c in EXPORT_COLUMNS]
        r = rebuilt.select("item_id", *[F.col(c).alias(f"_r{c}") for c in U.CHANGE_COLUMNS])
        a = added.select("item_id", *[F.col(c).alias(f"_a{c}") for c in U.CHANGE_COLUMNS])
        is_rebuilt = rows.select("item_id").join(rebuilt_ids, "item_id", "left_semi").withColumn(
            "_rebuild", F.lit(True)
        )
        joined = rows.join(is_rebuilt, "item_id", "left").join(r, "item_id", "left").join(
            a, "item_id", "left"
        )
        merged_cols = []
        for c in U.CHANGE_COLUMNS:
            own = F.when(F.col("_rebuild").isNull(), F.col(c)).otherwise(F.col(f"_r{c}"))
            new = F.col(f"_a{c}")
            pick = F.least(own, new) if c == "_delete" else F.greatest(own, new)
            merged_cols.append(pick.alias(c))
        merged = joined.select(*base_cols, *merged_cols, F.col("bucket"))
        merged.write.mode("overwrite").parquet(f"{staging}/items")
        mark_step(spark, staging, "staged")
        return True

