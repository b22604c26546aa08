"""Jobs over the item change feed: current items, deletes, history, and rescoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.operators import updates as U
from winscore.plans.win_model import ModelFolder, model_folder, score_open, write_scored_csv
from winscore.plans.workspace import dataset_folder
from winscore.sources.tables import read_table

# Default moment of the as-of view.
DEFAULT_AS_OF = dt.datetime(2021, 6, 30, 0, 0, 0)


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_export")


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_item_updates")


def dedup_item_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    events = U.dedup_events(_updates(spark, data_dir))
    return events.select(
        *[
            F.col(c).cast("timestamp").alias(c) if c in ("changed_at", "received_at") else F.col(c)
            for c in events.columns
        ]
    )


def apply_item_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the export and write the current-items table."""
    current = U.current_items(_export(spark, data_dir), _updates(spark, data_dir))
    path = dataset_folder(spark, data_dir, "current_items")
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def deleted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.deleted_items(_export(spark, data_dir), _updates(spark, data_dir))


def orphan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.orphan_events(_export(spark, data_dir), _updates(spark, data_dir))


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.late_event_report(_updates(spark, data_dir))


def item_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.status_history(_updates(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.transition_counts(U.status_history(_updates(spark, data_dir)))


def item_status_asof(
    spark: SparkSession, data_dir: str, moment: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every item's status as it stood at ``moment``."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return U.status_as_of(_export(spark, data_dir), _updates(spark, data_dir), at)


def retrain_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, retrain on the current items, and score their open items.

    The merged items are written once (a snapshot of this job's own) so that training,
    which reads its input several times, starts from a fixed table.
    """
    snapshot = dataset_folder(spark, data_dir, "retrain_current_items")
    U.current_items(_export(spark, data_dir), _updates(spark, data_dir)).write.mode(
        "overwrite"
    ).parquet(snapshot)
    current = spark.read.parquet(snapshot).drop("updated_at")
    folder = model_folder(spark, data_dir, source="current_items", raw=current, train=True)
    scored = score_open(spark, current, folder)
    return write_scored_csv(spark, scored, dataset_folder(spark, data_dir, "rescored_after_updates"))


def rescore_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only open items that an applied event touched, with the saved export model."""
    folder: ModelFolder = model_folder(spark, data_dir)
    current = U.current_items(_export(spark, data_dir), _updates(spark, data_dir))
    touched = current.where(F.col("updated_at").isNotNull())
    scored = score_open(spark, touched.drop("updated_at"), folder)
    return scored.join(touched.select("item_id", "updated_at"), "item_id").select(
        "item_id", "updated_at", "win_probability"
    )
