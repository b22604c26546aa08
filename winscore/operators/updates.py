"""The item change feed: deduplication, merge into the export, history and as-of views.

Change events are delivered at least once and out of order. Every operator here is an
aggregation keyed by event or by item whose result does not depend on row order:

* an event's copies reduce to its earliest arrival (``max`` over an ordering struct),
* an item's events reduce to the last non-NULL value per field in (changed_at,
  update_id) order (``max_by``) and its first delete (``min``).

Such reductions combine partial results before the shuffle, so one item or one event
with a huge number of copies costs no more than any other, and applying the same
events twice gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winscore.functions import collapse_status, strict_date
from winscore.operators.ordering import previous_values
from winscore.schema import EXPORT_COLUMNS, UPDATABLE_FIELDS, UPDATE_COLUMNS


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timestamp of either kind, in wall-clock terms."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def dedup_events(updates: DataFrame) -> DataFrame:
    """One row per update_id: the copy that arrived first.

    Copies with the same earliest ``received_at`` are resolved by the largest values
    column by column in table order, NULL lowest.
    """
    cols = [c for c in UPDATE_COLUMNS if c in updates.columns]
    best = F.max(F.struct((-_micros(F.col("received_at"))).alias("_k"), *[F.col(c) for c in cols]))
    return updates.groupBy("update_id").agg(best.alias("_b")).select(
        *[F.col(f"_b.{c}").alias(c) for c in cols]
    )


def current_export_base(export: DataFrame) -> DataFrame:
    """One row per item_id of the raw export: the latest version of each item.

    The latest ``last_modified_date`` (day-first text; unreadable counts as oldest)
    wins, then the largest ``item_status`` (byte order, NULL lowest), then the
    largest values column by column in table order.
    """
    version = F.struct(
        strict_date(F.col("last_modified_date")).alias("_modified"),
        F.col("item_status").alias("_status"),
        *[F.col(c) for c in EXPORT_COLUMNS],
    )
    return export.groupBy("item_id").agg(F.max(version).alias("_v")).select(
        *[F.col(f"_v.{c}").alias(c) for c in EXPORT_COLUMNS]
    )


def _order() -> Column:
    return F.struct(F.col("changed_at"), F.col("update_id"))


def item_changes(events: DataFrame) -> DataFrame:
    """Per item: the last non-NULL value of each updatable field, its first delete, last event.

    ``events`` are deduplicated events of base items. Each field is a struct
    ``(changed_at, update_id, v)`` of the last 'U' event that set it; ``_delete`` is the
    ``(changed_at, update_id)`` of the first 'D' event and ``_last`` that of the last
    event. Two such summaries of the same item merge with :func:`merge_changes`, in any
    order and any number of times, to the summary of all their events together.
    """
    upd = F.col("change_type") == "U"
    aggs = []
    for f in UPDATABLE_FIELDS:
        keep = upd & F.col(f).isNotNull()
        last = F.struct(F.col("changed_at"), F.col("update_id"), F.col(f).alias("v"))
        aggs.append(F.max(F.when(keep, last)).alias(f"_f_{f}"))
    return events.groupBy("item_id").agg(
        *aggs,
        F.min(F.when(F.col("change_type") == "D", _order())).alias("_delete"),
        F.max(_order()).alias("_last"),
    )


CHANGE_COLUMNS = [f"_f_{f}" for f in UPDATABLE_FIELDS] + ["_delete", "_last"]


def merge_changes(left: str, right: str) -> list[Column]:
    """Combine two change summaries (column prefixes ``left`` and ``right``) of one item."""
    merged = []
    for c in CHANGE_COLUMNS:
        a, b = F.col(f"{left}{c}"), F.col(f"{right}{c}")
        pick = F.least(a, b) if c == "_delete" else F.greatest(a, b)
        merged.append(pick.alias(c))
    return merged


def base_events(base: DataFrame, events: DataFrame, until: Column | None = None) -> DataFrame:
    """Deduplicated events of items present in ``base``, optionally up to a moment."""
    rows = events if until is None else events.where(F.col("changed_at") <= until)
    return rows.join(base.select("item_id"), "item_id", "left_semi")


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge per-item changes into the base: upsert values, remove deleted items.

    Output: the 46 export columns as text and ``updated_at``, the time of the last
    applied event (NULL for untouched items).
    """
    return current_view(base.join(changes, "item_id", "left"))


def current_view(merged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Base columns with change summaries applied; deleted items are left out.

    ``keep`` names extra columns of ``merged`` to carry along.
    """
    cols = []
    for c in EXPORT_COLUMNS:
        if c in UPDATABLE_FIELDS:
            cols.append(F.coalesce(F.col(f"_f_{c}.v"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    live = merged.where(F.col("_delete").isNull())
    updated = F.col("_last.changed_at").cast("timestamp").alias("updated_at")
    return live.select(*cols, updated, *[F.col(k) for k in keep])


def current_items(export: DataFrame, updates: DataFrame) -> DataFrame:
    """The current state of every item after applying the change feed to the export."""
    changes = item_changes(base_events(export, dedup_events(updates)))
    return apply_changes(current_export_base(export), changes)


def deleted_items(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Base items removed by a delete, with the time and id of the delete that removed them."""
    changes = item_changes(base_events(export, dedup_events(updates)))
    gone = changes.where(F.col("_delete").isNotNull())
    return gone.select(
        "item_id",
        F.col("_delete.changed_at").cast("timestamp").alias("deleted_at"),
        F.col("_delete.update_id").alias("update_id"),
    )


def status_as_of(export: DataFrame, updates: DataFrame, moment: Column) -> DataFrame:
    """Each surviving item's collapsed status at ``moment`` and the last event applied by then."""
    # Of the latest version only the status matters, which the first two order keys decide.
    version = F.struct(strict_date(F.col("last_modified_date")).alias("modified"), F.col("item_status").alias("status"))
    base = export.groupBy("item_id").agg(F.max(version).alias("_v")).select("item_id", F.col("_v.status").alias("item_status"))
    changes = item_changes(base_events(export, dedup_events(updates), moment))
    merged = base.join(changes, "item_id", "left").where(F.col("_delete").isNull())
    status = F.coalesce(F.col("_f_item_status.v"), F.col("item_status"))
    return merged.select(
        "item_id", collapse_status(status).alias("status"), F.col("_last.update_id").alias("as_of_event")
    )


def orphan_events(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicated events whose item_id is not in the export."""
    events = dedup_events(updates)
    orphans = events.join(export.select("item_id"), "item_id", "left_anti")
    return orphans.select(
        "update_id", "item_id", "change_type", F.col("changed_at").cast("timestamp").alias("changed_at")
    )


def late_event_report(updates: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of change: events, events later than the limit, and the largest delay."""
    events = dedup_events(updates)
    delay = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")) / 1_000_000
    ).cast("bigint")
    return (
        events.withColumn("_delay", delay)
        .groupBy(F.to_date(F.col("changed_at")).alias("change_day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_delay") > late_after_seconds).alias("late_events"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def status_history(updates: DataFrame) -> DataFrame:
    """Ordered collapsed-status changes per item, with the previous status of each."""
    events = dedup_events(updates).where(
        (F.col("change_type") == "U") & F.col("item_status").isNotNull()
    )
    rows = events.select(
        "item_id", "update_id", "changed_at", collapse_status(F.col("item_status")).alias("status")
    )
    ranked = previous_values(
        rows, ["item_id"], [F.col("changed_at"), F.col("update_id")], "status", "seq", "previous_status"
    )
    return ranked.select(
        "item_id",
        "seq",
        "update_id",
        F.col("changed_at").cast("timestamp").alias("changed_at"),
        "status",
        "previous_status",
    )


def transition_counts(history: DataFrame) -> DataFrame:
    """How often items move from one status to another (including to the same one)."""
    moves = history.where(F.col("seq") > 1)
    return moves.groupBy("previous_status", "status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("item_id").alias("items")
    )
