"""The change-feed merge against a row-by-row replay, and its streaming form in many batches."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from winscore.operators import updates as U
from winscore.schema import EXPORT_COLUMNS, UPDATABLE_FIELDS, UPDATE_COLUMNS
from winscore.sources.tables import read_table
from winscore.streaming.item_table import bucket_of
from winscore.streaming.status_counts import add_batch


def _date_key(text):
    try:
        if text is None or len(text) != 10:
            return None
        return dt.datetime.strptime(text, "%d.%m.%Y").date()
    except ValueError:
        return None


def _desc_key(values):
    """Sort key putting NULL lowest, for picking the largest tuple."""
    return tuple((v is not None, v if v is not None else "") for v in values)


def replay(export: pd.DataFrame, updates: pd.DataFrame) -> dict:
    """Apply the feed one event at a time, as the rules describe it."""
    base = {}
    for row in export.to_dict("records"):
        key = _desc_key([_date_key(row["last_modified_date"]), row["item_status"]]
                        + [row[c] for c in EXPORT_COLUMNS])
        cur = base.get(row["item_id"])
        if cur is None or key > cur[0]:
            base[row["item_id"]] = (key, row)
    events = {}
    for ev in updates.to_dict("records"):
        key = (ev["received_at"],) + tuple(
            (ev[c] is None, "" if ev[c] is None else str(ev[c]))
            for c in ("item_id", "opportunity_id", "change_type", "item_status",
                      "status_reason", "expected_value", "changed_at")
        )
        cur = events.get(ev["update_id"])
        # Earliest arrival; among equal arrivals the largest values (NULL lowest).
        if cur is None or key[0] < cur[0][0] or (
            key[0] == cur[0][0] and _desc_key([ev[c] for c in ev]) > _desc_key(list(cur[1].values()))
        ):
            events[ev["update_id"]] = (key, ev)
    current = {k: dict(v[1], updated_at=None) for k, v in base.items()}
    ordered = sorted((e for _, e in events.values()), key=lambda e: (e["changed_at"], e["update_id"]))
    gone = set()
    for e in ordered:
        item = e["item_id"]
        if item not in current or item in gone:
            continue
        if e["change_type"] == "D":
            gone.add(item)
            continue
        for f in UPDATABLE_FIELDS:
            if e[f] is not None:
                current[item][f] = e[f]
        current[item]["updated_at"] = e["changed_at"]
    return {k: v for k, v in current.items() if k not in gone}


def test_merge_equals_replay(spark, odd_dir):
    export = read_table(spark, odd_dir, "crm_export")
    updates = read_table(spark, odd_dir, "crm_item_updates")
    want = replay(export.toPandas().replace({float("nan"): None}), updates.toPandas())
    got = {r.item_id: r.asDict() for r in U.current_items(export, updates).collect()}
    assert set(got) == set(want)
    for item, row in want.items():
        for c in EXPORT_COLUMNS:
            assert got[item][c] == row[c], (item, c)
        stamp = row["updated_at"]
        assert (got[item]["updated_at"] is None) == (stamp is None or pd.isna(stamp))


def test_merge_is_idempotent(spark, odd_dir):
    export = read_table(spark, odd_dir, "crm_export")
    updates = read_table(spark, odd_dir, "crm_item_updates")
    once = U.current_items(export, updates)
    twice = U.current_items(export, updates.unionByName(updates))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _split_feed(spark, odd_dir, folder, parts=5):
    """Write the feed as several files in shuffled order, as deliveries would arrive."""
    updates = read_table(spark, odd_dir, "crm_item_updates").toPandas()
    order = list(range(len(updates)))
    random.Random(7).shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    schema = read_table(spark, odd_dir, "crm_item_updates").schema
    for i, rows in enumerate(chunks):
        part = spark.createDataFrame(updates.iloc[rows], schema)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/feed/batch-{i:02d}")
    return [f"{folder}/feed/batch-{i:02d}" for i in range(parts)]


@pytest.fixture
def feed_folder(spark, odd_dir, scratch_dir):
    parts = _split_feed(spark, odd_dir, scratch_dir)
    return scratch_dir, parts


def test_status_counts_follow_better_copies_and_replayed_batches(spark, scratch_dir):
    # Made up for the test: (update_id, status, day of change, day of arrival).
    batches = [[(1, "Won", 1, 3), (2, "Won", 1, 1), (3, "Open", 1, 9)], [(1, "Lost", 2, 2), (2, "Lost", 1, 2)]]
    for epoch, rows in [(0, batches[0]), (1, batches[1]), (1, batches[1])]:
        days = [(i, "a", "b", "U", s, None, None, dt.datetime(2021, 5, c), dt.datetime(2021, 5, r)) for i, s, c, r in rows]
        names = ", ".join(f"{c} string" for c in UPDATE_COLUMNS[1:-2])
        batch = spark.createDataFrame(days, f"update_id long, {names}, changed_at timestamp_ntz, received_at timestamp_ntz")
        add_batch(batch, scratch_dir, epoch, None)
    got = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/results/epoch=1").collect()}
    assert got == {(dt.date(2021, 5, 1), "Won", 1), (dt.date(2021, 5, 2), "Lost", 1)}


def test_a_task_writes_the_buckets_of_its_own_keys(spark):
    dealt = spark.range(1000).select(F.col("id").cast("string").alias("item_id")).repartition(8, "item_id")
    assert dealt.select(F.spark_partition_id(), bucket_of(F.col("item_id"), 8)).distinct().count() == 8
