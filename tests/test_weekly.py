"""The weekly job resumes after a stop without partial, doubled or missing output."""

from __future__ import annotations

from pyspark.sql import functions as F

from winscore.plans.weekly import run_folder, run_weekly
from winscore.plans.workspace import clear_step
from winscore.sources.tables import read_table


def test_weekly_run_resumes_cleanly(spark, tiny_dir, scratch_dir):
    raw = read_table(spark, tiny_dir, "crm_export")
    first = run_weekly(spark, raw, scratch_dir)
    rows = sorted(tuple(r) for r in first.select("item_id", "win_probability").collect())
    assert len(rows) == raw.where(F.col("item_status") == "In Progress").count()

    # A stop during scoring: the marker is gone and a stray partial file is left behind.
    folder = run_folder(scratch_dir, raw)
    clear_step(spark, folder, "scored")
    spark.createDataFrame([("partial",)], "x string").write.mode("append").csv(f"{folder}/scored")
    again = run_weekly(spark, raw, scratch_dir)
    assert sorted(tuple(r) for r in again.select("item_id", "win_probability").collect()) == rows

    # Started again after it finished: the same rows, from the same model.
    third = run_weekly(spark, raw, scratch_dir)
    assert third.count() == len(rows)
