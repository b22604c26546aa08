"""Models follow their input: replaced rows are trained on, unchanged ones are not again."""

from __future__ import annotations

import pytest
from winscore.plans.win_model import NoModel, model_folder
from winscore.plans.workspace import input_fingerprint, latest_run, publish_run
from winscore.sources.tables import read_table


def test_a_replaced_export_gets_a_new_model(spark, tiny_dir, scratch_dir):
    export = read_table(spark, tiny_dir, "crm_export")
    target = f"{scratch_dir}/crm_export.parquet"
    export.where("crc32(opportunity_id) % 4 <> 0").write.parquet(target)
    with pytest.raises(NoModel):
        model_folder(spark, scratch_dir, max_categories=5)
    first = model_folder(spark, scratch_dir, max_categories=5, train=True)
    assert model_folder(spark, scratch_dir, max_categories=5) == first
    export.write.mode("overwrite").parquet(target)
    second = model_folder(spark, scratch_dir, max_categories=5, train=True)
    rows = [spark.read.parquet(f.closed).count() for f in (first, second)]
    assert second != first and rows[0] < rows[1]


def test_only_published_runs_are_found(spark, scratch_dir):
    assert latest_run(spark, scratch_dir, "a") is None
    publish_run(spark, scratch_dir, "a", "one")
    publish_run(spark, scratch_dir, "b", "two")
    assert [latest_run(spark, scratch_dir, x) for x in "abc"] == ["one", "two", None]


def test_fingerprint_follows_file_contents(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    spark.range(5).write.parquet(path)
    before = input_fingerprint(spark.read.parquet(path))
    assert input_fingerprint(spark.read.parquet(path)) == before
    spark.range(50).write.mode("overwrite").parquet(path)
    assert input_fingerprint(spark.read.parquet(path)) != before
