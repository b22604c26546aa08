"""Versioned results of streaming jobs: one folder per committed batch.

A batch writes its complete result to ``epoch=<n>`` (overwriting a partial attempt
of the same batch), then marks epoch ``n`` finished and points ``_latest`` at it. A
reader never sees a half-written result, and a replayed batch rewrites its own folder
from the same inputs. Batch ids of a query are consecutive, so batch ``n`` looks for
epoch ``n - 1`` directly; listing every finished epoch is only the fallback for gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.parquet(path).take(1))
    except AnalysisException:
        return False


def write_result(batch: DataFrame, folder: str, epoch: int) -> None:
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")
    spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(
        f"{folder}/_finished/epoch={epoch}"
    )
    spark.createDataFrame([(epoch,)], "epoch bigint").write.mode("overwrite").parquet(
        f"{folder}/_latest"
    )


def _latest_epoch(spark: SparkSession, folder: str, before: int | None) -> int | None:
    if before is not None and _exists(spark, f"{folder}/_finished/epoch={before - 1}"):
        return before - 1
    if before is None:
        try:
            hint = spark.read.parquet(f"{folder}/_latest").take(1)
        except AnalysisException:
            hint = []
        if hint and _exists(spark, f"{folder}/_finished/epoch={hint[0]['epoch']}") and not _exists(
            spark, f"{folder}/_finished/epoch={hint[0]['epoch'] + 1}"
        ):
            return hint[0]["epoch"]
    try:
        rows = spark.read.parquet(f"{folder}/_finished").select("epoch").collect()
    except AnalysisException:
        return None
    epochs = [r["epoch"] for r in rows if before is None or r["epoch"] < before]
    return max(epochs) if epochs else None


def latest_result(
    spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The result of the latest finished epoch (below ``before`` if given), or an empty table."""
    epoch = _latest_epoch(spark, folder, before)
    if epoch is None:
        return spark.createDataFrame([], schema)
    latest = spark.read.parquet(f"{folder}/epoch={epoch}")
    return latest.select(*[F.col(f.name) for f in schema.fields])
