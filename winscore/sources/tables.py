"""Parquet tables in a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; filters and projections applied later are pushed into the scan."""
    return spark.read.parquet(table_path(folder, name))


def with_zoned_timestamps(df: DataFrame) -> DataFrame:
    """Expose zone-less timestamp columns as Spark ``timestamp`` columns (same wall-clock value)."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)
