"""What the operators of this package share when they run on a cluster."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winscore.checkpoints import shared_root

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors, once per Spark application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="winscore-package-"), "winscore_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent).as_posix())
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    return f"{shared_root(spark).rstrip('/')}/winscore-llm/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage in a way that survives lost executors, computes the rows once
    however often they are used, and lets Spark choose join strategies by the real size.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of the folder's ``documents`` table."""
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def with_fields(schema: T.StructType, fields: dict[str, str]) -> T.StructType:
    """The schema with nullable fields added, given as name and type."""
    return T.StructType([*schema.fields, *[T.StructField(n, T.DataType.fromDDL(t)) for n, t in fields.items()]])


def set_aside(df: DataFrame, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """Rename input columns that would clash with ``names``; the mapping undoes it."""
    taken = {n.lower() for n in names}
    clash = {c: f"_input_{c}" for c in df.columns if c.lower() in taken}
    return df.withColumnsRenamed(clash), {new: old for old, new in clash.items()}


def put_back(df: DataFrame, columns: list[str], renamed: dict[str, str]) -> DataFrame:
    """Exactly the input's ``columns``, with columns set aside under their own names again."""
    back = {old: new for new, old in renamed.items()}
    return df.select(*[F.col(f"`{back.get(c, c)}`").alias(c) for c in columns])
