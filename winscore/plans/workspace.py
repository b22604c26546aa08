"""Where jobs keep what they write: models, feature tables, scored files, stream state.

Everything lives under the session's shared checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at storage every executor can reach. Only a local session without
that setting gets a fresh temporary folder of its own. Step markers are small tables
written after a step's output is complete, so a restarted job can tell finished steps
from interrupted ones with nothing but the DataFrame reader.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from winscore.checkpoints import shared_root


@functools.cache
def code_digest() -> str:
    """A digest of this package's source, so outputs of other code versions are never reused."""
    package = Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for path in sorted(package.rglob("*.py")):
        h.update(path.relative_to(package).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:10]


def dataset_folder(spark: SparkSession, data_dir: str, job: str, layout: int | None = None) -> str:
    """A stable folder for ``job``'s outputs over the tables in ``data_dir``.

    Stable for one data folder and one version of the code: a rerun finds the saved
    model and finished steps again, while changed code starts afresh. Jobs that must
    resume after a code change, such as streams, name the ``layout`` version of what they
    store instead, and raise it only when that layout changes.
    """
    norm = os.path.normpath(str(data_dir))
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    label = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    key = f"{label}-{digest}"
    version = code_digest() if layout is None else f"layout-{layout}"
    return "/".join([shared_root(spark).rstrip("/"), "winscore", version, key, job])


def input_fingerprint(df: DataFrame) -> str:
    """A digest of path, size and modification time of the files behind ``df``.

    Replaced or changed files give another digest, even under the same names. Only file
    listings are read. Rows without files get a new digest each time.
    """
    files = df.inputFiles()
    if not files:
        return uuid.uuid4().hex[:12]
    listed = df.sparkSession.read.format("binaryFile").load(files)
    rows = sorted(str(tuple(r)) for r in listed.select("path", "length", "modificationTime").collect())
    return hashlib.sha1("\n".join(rows).encode()).hexdigest()[:12]


def latest_run(spark: SparkSession, folder: str, fingerprint: str) -> str | None:
    """Where the last finished run over an input with this fingerprint lies, if there is one."""
    try:
        runs = spark.read.parquet(f"{folder}/runs").where(F.col("fingerprint") == fingerprint)
    except AnalysisException:
        return None
    rows = runs.orderBy(F.desc("finished_at")).select("run").take(1)
    return rows[0]["run"] if rows else None


def publish_run(spark: SparkSession, folder: str, fingerprint: str, run: str) -> None:
    """Record a finished run; readers see it from then on, and never one that was stopped."""
    row = spark.createDataFrame([(fingerprint, run)], "fingerprint string, run string")
    row.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/runs")


def step_done(spark: SparkSession, folder: str, step: str) -> bool:
    """Whether ``step`` finished in ``folder`` (its marker table exists)."""
    try:
        return bool(spark.read.parquet(f"{folder}/_steps/{step}").take(1))
    except AnalysisException:
        return False


def mark_step(spark: SparkSession, folder: str, step: str) -> str:
    """Record that ``step`` finished; written only after the step's output is complete.

    The marker holds a fresh token, so readers can tell one finished run from the next.
    """
    token = uuid.uuid4().hex
    spark.createDataFrame([(token,)], "token string").write.mode("overwrite").parquet(
        f"{folder}/_steps/{step}"
    )
    return token


def step_token(spark: SparkSession, folder: str, step: str) -> str | None:
    """The token of the finished ``step``, or None when it has not finished."""
    try:
        rows = spark.read.parquet(f"{folder}/_steps/{step}").select("token").take(1)
    except AnalysisException:
        return None
    return rows[0]["token"] if rows else None


def clear_step(spark: SparkSession, folder: str, step: str) -> None:
    """Forget a finished step by overwriting its marker with an empty table."""
    spark.createDataFrame([], "token string").write.mode("overwrite").parquet(
        f"{folder}/_steps/{step}"
    )
