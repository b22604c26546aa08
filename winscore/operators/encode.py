"""Feature encoding of the win model: vocabularies, vector slots and sparse vectors.

Vocabularies are computed here with DataFrame operations and then handed to MLlib's
``StringIndexerModel``, so the index of every category, the model's one-hot layout
and the slot names reported by :func:`feature_slots` all come from one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winscore.operators.ordering import row_numbers

# Suffixes of the intermediate columns the model's stages produce.
CLEAN, INDEX, ONE_HOT, NUMBER = "__c", "__i", "__v", "__n"


def category_vocabulary(
    rows: DataFrame, columns: Sequence[str], max_values: int | None = None
) -> DataFrame:
    """Index each column's non-NULL, non-empty values by falling frequency.

    One row per (column_name, value) with ``rows`` (its count) and ``value_index``
    (0, 1, ... by rows descending, ties by value in byte order). With ``max_values``
    only indexes below it are kept; every other value is then treated as unseen.
    All columns are counted in one aggregation of an unpivoted stream.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ]
    )
    stacked = rows.select(F.explode(pairs).alias("kv")).select("kv.*")
    counts = (
        stacked.where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ranked = row_numbers(counts, ["column_name"], [F.col("rows").desc(), F.col("value").asc()], "_rank")
    vocab = ranked.select(
        "column_name", "value", (F.col("_rank") - 1).cast("int").alias("value_index"), "rows"
    )
    if max_values is not None:
        vocab = vocab.where(F.col("value_index") < max_values)
    return vocab


def labels_by_column(vocab: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's labels in index order: the model's own vocabulary."""
    found: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in vocab.select("column_name", "value_index", "value").toLocalIterator():
        found.setdefault(r["column_name"], []).append((r["value_index"], r["value"]))
    return {c: [v for _, v in sorted(found[c])] for c in columns}


def sanitizer(categorical: Sequence[str], numeric: Sequence[str]) -> SQLTransformer:
    """Model input cleanup: '' counts as a missing category; NULL, NaN and infinities as 0."""
    cats = [f"nullif(CAST(`{c}` AS STRING), '') AS `{c}{CLEAN}`" for c in categorical]
    nums = []
    for c in numeric:
        d = f"CAST(`{c}` AS DOUBLE)"
        nums.append(
            f"CASE WHEN {d} IS NULL OR isnan({d}) OR abs({d}) = double('Infinity') THEN 0.0 "
            f"ELSE {d} END AS `{c}{NUMBER}`"
        )
    return SQLTransformer(statement=f"SELECT *, {', '.join(cats + nums)} FROM __THIS__")


def _ragged_labels(spark: SparkSession, lists: list[list[str]]):
    """A Java String[][] whose rows keep their own lengths, or None without a local JVM.

    PySpark's ``StringIndexerModel.from_arrays_of_labels`` pads every label list to the
    longest one, which would give shorter columns phantom NULL categories.
    """
    gateway = getattr(spark.sparkContext, "_gateway", None)
    if gateway is None:
        return None
    string = gateway.jvm.java.lang.String
    outer = gateway.new_array(string, len(lists), 0)
    for i, labels in enumerate(lists):
        # One text per column, split by a character that it lacks: a call per label takes too long.
        text = "".join(labels)
        mark = next(c for c in map(chr, range(1, 0xD800)) if c not in text and c.isprintable() and not c.isascii())
        split = gateway.jvm.java.util.regex.Pattern.compile(mark).split(mark.join(labels), -1)
        outer[i] = split if labels else gateway.new_array(string, 0)
    return outer


def indexers(labels: dict[str, list[str]], categorical: Sequence[str]) -> list[StringIndexerModel]:
    """Value to index from fixed labels; NULL and unseen values get the column's label count.

    One multi-column model when a local JVM is at hand, else one model per column.
    """
    spark = SparkSession.getActiveSession()
    ragged = _ragged_labels(spark, [labels[c] for c in categorical]) if spark else None
    if ragged is not None:
        java_model = spark.sparkContext._jvm.org.apache.spark.ml.feature.StringIndexerModel(ragged)
        model = StringIndexerModel(java_model)
        model.setInputCols([f"{c}{CLEAN}" for c in categorical])
        model.setOutputCols([f"{c}{INDEX}" for c in categorical])
        model.setHandleInvalid("keep")
        return [model]
    return [
        StringIndexerModel.from_labels(
            labels[c], inputCol=f"{c}{CLEAN}", outputCol=f"{c}{INDEX}", handleInvalid="keep"
        )
        for c in categorical
    ]


def encoding_stages(
    labels: dict[str, list[str]], categorical: Sequence[str], numeric: Sequence[str]
) -> list:
    """Sanitize, index, one-hot encode (the unseen index has no slot) and assemble."""
    one_hot = OneHotEncoder(
        inputCols=[f"{c}{INDEX}" for c in categorical],
        outputCols=[f"{c}{ONE_HOT}" for c in categorical],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}{ONE_HOT}" for c in categorical] + [f"{c}{NUMBER}" for c in numeric],
        outputCol="features",
        handleInvalid="keep",
    )
    return [sanitizer(categorical, numeric), *indexers(labels, categorical), one_hot, assembler]


def feature_slots(
    spark: SparkSession, vocab: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Name every slot of the feature vector: category blocks in column order, then numbers.

    A category slot is '<column>=<value>' (kind 'binary'), a numeric slot is the column
    name (kind 'numeric'). Block offsets are running sums of the vocabulary sizes over
    the fixed column order: a table of one row per column.
    """
    order = spark.createDataFrame(
        [(c, i) for i, c in enumerate(categorical)], "column_name string, position int"
    )
    sizes = vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("size"))
    blocks = order.join(sizes, "column_name", "left").fillna(0, ["size"])
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "column_name", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")
    )
    cat_slots = vocab.join(offsets.select("column_name", "offset"), "column_name").select(
        (F.col("offset") + F.col("value_index")).cast("int").alias("slot"),
        F.concat(F.col("column_name"), F.lit("="), F.col("value")).alias("feature"),
        F.lit("binary").alias("kind"),
        F.col("column_name").alias("source_column"),
    )
    width = offsets.agg(F.coalesce(F.sum("size"), F.lit(0))).scalar()
    nums = spark.createDataFrame(
        [(i, c) for i, c in enumerate(numeric)], "position int, column_name string"
    )
    num_slots = nums.select(
        (width + F.col("position")).cast("int").alias("slot"),
        F.col("column_name").alias("feature"),
        F.lit("numeric").alias("kind"),
        F.col("column_name").alias("source_column"),
    )
    return cat_slots.unionByName(num_slots)


def sparse_entries(
    rows: DataFrame,
    labels: dict[str, list[str]],
    categorical: Sequence[str],
    numeric: Sequence[str],
    key: str = "item_id",
) -> DataFrame:
    """Each row's non-zero feature values as (row_key, slot, value) entries.

    The row's categories are indexed with the model's own indexer; a category slot is
    its block offset plus the index, and unseen values (index = block size) have none.
    """
    prepared = sanitizer(categorical, numeric).transform(rows)
    for stage in indexers(labels, categorical):
        prepared = stage.transform(prepared)
    entries = []
    offset = 0
    for c in categorical:
        size = len(labels[c])
        idx = F.col(f"{c}{INDEX}")
        slot = F.when(idx < size, (idx + offset).cast("int"))
        entries.append(F.struct(slot.alias("slot"), F.lit(1.0).alias("value")))
        offset += size
    for i, c in enumerate(numeric):
        entries.append(F.struct(F.lit(offset + i).alias("slot"), F.col(f"{c}{NUMBER}").alias("value")))
    exploded = prepared.select(F.col(key).alias("row_key"), F.explode(F.array(*entries)).alias("e"))
    return exploded.select("row_key", "e.slot", "e.value").where(
        F.col("slot").isNotNull() & (F.col("value") != 0)
    )
