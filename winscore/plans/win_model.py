"""Jobs of the win model: train and evaluate, score open items, explain the model.

Only the training jobs train. All others read the last model saved for the present rows
(see :mod:`winscore.plans.training`) and stop with :class:`NoModel` where there is none.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winscore.operators import metrics
from winscore.operators.clean import CLEAN_COLUMNS, clean_export
from winscore.operators.encode import (
    category_vocabulary,
    feature_slots,
    labels_by_column,
    sanitizer,
    sparse_entries,
)
from winscore.operators.model import named_tree_nodes, round_margins, score
from winscore.operators.segments import EMPTY_SEGMENT, attach_segment_stats
from winscore.operators.splits import labeled, open_items, with_split
from winscore.plans.features import prepare_features
from winscore.plans.training import IN_MEMORY, METRIC_COLUMNS, ModelFolder, train_and_evaluate
from winscore.plans.workspace import dataset_folder, input_fingerprint, latest_run, publish_run, step_token
from winscore.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, OPEN, SEGMENT_KEYS, SEGMENT_VALUES
from winscore.sources.csv_files import read_csv_table, write_csv_table
from winscore.sources.tables import read_table

# Columns of a scored open item: the feature row without status, then the two scores.
SCORED_COLUMNS = [c for c in CLEAN_COLUMNS if c != "status"] + SEGMENT_VALUES + [
    "prediction", "win_probability",
]
# Models loaded from storage, by (path, training token).
_LOADED: dict[tuple[str, str | None], PipelineModel] = {}


class NoModel(LookupError):
    """No win model has been trained on the present rows."""


def scored_schema() -> T.StructType:
    """Schema of scored open items, for reading them back from CSV."""
    fields = []
    clean_types = {
        "opportunity_id": T.IntegerType(), "expected_value": T.DoubleType(),
        "shipments": T.IntegerType(), "quantity": T.DoubleType(), "activities": T.IntegerType(),
    }
    for c in SCORED_COLUMNS:
        if c in clean_types:
            t = clean_types[c]
        elif c.startswith("days_"):
            t = T.IntegerType()
        elif c in SEGMENT_VALUES or c in ("prediction", "win_probability"):
            t = T.DoubleType()
        else:
            t = T.StringType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def model_folder(
    spark: SparkSession,
    data_dir: str,
    max_categories: int | None = None,
    source: str = "crm_export",
    raw: DataFrame | None = None,
    train: bool = False,
) -> ModelFolder:
    """The last model trained on a data folder's present rows, or with ``train`` a new one.

    A model of replaced input is never used. Each training run has a folder of its own and is
    published when it is complete.
    """
    job = "win_model" if max_categories is None else f"win_model_top{max_categories}"
    if source != "crm_export":
        job = f"{job}_{source}"
    folder = dataset_folder(spark, data_dir, job)
    data = raw if raw is not None else read_table(spark, data_dir, source)
    fingerprint = input_fingerprint(data)
    if train:
        run = f"{folder}/run-{uuid.uuid4().hex[:12]}"
        train_and_evaluate(spark, data, run, max_categories)
        publish_run(spark, folder, fingerprint, run)
    elif (run := latest_run(spark, folder, fingerprint)) is None:
        raise NoModel(f"no win model for the present rows of {source} in {data_dir}: train one first")
    return ModelFolder(run)


def load_model(spark: SparkSession, folder: ModelFolder) -> PipelineModel:
    """Load a saved model once per process and finished training run.

    Loading reads every stage's files (about a second per few stages); the cache key
    includes the token of the training run, so a retrained model is loaded afresh.
    """
    key = (folder.model, step_token(spark, folder.root, "trained"))
    if key not in _LOADED:
        _LOADED[key] = PipelineModel.load(folder.model)
    return _LOADED[key]


def with_saved_statistics(clean: DataFrame, folder: ModelFolder) -> DataFrame:
    """Cleaned rows with the segment statistics saved beside the model.

    A row whose four segment keys are present but whose segment is not in the saved
    statistics counts as an empty segment; a row with a NULL key gets NULL statistics.
    """
    stats = clean.sparkSession.read.parquet(folder.segment_stats)
    return attach_segment_stats(clean, stats, SEGMENT_KEYS, unseen_fill=EMPTY_SEGMENT)


def open_feature_rows(raw: DataFrame, folder: ModelFolder) -> DataFrame:
    """Open rows of an export with the features the saved model needs."""
    # A collapsed status is 'In Progress' exactly when the raw one is, and a filter on the
    # raw column reaches the parquet scan; the cleaning then runs on open rows only.
    return with_saved_statistics(open_items(clean_export(raw.where(F.col("item_status") == OPEN))), folder)


def score_open(spark: SparkSession, raw: DataFrame, folder: ModelFolder) -> DataFrame:
    """Score every open item of ``raw`` with the saved model; one row per open row."""
    return score(load_model(spark, folder), open_feature_rows(raw, folder)).select(*SCORED_COLUMNS)


def write_scored_csv(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Write scored items as comma-separated files with a header, replacing the folder."""
    write_csv_table(scored, path)
    return read_csv_table(spark, path, scored_schema())


# ---------------------------------------------------------------- jobs over a data folder


def train_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the model; one metrics row per split."""
    return spark.read.parquet(model_folder(spark, data_dir, train=True).metrics).select(*METRIC_COLUMNS)


def train_win_model_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with each category column capped to its 100 most frequent training values."""
    folder = model_folder(spark, data_dir, max_categories=100, train=True)
    return spark.read.parquet(folder.metrics).select(*METRIC_COLUMNS)


def scored_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items scored by the saved model, as a plan (nothing is written)."""
    folder = model_folder(spark, data_dir)
    return score_open(spark, read_table(spark, data_dir, "crm_export"), folder)


def score_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score open items with the saved model and write them as CSV; returns the written rows."""
    scored = scored_open_rows(spark, data_dir)
    return write_scored_csv(spark, scored, dataset_folder(spark, data_dir, "scored_open_items"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(model_folder(spark, data_dir).importance)


def top_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(model_folder(spark, data_dir).top_features)


def importance_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance per source column: one-hot slots of a category column added up."""
    folder = model_folder(spark, data_dir)
    imp = spark.read.parquet(folder.importance)
    vocab = spark.read.parquet(folder.vocabulary)
    slots = feature_slots(spark, vocab, CATEGORICAL_FEATURES, NUMERIC_FEATURES)
    per_slot = slots.join(imp.select("slot", "importance"), "slot", "left")
    sums = per_slot.groupBy("source_column").agg(
        F.count(F.lit(1)).cast("int").alias("slots"),
        F.coalesce(F.sum("importance"), F.lit(0.0)).alias("importance"),
    )
    columns = spark.createDataFrame(
        [(c,) for c in CATEGORICAL_FEATURES + NUMERIC_FEATURES], "source_column string"
    )
    return columns.join(sums, "source_column", "left").select(
        "source_column",
        F.coalesce(F.col("slots"), F.lit(0)).cast("int").alias("slots"),
        F.coalesce(F.col("importance"), F.lit(0.0)).alias("importance"),
    )


def score_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out closed items scored by the model, next to their outcome.

    The trained model scored every closed row once when it was evaluated; those
    scores are read back rather than computed again.
    """
    folder = model_folder(spark, data_dir)
    test = spark.read.parquet(folder.closed_scores).where(F.col("split") == "test")
    return test.select("item_id", "opportunity_id", "won", "win_probability", "prediction")


def model_roundtrip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, then score open items by it in memory and by its saved and reloaded copy."""
    folder = model_folder(spark, data_dir, train=True)
    in_memory, reloaded = IN_MEMORY[folder.root], PipelineModel.load(folder.model)
    rows = open_feature_rows(read_table(spark, data_dir, "crm_export"), folder)
    first = score(in_memory, rows).withColumnRenamed("win_probability", "_p_memory").drop(
        "prediction"
    )
    both = score(reloaded, first)
    return both.select(
        "item_id",
        F.col("_p_memory").alias("win_probability"),
        F.col("win_probability").alias("reloaded_probability"),
    )


def expected_won_value_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items, open value and probability-weighted value per sales org."""
    scored = scored_open_rows(spark, data_dir)
    value = F.col("expected_value")
    return scored.groupBy("sales_org").agg(
        F.count(F.lit(1)).alias("open_items"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("open_value"),
        F.coalesce(F.sum(F.col("win_probability") * value), F.lit(0.0)).alias("expected_won_value"),
    )


def top_open_opportunities(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k open opportunities with the largest expected won value."""
    scored = scored_open_rows(spark, data_dir)
    value = F.col("expected_value")
    per_opp = scored.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("open_items"),
        F.sum(value).alias("open_value"),
        F.sum(F.col("win_probability") * value).alias("expected_won_value"),
    )
    order = [F.col("expected_won_value").desc_nulls_last(), F.col("opportunity_id").asc()]
    top = per_opp.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "opportunity_id",
        "open_items",
        "open_value",
        "expected_won_value",
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_bands(score_test_items(spark, data_dir), "won", "win_probability")


# ------------------------------------------------------- encoding and model internals


def _training_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows (whole-input statistics) of closed items in the training split."""
    rows = with_split(labeled(prepare_features(read_table(spark, data_dir, "crm_export"))))
    return rows.where(F.col("split") == "train")


def category_vocabulary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of every categorical feature over the training rows."""
    return category_vocabulary(_training_feature_rows(spark, data_dir), CATEGORICAL_FEATURES)


def capped_category_vocabulary(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """The vocabulary limited to each column's ``cap`` most frequent training values."""
    rows = _training_feature_rows(spark, data_dir)
    return category_vocabulary(rows, CATEGORICAL_FEATURES, cap)


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and kind of every slot of the feature vector."""
    vocab = category_vocabulary(_training_feature_rows(spark, data_dir), CATEGORICAL_FEATURES)
    return feature_slots(spark, vocab, CATEGORICAL_FEATURES, NUMERIC_FEATURES)


def sparse_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero (slot, value) entries of every training row's feature vector."""
    folder = dataset_folder(spark, data_dir, "vocabulary")
    rows = _training_feature_rows(spark, data_dir)
    category_vocabulary(rows, CATEGORICAL_FEATURES).write.mode("overwrite").parquet(folder)
    labels = labels_by_column(spark.read.parquet(folder), CATEGORICAL_FEATURES)
    return sparse_entries(rows, labels, CATEGORICAL_FEATURES, NUMERIC_FEATURES, "item_id")


def named_trees(spark: SparkSession, folder: ModelFolder) -> DataFrame:
    """The saved model's tree nodes, each split named by the feature it tests."""
    slots = feature_slots(spark, spark.read.parquet(folder.vocabulary), CATEGORICAL_FEATURES, NUMERIC_FEATURES)
    return named_tree_nodes(spark, folder.model, slots)


def gbt_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the fitted trees, with its split feature named, threshold and leaf value."""
    return named_trees(spark, model_folder(spark, data_dir)).select(
        "tree", "tree_weight", "node", "is_leaf", "slot", "feature", "threshold",
        "left_categories", "left_child", "right_child", "prediction", "gain", "rows",
    )


def gbt_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area and log loss per split after each boosting round of the trained model."""
    folder = model_folder(spark, data_dir)
    rows = sanitizer(CATEGORICAL_FEATURES, NUMERIC_FEATURES).transform(
        spark.read.parquet(folder.closed)
    )
    per_round = F.array(
        *[
            F.struct(F.lit(r + 1).alias("round"), m.alias("margin"))
            for r, m in enumerate(round_margins(named_trees(spark, folder)))
        ]
    )
    long = rows.select("split", "won", F.explode(per_round).alias("r")).select(
        "split", "won", "r.round", (1 / (1 + F.exp(-2 * F.col("r.margin")))).alias("p")
    )
    auc = metrics.roc_auc_exact(long, "won", "p", ["split", "round"])
    loss = metrics.log_loss(long, "won", F.col("p"), ["split", "round"])
    return auc.join(loss, ["split", "round"]).select(
        "split", F.col("round").cast("int").alias("round"), "rows", "auc", "log_loss"
    )
