"""Training the win model: features without leaks, the fit, and the evaluation, saved together.

A trained model lives in one folder with everything needed to use it again:

* ``model``          - the fitted ``PipelineModel`` (encoders and boosted trees)
* ``segment_stats``  - the leak-free segment statistics that held-out and open rows are given
* ``training_stats`` - those that the training rows were given, one row per segment and fold
* ``vocabulary``     - the category indexes behind the one-hot slots
* ``clean``          - the cleaned rows with their split, from which all of this was made
* ``closed``         - the labelled closed rows with their segment statistics
* ``closed_scores``  - the model's scores of those rows
* ``metrics``, ``importance``, ``top_features`` - the evaluation and explanation
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.operators import metrics
from winscore.operators.clean import CLEAN_COLUMNS, clean_export
from winscore.operators.encode import category_vocabulary, feature_slots, labels_by_column
from winscore.operators.model import BoostingParams, fit_win_model, importances, score, top_features
from winscore.operators.segments import EMPTY_SEGMENT, attach_segment_stats, hit_rate_by, out_of_fold_stats
from winscore.operators.splits import labeled, with_split
from winscore.plans.workspace import mark_step
from winscore.schema import CATEGORICAL_FEATURES, LOST, NUMERIC_FEATURES, OPEN, SEGMENT_KEYS, SEGMENT_VALUES, WON

METRIC_COLUMNS = ["split", "rows", "auc", "accuracy", "precision", "recall", "weighted_f1"]

# Fitted models of this process, by folder, so a check can compare with the saved copy.
IN_MEMORY: dict[str, PipelineModel] = {}


@dataclass(frozen=True)
class ModelFolder:
    """Paths of one trained model's artifacts."""

    root: str

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def segment_stats(self) -> str:
        return f"{self.root}/segment_stats"

    @property
    def training_stats(self) -> str:
        return f"{self.root}/training_stats"

    @property
    def vocabulary(self) -> str:
        return f"{self.root}/vocabulary"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def closed(self) -> str:
        return f"{self.root}/closed"

    @property
    def closed_scores(self) -> str:
        return f"{self.root}/closed_scores"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def importance(self) -> str:
        return f"{self.root}/importance"

    @property
    def top_features(self) -> str:
        return f"{self.root}/top_features"


def prepare_training(
    spark: SparkSession, clean: DataFrame, out: ModelFolder, max_categories: int | None = None, folds: int = 5
) -> None:
    """Write the labelled closed rows with leak-free features, and the vocabulary of the training rows.

    ``clean`` has the cleaned rows with ``split`` ('train' or 'test') and ``bucket``. Segment
    statistics come from open and training rows only. They give the features of held-out and
    open rows; a segment the training data never saw counts as an empty one. A training
    row's own statistics leave out its fold of opportunities, so no row's features contain its
    own outcome; otherwise small segments turn the statistics into the label and the trees
    learn nothing that carries over to new items.
    """
    closed_train = F.col("status").isin(WON, LOST) & (F.col("split") == "train")
    feeding = clean.where((F.col("status") == OPEN) | closed_train).withColumn(
        "fold", F.when(closed_train, F.col("bucket") % folds)
    )
    hit_rate_by(feeding, SEGMENT_KEYS).write.mode("overwrite").parquet(out.segment_stats)
    out_of_fold_stats(feeding, "fold", SEGMENT_KEYS).write.mode("overwrite").parquet(out.training_stats)

    labelled = labeled(clean)
    train_rows = attach_segment_stats(
        labelled.where(F.col("split") == "train").withColumn("fold", F.col("bucket") % folds),
        spark.read.parquet(out.training_stats),
        [*SEGMENT_KEYS, "fold"],
    )
    test_rows = attach_segment_stats(
        labelled.where(F.col("split") == "test"), spark.read.parquet(out.segment_stats), SEGMENT_KEYS, unseen_fill=EMPTY_SEGMENT
    )
    columns = [c for c in CLEAN_COLUMNS if c != "status"] + SEGMENT_VALUES + ["won", "bucket", "split"]
    train_rows.select(*columns).unionByName(test_rows.select(*columns)).write.mode("overwrite").parquet(out.closed)
    train = spark.read.parquet(out.closed).where(F.col("split") == "train")
    category_vocabulary(train, CATEGORICAL_FEATURES, max_categories).write.mode("overwrite").parquet(out.vocabulary)


def fit_prepared(
    spark: SparkSession, prepared: ModelFolder, params: BoostingParams = BoostingParams(), fit_partitions: int | None = None
) -> PipelineModel:
    """Fit the model on prepared training rows.

    The fit works on ``fit_partitions`` parts of the rows, by default about one per core; the
    fitted trees do not depend on the cluster.
    """
    labels = labels_by_column(spark.read.parquet(prepared.vocabulary), CATEGORICAL_FEATURES)
    train = spark.read.parquet(prepared.closed).where(F.col("split") == "train")
    return fit_win_model(train, labels, CATEGORICAL_FEATURES, NUMERIC_FEATURES, params, partitions=fit_partitions)


def save_model(spark: SparkSession, model: PipelineModel, out: ModelFolder) -> None:
    """Save a fitted model beside its statistics, and mark the folder as trained."""
    model.write().overwrite().save(out.model)
    IN_MEMORY[out.root] = model
    mark_step(spark, out.root, "trained")


def has_both_outcomes(spark: SparkSession, prepared: ModelFolder) -> bool:
    """Whether the prepared training rows have won and lost items; without both there is nothing to learn."""
    train = spark.read.parquet(prepared.closed).where(F.col("split") == "train")
    low, high = train.agg(F.min("won"), F.max("won")).first()
    return (low, high) == (0, 1)


def train_and_evaluate(
    spark: SparkSession,
    raw: DataFrame,
    folder: str,
    max_categories: int | None = None,
    params: BoostingParams = BoostingParams(),
) -> ModelFolder:
    """Train the win model on closed training rows, evaluate it, save it with its statistics.

    The export is read and cleaned once; everything after that starts from written tables.
    """
    out = ModelFolder(folder)
    with_split(clean_export(raw)).write.mode("overwrite").parquet(out.clean)
    prepare_training(spark, spark.read.parquet(out.clean), out, max_categories)
    model = fit_prepared(spark, out, params)

    score(model, spark.read.parquet(out.closed)).select(
        "item_id", "opportunity_id", "sales_org", "split", "won", "win_probability", "prediction"
    ).write.mode("overwrite").parquet(out.closed_scores)
    scored = spark.read.parquet(out.closed_scores)
    counted = metrics.count_metrics(scored, "won", "prediction", ["split"])
    auc = metrics.roc_auc_exact(scored, "won", "win_probability", ["split"]).select("split", "auc")
    counted.join(auc, "split", "left").select(*METRIC_COLUMNS).write.mode("overwrite").parquet(out.metrics)
    slots = feature_slots(spark, spark.read.parquet(out.vocabulary), CATEGORICAL_FEATURES, NUMERIC_FEATURES)
    importances(spark, model, slots).write.mode("overwrite").parquet(out.importance)
    top_features(spark.read.parquet(out.importance), 15).write.mode("overwrite").parquet(out.top_features)
    save_model(spark, model, out)
    return out
