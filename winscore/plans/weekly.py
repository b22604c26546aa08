"""The weekly job: prepare features, train and evaluate, score open items.

Each step writes its output with overwrite and then a step marker, inside a run
folder for the present state of the input files. Started again after a stop, the job skips the
finished steps and redoes the interrupted one from scratch, so the outputs hold no
rows of the stopped attempt, none twice and none missing. Scoring uses the model
saved by the same run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winscore.plans.features import prepare_features, write_feature_table
from winscore.plans.training import ModelFolder, train_and_evaluate
from winscore.plans.win_model import score_open, scored_schema, write_scored_csv
from winscore.plans.workspace import dataset_folder, input_fingerprint, mark_step, step_done
from winscore.sources.csv_files import read_csv_table
from winscore.sources.tables import read_table


def run_folder(base: str, raw: DataFrame) -> str:
    """A run folder per distinct input, told apart by its files' names, sizes and times."""
    return f"{base}/run-{input_fingerprint(raw)}"


def run_weekly(spark: SparkSession, raw: DataFrame, base: str) -> DataFrame:
    """Run (or resume) the weekly job over ``raw`` and return the scored open items."""
    folder = run_folder(base, raw)
    if not step_done(spark, folder, "features"):
        write_feature_table(prepare_features(raw), f"{folder}/features")
        mark_step(spark, folder, "features")
    model = ModelFolder(f"{folder}/model")
    if not step_done(spark, model.root, "trained"):
        train_and_evaluate(spark, raw, model.root)
    if not step_done(spark, folder, "scored"):
        write_scored_csv(spark, score_open(spark, raw, model), f"{folder}/scored")
        mark_step(spark, folder, "scored")
    return read_csv_table(spark, f"{folder}/scored", scored_schema())


def weekly_win_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly job over the export in ``data_dir``."""
    raw = read_table(spark, data_dir, "crm_export")
    return run_weekly(spark, raw, dataset_folder(spark, data_dir, "weekly"))
