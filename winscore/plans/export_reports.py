"""Report jobs over the CRM export in a data folder.

Each function takes a session and the folder holding ``crm_export.parquet`` and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.functions import lenient_double, lenient_int, strict_date
from winscore.operators import profile, rollups
from winscore.operators.clean import clean_export, type_export
from winscore.operators.segments import hit_rate_by, status_value_pivot
from winscore.operators.splits import labeled, train_only_segment_stats, with_split
from winscore.plans.features import load_clean, prepare_features, write_feature_table
from winscore.plans.workspace import dataset_folder
from winscore.schema import (
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    EXPORT_COLUMNS,
    INT_COLUMNS,
    OPEN,
    SEGMENT_KEYS,
)
from winscore.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_export").select(*EXPORT_COLUMNS)


def typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with ints, doubles and dates cast leniently by column name."""
    return type_export(_raw(spark, data_dir))


def clean_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned export: recoded type, repaired dates, month keys, collapsed status."""
    return clean_export(_raw(spark, data_dir))


def segment_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-weighted win rate and value sums per sales segment."""
    return hit_rate_by(load_clean(spark, data_dir), SEGMENT_KEYS)


def segment_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected value per segment in one column per status (no fill)."""
    return status_value_pivot(load_clean(spark, data_dir), SEGMENT_KEYS)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table: cleaned rows with their segment's statistics."""
    return prepare_features(read_table(spark, data_dir, "crm_export"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, write it (replacing an earlier one) and return the written rows."""
    path = dataset_folder(spark, data_dir, "features")
    write_feature_table(feature_rows(spark, data_dir), path)
    return spark.read.parquet(path)


def customer_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_rate_by(load_clean(spark, data_dir), ["customer_id"])


def tradelane_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_rate_by(load_clean(spark, data_dir), ["tradelane", "product"])


def org_month_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_rate_by(load_clean(spark, data_dir), ["sales_org", "decision_month"])


def count_weighted_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.count_weighted_hit_rate(load_clean(spark, data_dir), SEGMENT_KEYS)


def segment_stats_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_only_segment_stats(load_clean(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed item with its opportunity bucket, split and 0/1 label."""
    clean = load_clean(spark, data_dir)
    rows = with_split(labeled(clean))
    return rows.select("item_id", "opportunity_id", "bucket", "split", "won")


def labeled_closed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled(feature_rows(spark, data_dir))


def export_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.row_counts(load_clean(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return profile.value_counts(raw, ["customer_type", "origin_country", "item_status"])


def decision_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).select(strict_date(F.col("decision_date")).alias("decision_date"))
    return profile.count_by_year(raw, "decision_date", "decision_year")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labeled(load_clean(spark, data_dir))
    return rows.groupBy("won").agg(F.count(F.lit(1)).alias("rows"))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_nan_audit(typed_export(spark, data_dir))


def marker_and_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    casts = {c: lenient_int for c in INT_COLUMNS}
    casts.update({c: lenient_double for c in DOUBLE_COLUMNS})
    casts.update({c: strict_date for c in DATE_COLUMNS})
    return profile.marker_and_failures(_raw(spark, data_dir), casts)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ordered_preview(_raw(spark, data_dir), 5)


def repeated_export_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.repeated_keys(_raw(spark, data_dir), "item_id", "item_status")


def opportunity_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items per opportunity (raw id text) and the rows a self-join on it would make."""
    open_rows = _raw(spark, data_dir).where(F.col("item_status") == OPEN)
    return profile.fanout(open_rows.select("opportunity_id"), "opportunity_id")


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = load_clean(spark, data_dir)
    return profile.key_shares(clean, {"customer": ["customer_id"], "segment": SEGMENT_KEYS})


def opportunity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.opportunity_rollup(load_clean(spark, data_dir))


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.customer_rollup(load_clean(spark, data_dir))


def stage_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.stage_duration_profile(load_clean(spark, data_dir))


def competitor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.competitor_outcomes(load_clean(spark, data_dir))


def open_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.open_value_by_month(load_clean(spark, data_dir))

