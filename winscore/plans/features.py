"""The feature table: typed, cleaned export rows with their segment's statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winscore.checkpoints import stored
from winscore.operators.clean import clean_export
from winscore.operators.segments import attach_segment_stats, hit_rate_by
from winscore.schema import SEGMENT_KEYS
from winscore.sources.tables import read_table


def features_from_clean(clean: DataFrame) -> DataFrame:
    """Enrich cleaned rows with value sums and hit rate of their segment over the same rows.

    The statistics are stored first: as few as they are, they are then sent to the rows, while all
    columns of all rows would be shuffled if Spark had to guess their size.
    """
    stats = stored(hit_rate_by(clean, SEGMENT_KEYS), "segment-statistics")
    return attach_segment_stats(clean, stats, SEGMENT_KEYS)


def prepare_features(raw: DataFrame) -> DataFrame:
    """Raw export text (found by column name) to the feature table."""
    return features_from_clean(clean_export(raw))


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the feature table as parquet, replacing an earlier one."""
    features.write.mode("overwrite").parquet(path)


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_export(read_table(spark, data_dir, "crm_export"))
