"""Jobs that turn raw export text into tables, and the lossless CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from winscore.operators.clean import clean_export
from winscore.plans.features import prepare_features, write_feature_table
from winscore.plans.workspace import dataset_folder
from winscore.schema import EXPORT_COLUMNS, UNUSED_COLUMNS
from winscore.sources.csv_files import read_csv_table, write_csv_table
from winscore.sources.export_files import read_export_files
from winscore.sources.export_lines import line_report, parse_export_lines
from winscore.sources.tables import read_table


def ingest_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse raw lines, write the rows and the quarantined lines, return the written rows."""
    parsed = parse_export_lines(lines)
    parsed.quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    parsed.rows.write.mode("overwrite").parquet(f"{folder}/rows")
    return lines.sparkSession.read.parquet(f"{folder}/rows")


def ingest_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines to one text row per data line, named by the header."""
    folder = dataset_folder(spark, data_dir, "ingest")
    return ingest_lines(read_table(spark, data_dir, "crm_export_lines"), folder)


def ingest_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line accounting per raw export file."""
    parsed = parse_export_lines(read_table(spark, data_dir, "crm_export_lines"))
    return line_report(parsed.classified)


def prepare_features_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built straight from the raw export text."""
    folder = dataset_folder(spark, data_dir, "features_from_lines")
    rows = ingest_lines(read_table(spark, data_dir, "crm_export_lines"), f"{folder}/ingest")
    write_feature_table(prepare_features(rows.select(*EXPORT_COLUMNS)), f"{folder}/features")
    return spark.read.parquet(f"{folder}/features")


def feature_table_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as CSV with a header and read it back with its schema."""
    clean = clean_export(read_table(spark, data_dir, "crm_export"))
    path = dataset_folder(spark, data_dir, "clean_csv")
    write_csv_table(clean, path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in clean.schema.fields])
    return read_csv_table(spark, path, schema)


def prepare_features_from_files(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Build the feature table at ``out`` from a folder of export files, replacing an earlier one.

    The parsed rows are kept beside it. A file without a column that the features need stops
    the job before anything is written.
    """
    rows = read_export_files(spark, files, needed=[c for c in EXPORT_COLUMNS if c not in UNUSED_COLUMNS])
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    write_feature_table(prepare_features(spark.read.parquet(f"{out}/rows")), f"{out}/features")
    return spark.read.parquet(f"{out}/features")
