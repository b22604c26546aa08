"""From raw documents to training sequences, in stages that each keep a Parquet copy.

Documents that fail the quality rules go, one document of every group of near copies stays,
documents with benchmark passages go, personal data is replaced by surrogates, and what is
left is packed into sequences. Every stage takes the Spark session, the documents its
predecessor kept and the folder with the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from winscore.llm import decontamination, host_rules, sequence_packing, shingle_join, surrogates
from winscore.llm.runtime import written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules for texts and hosts."""
    return host_rules.keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose word n-grams overlap."""
    return shingle_join.keep_one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, by a key of this run."""
    return surrogates.without_personal_data(docs, surrogates.new_key())


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their place in training sequences."""
    return sequence_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("personal_data", personal_data),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
