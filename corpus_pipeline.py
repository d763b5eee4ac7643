"""The corpus pipeline: from raw documents to token files, stage by stage.

Each stage takes the documents that the one before it kept and returns a table that is
written before the next stage reads it, so a stopped run can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.llm import decontamination, jobs, mixing, near_duplicates, quality
from cinesift.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality thresholds of their language and source."""
    return quality.drop_low_quality(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and their index."""
    return jobs.tokenize(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the index of the token files.

    A null text has no words and goes with the first stage, a repeated row with the second.
    Columns beyond id, text, language and source are carried along. An empty table gives an
    empty index.
    """
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
