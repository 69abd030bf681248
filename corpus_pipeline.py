"""Prepare a document corpus for training: clean it, mix its sources and write token files.

``STAGES`` are applied in order. Each takes (spark, docs, tables_dir) and returns
a DataFrame; what one stage keeps is all that the next one sees. All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.common import stored
from eventide.llm.decontamination import remove_contamination
from eventide.llm.mixing import mix_sources
from eventide.llm.simhash import deduplicate
from eventide.llm.token_files import token_file_report
from eventide.llm.toxicity import drop_toxic
from eventide.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return deduplicate(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item."""
    return remove_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target share of words."""
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and report each document as read back from them."""
    return token_file_report(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stage's result stored before the next one starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
