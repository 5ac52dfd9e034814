"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. `run` writes
every stage's result as Parquet to the shared folder and reads it for the next
one, so a stage starts from finished files whatever happens to an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import contamination, mixing, quality, simhash, token_files
from wardflow.llm.common import read_table, saved


def quality_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without much benchmark text."""
    return contamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the target mix; those taken in several epochs come as often."""
    return mixing.mixed_documents(docs)


def token_store(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' place, length and checksum in the token store written from them."""
    return token_files.stored_tokens(docs)


STAGES = [
    ("quality_filter", quality_filter),
    ("near_duplicate_filter", near_duplicate_filter),
    ("benchmark_filter", benchmark_filter),
    ("source_mix", source_mix),
    ("token_store", token_store),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
