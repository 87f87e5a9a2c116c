"""From raw documents to training files: language, near copies, benchmark text, source mix, token ids.

Each stage takes the documents that the one before it kept, as a table written
and read again, and decides on whole documents.  The last stage writes the
token files and returns where each document lies in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontaminate import drop_contaminated
from strata.llm.jaccard_join import keep_first_copies
from strata.llm.language_id import keep_known_languages
from strata.llm.mixing import repeat_by_mix
from strata.llm.token_files import corpus_tokens
from strata.session import work_path
from strata.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language."""
    return keep_known_languages(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_copies(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return repeat_by_mix(docs, read_table(spark, folder, "labels"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the training files."""
    return corpus_tokens(docs)


STAGES = [
    ("language", language),
    ("near_copies", near_copies),
    ("benchmark_text", benchmark_text),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus_{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
