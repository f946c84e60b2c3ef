"""A corpus for language-model training: from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and returns the table for the next one, which is
written as Parquet and read again in between, so a stage that fails can be run again by
itself.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsfacets.llm.exact_dedup import without_copies
from newsfacets.llm.language_id import recognised
from newsfacets.llm.mixing import mixture
from newsfacets.llm.packing import pack_documents, read_tokenizer
from newsfacets.llm.shingle_join import one_of_each
from newsfacets.operators.common import staged_tables_removed
from newsfacets.session import run_dir
from newsfacets.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told."""
    return recognised(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources in their target shares; a document may come more than once."""
    return mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes among the training sequences."""
    # The workers still hold memory of the stages before, so they remember fewer words.
    return pack_documents(docs, read_tokenizer(), cache_words=150_000)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    base = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{base}/{k}"
        with staged_tables_removed(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
