"""Declared schemas and readers for the news, feedback and stop-word tables.

Every reader takes a path and applies a declared schema, so no job depends on
schema inference and column pruning / filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven news columns in table order.
NEWS_COLUMNS = [
    "IDLink", "Title", "Headline", "Source", "Topic", "PublishDate",
    "SentimentTitle", "SentimentHeadline", "Facebook", "GooglePlus", "LinkedIn",
]

NEWS_SCHEMA = T.StructType([
    T.StructField("IDLink", T.LongType()),
    T.StructField("Title", T.StringType()),
    T.StructField("Headline", T.StringType()),
    T.StructField("Source", T.StringType()),
    T.StructField("Topic", T.StringType()),
    T.StructField("PublishDate", T.TimestampNTZType()),
    T.StructField("SentimentTitle", T.DoubleType()),
    T.StructField("SentimentHeadline", T.DoubleType()),
    T.StructField("Facebook", T.LongType()),
    T.StructField("GooglePlus", T.LongType()),
    T.StructField("LinkedIn", T.LongType()),
])

# The three platforms, each the name of a final-popularity column of the news table.
PLATFORMS = ["Facebook", "GooglePlus", "LinkedIn"]

# The four query topics of the collection, lower case as in the news table.
TOPICS = ["economy", "candidate", "software", "ceasefire"]

# Text fields that the word analyses run over.
TEXT_FIELDS = ["Title", "Headline"]

# Number of 20-minute slices in a feedback series (two days).
N_SLICES = 144
SLICE_MINUTES = 20
SLICE_COLUMNS = [f"TS{i}" for i in range(1, N_SLICES + 1)]

FEEDBACK_VALUES_SCHEMA = T.StructType(
    [T.StructField("IDLink", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in SLICE_COLUMNS]
)

FEEDBACK_SCHEMA = T.StructType(
    [T.StructField("FileName", T.StringType())] + FEEDBACK_VALUES_SCHEMA.fields
)

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news items table (one row per delivered item, repeats included)."""
    return spark.read.schema(NEWS_SCHEMA).parquet(table_path(tables_dir, "news_items"))


def read_feedback_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feedback table: FileName, IDLink and the 144 slice levels TS1..TS144."""
    return spark.read.schema(FEEDBACK_SCHEMA).parquet(table_path(tables_dir, "feedback_series"))


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word lists (word, list_name)."""
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(table_path(tables_dir, "stop_words"))
