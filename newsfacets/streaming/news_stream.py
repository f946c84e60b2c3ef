"""Incremental versions of the news and feedback reports with Structured Streaming.

Sources are folders of Parquet files read as streams with declared schemas.  Every query
keeps its progress in a checkpoint folder; with the same folders a restarted query
resumes where it stopped and neither loses nor repeats rows.  Each function runs the
query over all data available now (``availableNow``) and returns the sink table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.functions.rows import row_fingerprint
from newsfacets.operators import feedback as fb
from newsfacets.operators.frequency import field_tokens
from newsfacets.operators.quality import merge_items
from newsfacets.operators.volume import WINDOW_FIRST_DAY, WINDOW_LAST_DAY
from newsfacets.session import is_folder
from newsfacets.sources.tables import FEEDBACK_SCHEMA, NEWS_COLUMNS, NEWS_SCHEMA, PLATFORMS, table_path
from newsfacets.streaming.sinks import UpdateLog, run_append_files, run_update_log


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a table: a folder of part files, or one file.

    Without ``max_files_per_trigger`` a batch takes all files that are there."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def news_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The news items table as a stream."""
    return read_stream(spark, table_path(tables_dir, "news_items"), NEWS_SCHEMA, max_files_per_trigger)


def feedback_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feedback table as a stream."""
    return read_stream(spark, table_path(tables_dir, "feedback_series"), FEEDBACK_SCHEMA, max_files_per_trigger)


def dedup_news(news: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append each distinct news row once, however late its repeats arrive.

    The set of seen rows lives in the checkpointed state store, keyed by each row's
    32-byte fingerprint rather than the row itself, so the state holds one short key per
    distinct row; repeats are dropped against it and the file sink records each batch
    once.
    """
    keyed = news.withColumn("__row", row_fingerprint(NEWS_SCHEMA))
    run_append_files(keyed.dropDuplicates(["__row"]).select(*NEWS_COLUMNS), table, checkpoint)
    return news.sparkSession.read.schema(NEWS_SCHEMA).parquet(table)


def word_counts_by_topic(news: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running occurrences per field, Topic and word, kept up to date after each batch."""
    counts = (field_tokens(news.select("Topic", "Title", "Headline"), keep=["Topic"])
              .groupBy("field", F.col("Topic").alias("topic"), "word")
              .agg(F.count(F.lit(1)).alias("count")))
    log = UpdateLog(table, ["field", "topic", "word"])
    run_update_log(counts, log, checkpoint)
    return log.current(news.sparkSession)


def news_volume_by_day(news: DataFrame, table: str, checkpoint: str,
                       first_day: dt.date = WINDOW_FIRST_DAY,
                       last_day: dt.date = WINDOW_LAST_DAY) -> DataFrame:
    """Running items per Topic and day inside the window; late rows still count."""
    day = F.to_date("PublishDate")
    counts = (news.where(day.isNotNull() & (day >= F.lit(first_day)) & (day <= F.lit(last_day)))
              .groupBy("Topic", day.alias("Day")).agg(F.count(F.lit(1)).alias("nrNews")))
    log = UpdateLog(table, ["Topic", "Day"])
    run_update_log(counts, log, checkpoint)
    return log.current(news.sparkSession)


def topic_sentiment(news: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Running pooled sum and mean of title and headline sentiment per Topic."""
    sums = news.groupBy("Topic").agg(
        F.sum("SentimentTitle").alias("sum_title"), F.sum("SentimentHeadline").alias("sum_headline"),
        F.count("SentimentTitle").alias("n_title"), F.count("SentimentHeadline").alias("n_headline"))
    log = UpdateLog(table, ["Topic"])
    run_update_log(sums, log, checkpoint)
    cur = log.current(news.sparkSession)
    total = F.coalesce(F.col("sum_title"), F.lit(0.0)) + F.coalesce(F.col("sum_headline"), F.lit(0.0))
    return cur.select("Topic", total.alias("Total_Sum_Sentiment"),
                      F.try_divide(total, F.col("n_title") + F.col("n_headline")).alias("Avg_Sentiment"))


def early_popularity(feedback: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """First-hour and first-day means of arriving series, appended per platform."""
    run_append_files(fb.early_means(feedback), table, checkpoint, partition_by=["Platform"])
    return (feedback.sparkSession.read.parquet(table)
            .select("Platform", "Topic", "IDLink", "hour_mean", "day_mean"))


def popularity_upsert(news: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Item table keyed by IDLink with the highest popularity seen per platform.

    The merge (max per platform, smallest descriptive row) is a streaming aggregation;
    each batch's changed items go to the update log, whose latest row per IDLink is the
    item table.
    """
    desc = [c for c in NEWS_COLUMNS if c not in ("IDLink", *PLATFORMS)]
    merged = news.groupBy("IDLink").agg(*[F.max(p).alias(p) for p in PLATFORMS],
                                        F.min(F.struct(*desc)).alias("row"))
    log = UpdateLog(table, ["IDLink"])
    run_update_log(merged, log, checkpoint)
    cur = log.current(news.sparkSession)
    return cur.select("IDLink", *[F.col(f"row.{c}").alias(c) for c in desc], *PLATFORMS) \
        .select(*NEWS_COLUMNS)


__all__ = ["dedup_news", "early_popularity", "feedback_stream", "merge_items", "news_stream",
           "news_volume_by_day", "popularity_upsert", "topic_sentiment", "word_counts_by_topic"]
