"""Streaming reports over a folder of tables: each starts (or resumes) a checkpointed
stream over the news or feedback file and returns the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsfacets.session import run_dir
from newsfacets.streaming import news_stream as ns
from newsfacets.streaming.bursts import news_bursts


def _dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir.rstrip("/") if state_dir else run_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_news_dedup(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct news rows, each emitted once across restarts."""
    table, ckpt = _dirs(spark, "stream_news_dedup", state_dir)
    return ns.dedup_news(ns.news_stream(spark, tables_dir), table, ckpt)


def stream_word_counts_by_topic(spark: SparkSession, tables_dir: str, state_dir: str | None = None
                                ) -> DataFrame:
    """Running word counts per field and topic."""
    table, ckpt = _dirs(spark, "stream_word_counts_by_topic", state_dir)
    return ns.word_counts_by_topic(ns.news_stream(spark, tables_dir), table, ckpt)


def stream_news_volume_by_day(spark: SparkSession, tables_dir: str, state_dir: str | None = None
                              ) -> DataFrame:
    """Running items per topic and day in the collection window."""
    table, ckpt = _dirs(spark, "stream_news_volume_by_day", state_dir)
    return ns.news_volume_by_day(ns.news_stream(spark, tables_dir), table, ckpt)


def stream_topic_sentiment(spark: SparkSession, tables_dir: str, state_dir: str | None = None
                           ) -> DataFrame:
    """Running sum and mean of sentiment per topic."""
    table, ckpt = _dirs(spark, "stream_topic_sentiment", state_dir)
    return ns.topic_sentiment(ns.news_stream(spark, tables_dir), table, ckpt)


def stream_early_popularity(spark: SparkSession, tables_dir: str, state_dir: str | None = None
                            ) -> DataFrame:
    """First-hour and first-day means of feedback series as they arrive."""
    table, ckpt = _dirs(spark, "stream_early_popularity", state_dir)
    return ns.early_popularity(ns.feedback_stream(spark, tables_dir), table, ckpt)


def stream_popularity_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None
                             ) -> DataFrame:
    """Item table keyed by IDLink, upserted from the news stream."""
    table, ckpt = _dirs(spark, "stream_popularity_upsert", state_dir)
    return ns.popularity_upsert(ns.news_stream(spark, tables_dir), table, ckpt)


def stream_news_bursts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stretches in which a topic's news came without a pause, late rows included."""
    table, ckpt = _dirs(spark, "stream_news_bursts", state_dir)
    return news_bursts(ns.news_stream(spark, tables_dir), table, ckpt)


NEWS_BURSTS_SQL = """
WITH news AS (
  SELECT lower(trim(Topic, ' ')) AS topic, PublishDate AS t, Source FROM news_items
  WHERE Topic IS NOT NULL AND PublishDate IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN t < lag(t) OVER (PARTITION BY topic ORDER BY t) + INTERVAL 20 MINUTE THEN 0 ELSE 1 END AS new FROM news),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY topic ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT topic, min(t) AS burst_start, max(t) AS burst_end, count(*) AS n_items, count(DISTINCT Source) AS n_outlets
FROM numbered GROUP BY topic, burst
"""
