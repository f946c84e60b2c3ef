"""Reports over the feedback series, alone or beside the news items.

Each report is a function ``(spark, tables_dir) -> DataFrame``; ``*_SQL`` constants state
the same result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsfacets.operators import feedback as fb
from newsfacets.sources.tables import read_feedback_series, read_news

_PLATFORM_SQL = "split_part(FileName, '_', 1)"
_TOPIC_SQL = "regexp_extract(FileName, '^[^_]*_(.*)\\.csv$', 1)"


def _mean_sql(n: int) -> str:
    return "(" + " + ".join(f"(CASE WHEN TS{i} = -1 THEN 0 ELSE TS{i} END)" for i in range(1, n + 1)) + f") / {n}.0"


def early_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean popularity of each series over its first hour and first day."""
    return fb.early_means(read_feedback_series(spark, tables_dir))


EARLY_POPULARITY_SQL = f"""
SELECT {_PLATFORM_SQL} AS Platform, {_TOPIC_SQL} AS Topic, IDLink,
  {_mean_sql(3)} AS hour_mean, {_mean_sql(72)} AS day_mean
FROM feedback_series
"""


def feedback_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series and time slice."""
    return fb.long_series(read_feedback_series(spark, tables_dir))


def popularity_curve_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean measured level per platform, topic and slice."""
    return fb.curve_by_topic(read_feedback_series(spark, tables_dir))


POPULARITY_CURVE_BY_TOPIC_SQL = f"""
WITH l AS (
  SELECT {_PLATFORM_SQL} AS Platform, {_TOPIC_SQL} AS Topic,
    unnest(generate_series(1, 144)) AS slice,
    unnest([{", ".join(f"TS{i}" for i in range(1, 145))}]) AS level
  FROM feedback_series)
SELECT Platform, Topic, CAST(slice AS INTEGER) AS slice,
  count(*) FILTER (WHERE level IS NOT NULL AND level <> -1) AS n,
  avg(level) FILTER (WHERE level IS NOT NULL AND level <> -1) AS mean_level
FROM l GROUP BY ALL
"""


def time_to_half_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First slice at which a series reaches half its final level."""
    return fb.time_to_half(read_feedback_series(spark, tables_dir))


TIME_TO_HALF_FINAL_SQL = f"""
WITH s AS (SELECT FileName, IDLink, TS144 AS final,
  list_position([{", ".join(f"TS{i} IS NOT NULL AND 2 * TS{i} >= TS144" for i in range(1, 145))}], true) AS half_slice
  FROM feedback_series WHERE TS144 IS NOT NULL AND TS144 > 0)
SELECT FileName, IDLink, final, CAST(half_slice AS INTEGER) AS half_slice, CAST(20 * half_slice AS INTEGER) AS minutes FROM s
"""


def early_to_final_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of final popularity reached after one hour and after one day."""
    return fb.early_to_final_ratio(read_feedback_series(spark, tables_dir))


EARLY_TO_FINAL_RATIO_SQL = f"""
SELECT {_PLATFORM_SQL} AS Platform, {_TOPIC_SQL} AS Topic, count(*) AS n,
  avg((CASE WHEN TS3 = -1 THEN 0 ELSE TS3 END) / TS144) AS mean_hour_ratio,
  avg((CASE WHEN TS72 = -1 THEN 0 ELSE TS72 END) / TS144) AS mean_day_ratio
FROM feedback_series WHERE TS3 IS NOT NULL AND TS72 IS NOT NULL AND TS144 IS NOT NULL AND TS144 > 0
GROUP BY ALL
"""


def feedback_decreasing_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose level falls at some slice, with where and by how much it first falls."""
    return fb.first_drop(read_feedback_series(spark, tables_dir))


FEEDBACK_DECREASING_SERIES_SQL = f"""
WITH l AS (
  SELECT row_number() OVER () AS rid, FileName, IDLink,
    [{", ".join(f"TS{i}" for i in range(1, 145))}] AS lv FROM feedback_series),
u AS (SELECT rid, FileName, IDLink, unnest(generate_series(1, 144)) AS slice, unnest(lv) AS level FROM l),
m AS (SELECT *, max(level) FILTER (WHERE level IS NOT NULL AND level <> -1)
        OVER (PARTITION BY rid ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM u),
d AS (SELECT rid, FileName, IDLink, min(slice) AS first_drop_slice FROM m
      WHERE level IS NOT NULL AND level <> -1 AND level < prev_max GROUP BY ALL)
SELECT d.FileName, d.IDLink, CAST(d.first_drop_slice AS INTEGER) AS first_drop_slice, m.prev_max - m.level AS drop
FROM d JOIN m ON m.rid = d.rid AND m.slice = d.first_drop_slice
"""


def feedback_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose item is missing from the news items."""
    return fb.orphans(read_feedback_series(spark, tables_dir), read_news(spark, tables_dir))


FEEDBACK_ORPHANS_SQL = """
SELECT FileName, IDLink FROM feedback_series f
WHERE NOT EXISTS (SELECT 1 FROM news_items n WHERE n.IDLink = f.IDLink)
"""


def feedback_final_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose last level disagrees with the item's final popularity."""
    return fb.final_mismatch(read_feedback_series(spark, tables_dir), read_news(spark, tables_dir))


FEEDBACK_FINAL_MISMATCH_SQL = f"""
WITH n AS (SELECT IDLink, max(Facebook) AS Facebook, max(GooglePlus) AS GooglePlus, max(LinkedIn) AS LinkedIn
           FROM news_items GROUP BY IDLink),
j AS (SELECT f.FileName, f.IDLink, f.TS144 AS ts144,
        CASE {_PLATFORM_SQL} WHEN 'Facebook' THEN n.Facebook WHEN 'GooglePlus' THEN n.GooglePlus
          WHEN 'LinkedIn' THEN n.LinkedIn END AS news_final,
        {_PLATFORM_SQL} IN ('Facebook', 'GooglePlus', 'LinkedIn') AS known
      FROM feedback_series f JOIN n USING (IDLink))
SELECT FileName, IDLink, ts144, news_final FROM j
WHERE known AND news_final IS DISTINCT FROM -1 AND (ts144 IS NULL OR ts144 IS DISTINCT FROM news_final)
"""


def feedback_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News items per topic with a feedback series on each platform."""
    return fb.coverage(read_feedback_series(spark, tables_dir), read_news(spark, tables_dir))


FEEDBACK_COVERAGE_SQL = f"""
WITH items AS (SELECT DISTINCT lower(trim(Topic)) AS topic, IDLink FROM news_items WHERE Topic IS NOT NULL),
p AS (SELECT unnest(['Facebook', 'GooglePlus', 'LinkedIn']) AS platform),
s AS (SELECT DISTINCT IDLink, {_PLATFORM_SQL} AS platform FROM feedback_series)
SELECT topic, p.platform, count(*) AS n_items, count(s.IDLink) AS n_with_series,
  count(s.IDLink) / count(*) AS share
FROM items CROSS JOIN p LEFT JOIN s ON s.IDLink = items.IDLink AND s.platform = p.platform
GROUP BY ALL
"""


def feedback_news_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early means of each series beside its item's outlet, time and sentiment."""
    return fb.news_join(read_feedback_series(spark, tables_dir), read_news(spark, tables_dir))


FEEDBACK_NEWS_JOIN_SQL = f"""
SELECT {_PLATFORM_SQL} AS Platform, n.IDLink, n.Source, n.Topic, n.PublishDate, n.SentimentTitle,
  n.SentimentHeadline, {_mean_sql(3)} AS hour_mean, {_mean_sql(72)} AS day_mean, f.TS144 AS final
FROM feedback_series f JOIN news_items n ON n.IDLink = f.IDLink
"""


FEEDBACK_LONG_SQL = f"""
SELECT {_PLATFORM_SQL} AS Platform, {_TOPIC_SQL} AS Topic, IDLink,
  CAST(unnest(generate_series(1, 144)) AS INTEGER) AS slice,
  CAST(20 * unnest(generate_series(1, 144)) AS INTEGER) AS minutes,
  unnest([{", ".join(f"TS{i}" for i in range(1, 145))}]) AS level
FROM feedback_series
"""

FEEDBACK_INGEST_SQL = f"""
SELECT {_PLATFORM_SQL} AS Platform, lower({_TOPIC_SQL}) AS Topic, IDLink,
  [{", ".join(f"TS{i}" for i in range(1, 145))}] AS levels
FROM feedback_series
"""
