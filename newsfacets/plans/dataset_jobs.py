"""Jobs that build tables for models and reports out of the whole history of the news.

Each job takes ``(spark, tables_dir, out_dir=None)``, writes its table and returns it as written;
``*_SQL`` constants state the same result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from newsfacets.operators.attention import attention_calendar
from newsfacets.operators.events import topic_events
from newsfacets.operators.features import popularity_features
from newsfacets.operators.reach import add_summaries, outlet_reach, read_summaries
from newsfacets.operators.search import search, write_index
from newsfacets.operators.totals import DIMENSIONS, news_totals
from newsfacets.operators.word_sets import topic_word_rules
from newsfacets.plans.outputs import out_folder, removes_staged, write_parquet
from newsfacets.sources.tables import PLATFORMS, SLICE_COLUMNS, read_feedback_series, read_news, read_stop_words


@removes_staged
def popularity_feature_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table for popularity models: what is known of each item at publication,
    beside its final popularity on each platform."""
    out = out_folder(spark, "popularity_feature_job", out_dir)
    return write_parquet(popularity_features(read_news(spark, tables_dir)), f"{out}/features")


POPULARITY_FEATURES_SQL = f"""
WITH news AS (
  SELECT *, CASE WHEN Topic IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY Topic ORDER BY PublishDate
      RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS topic_items_24h
  FROM news_items WHERE PublishDate IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT *, '{p}' AS platform, {p} AS value FROM news WHERE {p} >= 0" for p in PLATFORMS)})
SELECT IDLink, platform, CAST(hour(PublishDate) AS INTEGER) AS hour, CAST(isodow(PublishDate) AS INTEGER) AS weekday,
  CAST(coalesce(len(regexp_extract_all(Title, '[^ \\t\\n\\x0B\\f\\r]+')), 0) AS INTEGER) AS title_words,
  CAST(coalesce(len(regexp_extract_all(Headline, '[^ \\t\\n\\x0B\\f\\r]+')), 0) AS INTEGER) AS headline_words,
  SentimentTitle, SentimentHeadline,
  CASE WHEN Source IS NULL THEN 0 ELSE count(*) OVER final END AS outlet_items,
  CASE WHEN Source IS NOT NULL THEN avg(ln(1 + value)) OVER final END AS outlet_mean_log,
  topic_items_24h, ln(1 + value) AS target
FROM long
WINDOW final AS (PARTITION BY Source, platform ORDER BY PublishDate
  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 48 HOURS PRECEDING)
"""


@removes_staged
def topic_event_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each topic's five most unusual days and the five title words that set each apart."""
    out = out_folder(spark, "topic_event_job", out_dir)
    return write_parquet(topic_events(read_news(spark, tables_dir), read_stop_words(spark, tables_dir)), f"{out}/events")


TOPIC_EVENTS_SQL = """
WITH news AS (
  SELECT row_number() OVER () AS r, lower(trim(Topic, ' ')) AS topic, CAST(PublishDate AS DATE) AS day, Title
  FROM news_items WHERE Topic IS NOT NULL AND CAST(PublishDate AS DATE) BETWEEN '2015-11-10' AND '2016-07-07'),
daily AS (SELECT topic, day, count(*) AS n_items FROM news GROUP BY ALL),
based AS (
  SELECT d.topic, d.day, d.n_items, (SELECT coalesce(sum(b.n_items), 0) FROM daily b
    WHERE b.topic = d.topic AND b.day BETWEEN d.day - 28 AND d.day - 1) AS n_before
  FROM daily d WHERE d.day >= '2015-12-08'),
days AS (
  SELECT *, n_before / 28.0::DOUBLE AS base, (n_items - n_before / 28.0::DOUBLE) / sqrt(n_before / 28.0::DOUBLE) AS excess
  FROM based WHERE n_before > 0),
events AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY excess DESC, day) AS event_rank FROM days WHERE excess > 0
  QUALIFY event_rank <= 5),
words AS (
  SELECT DISTINCT r, topic, day, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(Title, '[''’]s|-', ' ', 'g'),
    '[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g')), '[a-z0-9_]+')) AS word
  FROM news),
counted AS (
  SELECT e.*, w.word, count(*) FILTER (w.day = e.day) AS day_count, count(*) FILTER (w.day < e.day) AS before_count
  FROM events e JOIN words w ON w.topic = e.topic AND w.day BETWEEN e.day - 28 AND e.day
  WHERE w.word NOT IN (SELECT word FROM stop_words) GROUP BY ALL HAVING day_count > 0)
SELECT topic, CAST(event_rank AS INTEGER) AS event_rank, day, n_items, base, excess, CAST(row_number() OVER (
    PARTITION BY topic, event_rank ORDER BY day_count * n_before - n_items * before_count DESC, word) AS INTEGER) AS word_rank,
  word, day_count, day_count - n_items * before_count / n_before::DOUBLE AS surplus
FROM counted QUALIFY word_rank <= 5
"""


@removes_staged
def attention_calendar_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write how much popularity each topic gained on each platform in every hour of the calendar."""
    out = out_folder(spark, "attention_calendar_job", out_dir)
    hours = attention_calendar(read_feedback_series(spark, tables_dir), read_news(spark, tables_dir))
    return write_parquet(hours, f"{out}/hours")


ATTENTION_CALENDAR_SQL = f"""
WITH starts AS (SELECT IDLink, min(PublishDate) AS start FROM news_items WHERE PublishDate IS NOT NULL GROUP BY IDLink),
cells AS (
  SELECT r, FileName, IDLink, unnest(generate_series(1, 144)) AS i, unnest(levels) AS stored
  FROM (SELECT row_number() OVER () AS r, FileName, IDLink, [{", ".join(SLICE_COLUMNS)}] AS levels FROM feedback_series)),
filled AS (
  SELECT *, coalesce(last_value(CASE WHEN stored = -1 THEN 0 ELSE stored END IGNORE NULLS)
    OVER (PARTITION BY r ORDER BY i), 0) AS level FROM cells),
gains AS (SELECT *, level - coalesce(lag(level) OVER (PARTITION BY r ORDER BY i), 0) AS gain FROM filled)
SELECT split_part(FileName, '_', 1) AS Platform, regexp_extract(FileName, '^[^_]*_(.*)[.]csv$', 1) AS Topic,
  CAST(date_trunc('hour', start + (i - 1) * INTERVAL 20 MINUTE) AS TIMESTAMP) AS hour_start,
  count(DISTINCT r) AS n_series, CAST(sum(gain) AS BIGINT) AS gained
FROM gains JOIN starts USING (IDLink) GROUP BY ALL
"""


@removes_staged
def word_set_rules_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write which words stand together in each topic's headlines, three or more at a time, and how
    strongly the others of a set call for each of its words."""
    out = out_folder(spark, "word_set_rules_job", out_dir)
    return write_parquet(topic_word_rules(read_news(spark, tables_dir), read_stop_words(spark, tables_dir)), f"{out}/rules")


@removes_staged
def news_totals_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one report of news totals from the whole collection down to each outlet's month on a topic."""
    out = out_folder(spark, "news_totals_job", out_dir)
    return write_parquet(news_totals(read_news(spark, tables_dir)), f"{out}/totals")


def _level_sql(dimensions: tuple[str, ...]) -> str:
    columns = ", ".join(d if d in dimensions else f"CAST(NULL AS VARCHAR) AS {d}" for d in DIMENSIONS)
    return f"""
SELECT '{"+".join(dimensions) or "all"}' AS level, {columns}, count(*) AS n_items, count(DISTINCT IDLink) AS n_links,
  avg(SentimentHeadline) AS mean_sentiment, CAST(sum(popularity) AS BIGINT) AS popularity
FROM news {"GROUP BY " + ", ".join(dimensions) if dimensions else "HAVING count(*) > 0"}"""


NEWS_TOTALS_SQL = """
WITH news AS (
  SELECT Topic AS topic, strftime(PublishDate, '%Y-%m') AS month, Source AS outlet, IDLink, SentimentHeadline,
    greatest(coalesce(Facebook, 0), 0) + greatest(coalesce(GooglePlus, 0), 0) + greatest(coalesce(LinkedIn, 0), 0) AS popularity
  FROM news_items)
""" + " UNION ALL ".join(_level_sql(d) for n in range(4) for d in combinations(DIMENSIONS, n))


@removes_staged
def outlet_reach_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the summaries of days that have none, and write, from the summaries alone, each topic's
    outlets and popularity over the four weeks up to each day."""
    out = out_folder(spark, "outlet_reach_job", out_dir)
    add_summaries(read_news(spark, tables_dir), f"{out}/summaries")
    return write_parquet(outlet_reach(read_summaries(spark, f"{out}/summaries")), f"{out}/reach")


@removes_staged
def headline_search_job(spark: SparkSession, tables_dir: str, texts: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write a word index of the headlines, and the ten best items for each ``search_text`` of ``texts``."""
    out = out_folder(spark, "headline_search_job", out_dir)
    write_index(read_news(spark, tables_dir), f"{out}/index")
    return write_parquet(search(spark, f"{out}/index", texts), f"{out}/answers")
