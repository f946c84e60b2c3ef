"""Reports over the news table: sentiment, popularity distributions and volume.

Each report is a function ``(spark, tables_dir) -> DataFrame``; ``*_SQL`` constants state
the same result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsfacets.operators import distribution as dist
from newsfacets.operators import sentiment as sent
from newsfacets.operators import volume as vol
from newsfacets.sources.tables import read_news

# DuckDB fragment: one row per news row and platform with its final popularity.
_PLATFORM_LONG_SQL = """
long AS (
  SELECT IDLink, Topic, Source, PublishDate, SentimentHeadline, 'Facebook' AS platform, Facebook AS value FROM news_items
  UNION ALL SELECT IDLink, Topic, Source, PublishDate, SentimentHeadline, 'GooglePlus', GooglePlus FROM news_items
  UNION ALL SELECT IDLink, Topic, Source, PublishDate, SentimentHeadline, 'LinkedIn', LinkedIn FROM news_items
)"""

_PEARSON_SQL = ("CASE WHEN count(*) >= 2 AND stddev_pop({x}) * stddev_pop({y}) > 0 "
                "THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END")


TOPIC_SENTIMENT_SQL = """
SELECT Topic,
  coalesce(sum(SentimentTitle), 0) + coalesce(sum(SentimentHeadline), 0) AS Total_Sum_Sentiment,
  CASE WHEN count(SentimentTitle) + count(SentimentHeadline) > 0 THEN
    (coalesce(sum(SentimentTitle), 0) + coalesce(sum(SentimentHeadline), 0))
    / (count(SentimentTitle) + count(SentimentHeadline)) END AS Avg_Sentiment
FROM news_items GROUP BY Topic
"""


def sentiment_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean title and headline sentiment per topic and publication hour."""
    return sent.sentiment_by_hour(read_news(spark, tables_dir))


SENTIMENT_BY_HOUR_SQL = """
SELECT Topic, CAST(hour(PublishDate) AS INTEGER) AS hour, count(*) AS n,
  avg(SentimentTitle) AS mean_title, avg(SentimentHeadline) AS mean_headline
FROM news_items WHERE PublishDate IS NOT NULL GROUP BY ALL
"""


def sentiment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and headline sentiment per topic in bins of width 0.1."""
    return sent.sentiment_histogram(read_news(spark, tables_dir))


SENTIMENT_HISTOGRAM_SQL = """
WITH s AS (
  SELECT 'Title' AS field, Topic, SentimentTitle AS score FROM news_items
  UNION ALL SELECT 'Headline', Topic, SentimentHeadline FROM news_items)
SELECT field, Topic, CAST(CASE WHEN score = 1.0 THEN 9 ELSE floor(score * 10) END AS INTEGER) AS bin,
  count(*) AS n
FROM s WHERE score IS NOT NULL GROUP BY ALL
"""


def sentiment_popularity_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of headline sentiment with log popularity per topic and platform."""
    return sent.sentiment_popularity_corr(read_news(spark, tables_dir))


SENTIMENT_POPULARITY_CORR_SQL = f"""
WITH {_PLATFORM_LONG_SQL}
SELECT Topic, platform, count(*) AS n, {_PEARSON_SQL.format(x='SentimentHeadline', y='ln(value)')} AS corr
FROM long WHERE SentimentHeadline IS NOT NULL AND value > 0 GROUP BY ALL
"""


def cross_platform_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of log final popularity between platform pairs per topic."""
    return sent.cross_platform_corr(read_news(spark, tables_dir))


CROSS_PLATFORM_CORR_SQL = f"""
WITH pairs AS (
  SELECT Topic, 'Facebook' AS platform_a, 'GooglePlus' AS platform_b, Facebook AS a, GooglePlus AS b FROM news_items
  UNION ALL SELECT Topic, 'Facebook', 'LinkedIn', Facebook, LinkedIn FROM news_items
  UNION ALL SELECT Topic, 'GooglePlus', 'LinkedIn', GooglePlus, LinkedIn FROM news_items)
SELECT Topic, platform_a, platform_b, count(*) AS n, {_PEARSON_SQL.format(x='ln(1 + a)', y='ln(1 + b)')} AS corr
FROM pairs WHERE a >= 0 AND b >= 0 GROUP BY ALL
"""


def positive_popularity_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item and platform with positive popularity, its log, hour and weekday."""
    return dist.positive_popularity_long(read_news(spark, tables_dir))


POSITIVE_POPULARITY_LONG_SQL = f"""
WITH {_PLATFORM_LONG_SQL}
SELECT IDLink, platform, value AS popularity, ln(value) AS log_popularity,
  CAST(hour(PublishDate) AS INTEGER) AS hour, CAST(isodow(PublishDate) AS INTEGER) AS weekday
FROM long WHERE value > 0
"""


def temporal_popularity_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of log popularity per platform by publication hour and weekday."""
    return dist.box_stats(read_news(spark, tables_dir))


TEMPORAL_POPULARITY_BOX_SQL = f"""
WITH {_PLATFORM_LONG_SQL},
ys AS (SELECT platform, PublishDate, ln(value) AS y FROM long
       WHERE PublishDate IS NOT NULL AND value > 0 AND ln(value) BETWEEN 0 AND 10),
b AS (
  SELECT platform, 'hour' AS "by", CAST(hour(PublishDate) AS INTEGER) AS bucket, lpad(CAST(hour(PublishDate) AS VARCHAR), 2, '0') AS label, y FROM ys
  UNION ALL
  SELECT platform, 'weekday', CAST(isodow(PublishDate) AS INTEGER), dayname(PublishDate), y FROM ys),
q AS (SELECT platform, "by", bucket, label, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
        quantile_cont(y, 0.75) AS q3 FROM b GROUP BY ALL)
SELECT q.platform, q."by", q.bucket, q.label, q.n,
  min(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1) AND y <= q3 + 1.5 * (q3 - q1)) AS whisker_lo,
  any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  max(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1) AND y <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN b USING (platform, "by", bucket) GROUP BY q.platform, q."by", q.bucket, q.label, q.n
"""


def popularity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items outside the box-plot fences of their platform and publication hour."""
    return dist.popularity_outliers(read_news(spark, tables_dir))


POPULARITY_OUTLIERS_SQL = f"""
WITH {_PLATFORM_LONG_SQL},
ys AS (SELECT IDLink, platform, CAST(hour(PublishDate) AS INTEGER) AS hour, ln(value) AS y FROM long
       WHERE PublishDate IS NOT NULL AND value > 0 AND ln(value) BETWEEN 0 AND 10),
q AS (SELECT platform, hour, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM ys GROUP BY ALL)
SELECT platform, hour, IDLink, y AS log_popularity FROM ys JOIN q USING (platform, hour)
WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)
"""


def mean_log_popularity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and geometric mean of popularity per platform and publication hour."""
    return dist.mean_log_popularity_by_hour(read_news(spark, tables_dir))


MEAN_LOG_POPULARITY_BY_HOUR_SQL = f"""
WITH {_PLATFORM_LONG_SQL},
ys AS (SELECT platform, CAST(hour(PublishDate) AS INTEGER) AS hour, ln(value) AS y FROM long
       WHERE PublishDate IS NOT NULL AND value > 0 AND ln(value) BETWEEN 0 AND 10)
SELECT platform, hour, count(*) AS n, avg(y) AS mean_log, exp(avg(y)) AS geo_mean FROM ys GROUP BY ALL
"""


def top_sources_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform, the 20 outlets with the highest mean final popularity."""
    return dist.top_sources_by_popularity(read_news(spark, tables_dir))


TOP_SOURCES_BY_POPULARITY_SQL = f"""
WITH {_PLATFORM_LONG_SQL},
s AS (SELECT platform, Source, count(*) AS n, avg(value) AS mean_popularity,
        quantile_cont(value, 0.5) AS median_popularity
      FROM long WHERE Source IS NOT NULL AND value >= 0 GROUP BY ALL HAVING count(*) >= 30),
r AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY mean_popularity DESC, Source) AS rank FROM s)
SELECT platform, CAST(rank AS INTEGER) AS rank, Source, n, mean_popularity, median_popularity FROM r WHERE rank <= 20
"""


def top_items_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most popular items per topic, month and platform."""
    return dist.top_items_by_month(read_news(spark, tables_dir))


def approx_popularity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive popularity."""
    return dist.approx_popularity_quantiles(read_news(spark, tables_dir))


def news_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per topic inside the collection window."""
    return vol.news_per_topic(read_news(spark, tables_dir))


NEWS_PER_TOPIC_SQL = """
SELECT Topic, count(*) AS nrNews FROM news_items
WHERE CAST(PublishDate AS DATE) BETWEEN DATE '2015-11-10' AND DATE '2016-07-07' GROUP BY Topic
"""


def news_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per topic and day inside the collection window."""
    return vol.news_per_topic_day(read_news(spark, tables_dir))


NEWS_VOLUME_DAILY_SQL = """
SELECT Topic, CAST(PublishDate AS DATE) AS Day, strftime(CAST(PublishDate AS DATE), '%m-%Y') AS month,
  count(*) AS nrNews
FROM news_items WHERE CAST(PublishDate AS DATE) BETWEEN DATE '2015-11-10' AND DATE '2016-07-07' GROUP BY ALL
"""


def news_volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locally weighted quadratic trend of daily volume per topic on an 80-point grid."""
    return vol.loess_trend(vol.news_per_topic_day(read_news(spark, tables_dir)))


def publication_volume_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per topic, publication weekday and hour."""
    return vol.publication_volume_by_hour_weekday(read_news(spark, tables_dir))


PUBLICATION_VOLUME_BY_HOUR_WEEKDAY_SQL = """
SELECT Topic, CAST(isodow(PublishDate) AS INTEGER) AS weekday, CAST(hour(PublishDate) AS INTEGER) AS hour,
  count(*) AS nrNews
FROM news_items WHERE PublishDate IS NOT NULL GROUP BY ALL
"""


def source_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, distinct topics and share of all items per outlet."""
    return vol.source_volume(read_news(spark, tables_dir))


SOURCE_VOLUME_SQL = """
SELECT Source, count(*) AS nrNews, count(DISTINCT Topic) AS n_topics,
  count(*) / (SELECT count(*) FROM news_items) AS share
FROM news_items GROUP BY Source
"""


def approx_daily_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an estimated number of distinct outlets per topic and day."""
    return vol.approx_daily_distinct_sources(read_news(spark, tables_dir))
