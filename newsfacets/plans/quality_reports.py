"""Data-quality reports over the news table.

Each report is a function ``(spark, tables_dir) -> DataFrame``; ``*_SQL`` constants state
the same result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsfacets.operators import quality
from newsfacets.sources.tables import read_news

_ALL = ("IDLink, Title, Headline, Source, Topic, PublishDate, SentimentTitle, SentimentHeadline, "
        "Facebook, GooglePlus, LinkedIn")


def news_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News rows delivered more than once, with the number of copies."""
    return quality.exact_repeats(read_news(spark, tables_dir))


NEWS_EXACT_REPEATS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM news_items GROUP BY ALL HAVING count(*) >= 2"


def news_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers whose rows differ, with the columns on which they differ."""
    return quality.id_conflicts(read_news(spark, tables_dir))


_COLS = ["Title", "Headline", "Source", "Topic", "PublishDate", "SentimentTitle",
         "SentimentHeadline", "Facebook", "GooglePlus", "LinkedIn"]
NEWS_ID_CONFLICTS_SQL = f"""
WITH d AS (SELECT {_ALL}, count(*) AS copies FROM news_items GROUP BY ALL),
g AS (SELECT IDLink, sum(copies) AS n_rows, count(*) AS n_distinct,
  {", ".join(f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_{c}" for c in _COLS)}
  FROM d GROUP BY IDLink HAVING count(*) > 1)
SELECT IDLink, CAST(n_rows AS BIGINT) AS n_rows, n_distinct,
  list_filter([{", ".join(f"CASE WHEN n_{c} > 1 THEN '{c}' END" for c in _COLS)}], lambda x: x IS NOT NULL) AS columns
FROM g
"""


NEWS_DEDUP_SQL = f"SELECT DISTINCT {_ALL} FROM news_items"


NEWS_INVALID_ROWS_SQL = """
WITH c AS (
  SELECT IDLink, 'PublishDate null' AS check_name, PublishDate IS NULL AS failed FROM news_items
  UNION ALL SELECT IDLink, 'PublishDate outside window',
    PublishDate IS NOT NULL AND (CAST(PublishDate AS DATE) < DATE '2015-11-10' OR CAST(PublishDate AS DATE) > DATE '2016-07-07') FROM news_items
  UNION ALL SELECT IDLink, 'Topic null', Topic IS NULL FROM news_items
  UNION ALL SELECT IDLink, 'Topic not canonical', Topic IS NOT NULL AND Topic NOT IN ('economy', 'candidate', 'software', 'ceasefire') FROM news_items
  UNION ALL SELECT IDLink, 'Title missing', Title IS NULL OR Title = '' FROM news_items
  UNION ALL SELECT IDLink, 'Headline missing', Headline IS NULL OR Headline = '' FROM news_items
  UNION ALL SELECT IDLink, 'Sentiment missing', SentimentTitle IS NULL OR SentimentHeadline IS NULL FROM news_items
  UNION ALL SELECT IDLink, 'Popularity below -1', Facebook < -1 OR GooglePlus < -1 OR LinkedIn < -1 FROM news_items)
SELECT IDLink, check_name AS "check" FROM c WHERE failed
"""


def news_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: rows, nulls, distinct values and range."""
    return quality.column_profile(read_news(spark, tables_dir))


NEWS_INGEST_SQL = f"SELECT {_ALL} FROM news_items WHERE PublishDate IS NOT NULL AND Topic IS NOT NULL"

# CSV round trip: every row comes back, an empty string as null.
NEWS_CSV_ROUNDTRIP_SQL = """
SELECT IDLink, nullif(Title, '') AS Title, nullif(Headline, '') AS Headline, nullif(Source, '') AS Source,
  nullif(Topic, '') AS Topic, PublishDate, SentimentTitle, SentimentHeadline, Facebook, GooglePlus, LinkedIn
FROM news_items
"""

NEWS_VOLUME_BY_DAY_SQL = """
SELECT Topic, CAST(PublishDate AS DATE) AS Day, count(*) AS nrNews
FROM news_items WHERE CAST(PublishDate AS DATE) BETWEEN DATE '2015-11-10' AND DATE '2016-07-07' GROUP BY ALL
"""

# Top items: an item's month and Topic come from its earliest dated row (among rows tied
# at that time, a non-null Topic first, then the smallest).
TOP_ITEMS_BY_MONTH_SQL = """
WITH items AS (
  SELECT IDLink, max(Facebook) AS Facebook, max(GooglePlus) AS GooglePlus, max(LinkedIn) AS LinkedIn,
    min(PublishDate) AS first_date,
    min({'d': PublishDate, 'n': Topic IS NULL, 't': Topic}) AS first
  FROM news_items WHERE PublishDate IS NOT NULL GROUP BY IDLink),
long AS (
  SELECT IDLink, first.t AS Topic, strftime(first_date, '%Y-%m') AS month, 'Facebook' AS platform, Facebook AS popularity FROM items
  UNION ALL SELECT IDLink, first.t, strftime(first_date, '%Y-%m'), 'GooglePlus', GooglePlus FROM items
  UNION ALL SELECT IDLink, first.t, strftime(first_date, '%Y-%m'), 'LinkedIn', LinkedIn FROM items),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Topic, month, platform ORDER BY popularity DESC, IDLink) AS rank
           FROM long WHERE popularity > 0)
SELECT Topic, month, platform, CAST(rank AS INTEGER) AS rank, IDLink, popularity FROM ranked WHERE rank <= 10
"""
