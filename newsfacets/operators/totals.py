"""News totals at every level of detail in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfacets.operators.common import spread
from newsfacets.sources.tables import PLATFORMS

DIMENSIONS = ["topic", "month", "outlet"]


def news_totals(news: DataFrame) -> DataFrame:
    """Items, distinct links, mean headline sentiment and popularity per combination of topic, month
    and outlet, of any two, of one, and of all news.

    ``level`` names the dimensions of a row, such as ``topic+outlet``, or is ``all``.  The others are
    null; a null within the level is a missing value, which has totals of its own.
    """
    popularity = sum((F.greatest(F.coalesce(p, F.lit(0)), F.lit(0)) for p in PLATFORMS), F.lit(0))
    rows = spread(news.select(F.col("Topic").alias("topic"), F.date_format("PublishDate", "yyyy-MM").alias("month"),
                              F.col("Source").alias("outlet"), "IDLink", "SentimentHeadline", popularity.alias("popularity")))
    named = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    return (rows.cube(*DIMENSIONS)
            .agg(named.alias("level"), F.count(F.lit(1)).alias("n_items"), F.count_distinct("IDLink").alias("n_links"),
                 F.mean("SentimentHeadline").alias("mean_sentiment"), F.sum("popularity").alias("popularity"))
            .select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *DIMENSIONS,
                    "n_items", "n_links", "mean_sentiment", "popularity"))
