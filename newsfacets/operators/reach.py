"""Outlets and popularity over any range of days, from small daily summaries.

A summary holds two sketches: one of the set of outlets and one of the distribution of
popularity.  Sketches of several days can be merged, which distinct counts and percentiles
cannot, so a range of days is answered without going back to the news.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.operators.common import spread
from newsfacets.operators.events import plain_topic
from newsfacets.operators.volume import WINDOW_FIRST_DAY, WINDOW_LAST_DAY
from newsfacets.sources.tables import PLATFORMS

RANGE_DAYS = 28
# Base-2 log of the buckets of an outlet sketch: a standard error of 0.8%.
OUTLET_BUCKETS_LOG = 14
# Values a popularity sketch keeps per level: ranks are right to about 0.4% of the items.
VALUES_KEPT = 800
SUMMARY = "platform string, topic string, n_items bigint, outlets binary, popularity binary, day date"


def daily_summaries(news: DataFrame, first_day: dt.date = WINDOW_FIRST_DAY, last_day: dt.date = WINDOW_LAST_DAY) -> DataFrame:
    """One summary per platform, topic and day with items of a popularity above 0 there."""
    day = F.to_date("PublishDate")
    rows = spread(news.where(F.col("Topic").isNotNull() & day.between(F.lit(first_day), F.lit(last_day)))
                  .select(plain_topic().alias("topic"), day.alias("day"), "Source", *PLATFORMS))
    values = F.array(*[F.struct(F.lit(p).alias("platform"), F.col(p).alias("value")) for p in PLATFORMS])
    return (rows.select("topic", "day", "Source", F.inline(values)).where("value > 0").groupBy("platform", "topic", "day")
            .agg(F.count(F.lit(1)).alias("n_items"), F.hll_sketch_agg("Source", F.lit(OUTLET_BUCKETS_LOG)).alias("outlets"),
                 F.kll_sketch_agg_bigint("value", F.lit(VALUES_KEPT)).alias("popularity")))


def read_summaries(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored summaries, or None before any were written."""
    try:
        return spark.read.schema(SUMMARY).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_summaries(news: DataFrame, path: str) -> None:
    """Store the summaries of the days that have none yet; those stored before stay as they are.

    Give it whole days: rows that come for a stored day are not added to its summary."""
    stored = read_summaries(news.sparkSession, path)
    if stored is not None:
        # One row per day of the collection at most.
        days = stored.select(F.col("day").alias("stored_day")).distinct()
        news = news.join(F.broadcast(days), F.to_date("PublishDate") == F.col("stored_day"), "left_anti")
    daily_summaries(news).repartition("day").write.mode("append").partitionBy("day").parquet(path)


def outlet_reach(summaries: DataFrame, days: int = RANGE_DAYS, last_day: dt.date = WINDOW_LAST_DAY) -> DataFrame:
    """Per platform, topic and day: the items of the ``days`` days up to it, an estimate of their
    distinct outlets, and the median and 90th percentile of their popularity."""
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), F.lit(last_day)))
    quantile = lambda share: F.kll_sketch_get_quantile_bigint("popularity", F.lit(share))
    return (summaries.select("platform", "topic", F.explode(ends).alias("day"), "n_items", "outlets", "popularity")
            .groupBy("platform", "topic", "day")
            .agg(F.sum("n_items").alias("n_items"), F.hll_union_agg("outlets").alias("outlets"),
                 F.kll_merge_agg_bigint("popularity").alias("popularity"))
            .select("platform", "topic", "day", "n_items", F.hll_sketch_estimate("outlets").cast("double").alias("outlets_est"),
                    quantile(0.5).alias("p50"), quantile(0.9).alias("p90")))
