"""Sentiment summaries per topic, hour and bin, and correlations with popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfacets.functions.timeparts import hour_of
from newsfacets.operators.common import pearson, stack_columns
from newsfacets.sources.tables import PLATFORMS

# (field, score column) of the two precomputed sentiment scores.
SCORE_FIELDS = {"Title": "SentimentTitle", "Headline": "SentimentHeadline"}


def topic_sentiment(news: DataFrame) -> DataFrame:
    """Per Topic as stored: title and headline scores pooled.

    Total_Sum_Sentiment = sum of non-null title scores + sum of non-null headline scores;
    Avg_Sentiment = that sum / number of non-null scores (null when there is none).
    """
    agg = news.groupBy("Topic").agg(
        (F.coalesce(F.sum("SentimentTitle"), F.lit(0.0))
         + F.coalesce(F.sum("SentimentHeadline"), F.lit(0.0))).alias("Total_Sum_Sentiment"),
        (F.count("SentimentTitle") + F.count("SentimentHeadline")).alias("__n"))
    return agg.select("Topic", "Total_Sum_Sentiment",
                      F.try_divide(F.col("Total_Sum_Sentiment"), F.col("__n")).alias("Avg_Sentiment"))


def sentiment_by_hour(news: DataFrame) -> DataFrame:
    """Per Topic and publication hour: rows and mean title / headline sentiment."""
    return (news.where(F.col("PublishDate").isNotNull())
            .groupBy("Topic", hour_of(F.col("PublishDate")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("SentimentTitle").alias("mean_title"),
                 F.avg("SentimentHeadline").alias("mean_headline")))


def sentiment_histogram(news: DataFrame, width_per_unit: int = 10) -> DataFrame:
    """Scores per field and Topic in bins of 1/width_per_unit: bin = floor(score * width).

    A score of exactly 1.0 is put in the last bin below it, so the closed range [-1, 1]
    fills bins -10..9.
    """
    long = stack_columns(news, list(SCORE_FIELDS.values()), ["Topic"], "__col", "score") \
        .where(F.col("score").isNotNull())
    field = F.when(F.col("__col") == "SentimentTitle", F.lit("Title")).otherwise(F.lit("Headline"))
    binned = F.when(F.col("score") == 1.0, F.lit(width_per_unit - 1)) \
        .otherwise(F.floor(F.col("score") * width_per_unit)).cast("int")
    return (long.groupBy(field.alias("field"), "Topic", binned.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def sentiment_popularity_corr(news: DataFrame) -> DataFrame:
    """Pearson correlation of headline sentiment with ln(popularity) per Topic and platform,
    over rows with a sentiment and a positive popularity."""
    long = stack_columns(news, PLATFORMS, ["Topic", "SentimentHeadline"], "platform", "value") \
        .where(F.col("SentimentHeadline").isNotNull() & (F.col("value") > 0))
    return (long.groupBy("Topic", "platform")
            .agg(F.count(F.lit(1)).alias("n"),
                 pearson(F.col("SentimentHeadline"), F.log(F.col("value"))).alias("corr")))


def cross_platform_corr(news: DataFrame) -> DataFrame:
    """Pearson correlation of ln(1 + a) with ln(1 + b) for each platform pair per Topic,
    over rows where both are measured (>= 0)."""
    pairs = [(a, b) for i, a in enumerate(PLATFORMS) for b in PLATFORMS[i + 1:]]
    entries = F.array(*[
        F.struct(F.lit(a).alias("platform_a"), F.lit(b).alias("platform_b"),
                 F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])
    long = news.select("Topic", F.inline(entries)).where((F.col("a") >= 0) & (F.col("b") >= 0))
    return (long.groupBy("Topic", "platform_a", "platform_b")
            .agg(F.count(F.lit(1)).alias("n"),
                 pearson(F.log1p(F.col("a")), F.log1p(F.col("b"))).alias("corr")))
