"""Distributions of final popularity: log-scale box statistics, outliers and top lists.

Box statistics use exact interpolated quantiles (``percentile``).  Its per-group state
is a map of distinct values to counts; with the log-scale limits [0, 10] a group holds
at most e^10 (about 22,026) distinct integer popularities, whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfacets.functions.text import word_tokens
from newsfacets.functions.timeparts import hour_of, weekday_name, weekday_no
from newsfacets.operators.common import (
    materialize_small, maybe_broadcast, spread, stack_columns, stage, top_k_per_group,
)
from newsfacets.sources.tables import PLATFORMS

LOG_LIMITS = (0.0, 10.0)
FENCE = 1.5
# Largest table of topic means (rows) broadcast to the word means.
BROADCAST_TOPICS = 200_000


def positive_popularity_long(news: DataFrame) -> DataFrame:
    """One row per news row and platform with popularity > 0: IDLink, platform, popularity,
    log_popularity, hour and weekday (1 = Monday; null when PublishDate is null)."""
    long = stack_columns(news, PLATFORMS, ["IDLink", "PublishDate"], "platform", "popularity") \
        .where(F.col("popularity") > 0)
    return long.select("IDLink", "platform", "popularity",
                       F.log(F.col("popularity")).alias("log_popularity"),
                       hour_of(F.col("PublishDate")).alias("hour"),
                       weekday_no(F.col("PublishDate")).alias("weekday"))


def log_popularity(news: DataFrame, limits: tuple[float, float] | None = LOG_LIMITS) -> DataFrame:
    """Rows with a publication time and positive popularity, y = ln(popularity), y within
    ``limits`` (None keeps all): IDLink, PublishDate, platform, y."""
    long = stack_columns(news.where(F.col("PublishDate").isNotNull()), PLATFORMS,
                         ["IDLink", "PublishDate"], "platform", "popularity") \
        .where(F.col("popularity") > 0) \
        .withColumn("y", F.log(F.col("popularity")))
    if limits is not None:
        long = long.where(F.col("y").between(limits[0], limits[1]))
    return long.select("IDLink", "PublishDate", "platform", "y")


def _with_buckets(ys: DataFrame, by: tuple[str, ...]) -> DataFrame:
    ts = F.col("PublishDate")
    options = {
        "hour": F.struct(F.lit("hour").alias("by"), hour_of(ts).alias("bucket"),
                         F.lpad(hour_of(ts).cast("string"), 2, "0").alias("label")),
        "weekday": F.struct(F.lit("weekday").alias("by"), weekday_no(ts).alias("bucket"),
                            weekday_name(ts).alias("label")),
    }
    return ys.select("IDLink", "platform", "y", F.inline(F.array(*[options[b] for b in by])))


def box_stats(news: DataFrame, by: tuple[str, ...] = ("hour", "weekday"),
              limits: tuple[float, float] | None = LOG_LIMITS) -> DataFrame:
    """Box-plot numbers of ln(popularity) per platform and hour / weekday bucket.

    q1, median, q3 interpolate at position (n-1)p; whiskers are the most extreme observed
    values inside q1 - 1.5 IQR .. q3 + 1.5 IQR; n_outliers counts values beyond them.
    The fences need the quartiles first, so the rows are read twice; the fence table has
    one row per (platform, by, bucket), at most 3 x (24 + 7) rows, and is broadcast.
    """
    rows = _with_buckets(log_popularity(news, limits), by)
    keys = ["platform", "by", "bucket"]
    quart = (rows.groupBy(*keys, "label")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile(F.col("y"), [0.25, 0.5, 0.75]).alias("__q")))
    quart = quart.select(*keys, "label", "n",
                         F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                         F.col("__q")[2].alias("q3"))
    fences = quart.select(*[F.col(k).alias("f_" + k) for k in keys],
                          (F.col("q1") - FENCE * (F.col("q3") - F.col("q1"))).alias("lo"),
                          (F.col("q3") + FENCE * (F.col("q3") - F.col("q1"))).alias("hi"))
    joined = rows.join(F.broadcast(fences), [rows[k] == fences["f_" + k] for k in keys])
    inside = (F.col("y") >= F.col("lo")) & (F.col("y") <= F.col("hi"))
    whiskers = (joined.groupBy(*keys)
                .agg(F.min(F.when(inside, F.col("y"))).alias("whisker_lo"),
                     F.max(F.when(inside, F.col("y"))).alias("whisker_hi"),
                     F.count(F.when(~inside, F.lit(1))).alias("n_outliers")))
    return (quart.join(whiskers, keys)
            .select("platform", "by", F.col("bucket").cast("int").alias("bucket"), "label", "n",
                    "whisker_lo", "q1", "median", "q3", "whisker_hi", "n_outliers"))


def popularity_outliers(news: DataFrame, limits: tuple[float, float] | None = LOG_LIMITS
                        ) -> DataFrame:
    """Rows whose ln(popularity) lies outside the 1.5 IQR fences of their platform and hour."""
    rows = log_popularity(news, limits).withColumn("hour", hour_of(F.col("PublishDate")))
    quart = (rows.groupBy(F.col("platform").alias("q_platform"), F.col("hour").alias("q_hour"))
             .agg(F.percentile(F.col("y"), [0.25, 0.75]).alias("__q")))
    fences = quart.select("q_platform", "q_hour",
                          (F.col("__q")[0] - FENCE * (F.col("__q")[1] - F.col("__q")[0])).alias("lo"),
                          (F.col("__q")[1] + FENCE * (F.col("__q")[1] - F.col("__q")[0])).alias("hi"))
    joined = rows.join(F.broadcast(fences), (rows.platform == fences.q_platform)
                       & (rows.hour == fences.q_hour))
    return (joined.where((F.col("y") < F.col("lo")) | (F.col("y") > F.col("hi")))
            .select("platform", "hour", "IDLink", F.col("y").alias("log_popularity")))


def mean_log_popularity_by_hour(news: DataFrame,
                                limits: tuple[float, float] | None = LOG_LIMITS) -> DataFrame:
    """Per platform and hour: n, mean of ln(popularity) and the geometric mean e^mean."""
    rows = log_popularity(news, limits)
    return (rows.groupBy("platform", hour_of(F.col("PublishDate")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_log"))
            .withColumn("geo_mean", F.exp(F.col("mean_log"))))


def top_sources_by_popularity(news: DataFrame, k: int = 20, min_rows: int = 30) -> DataFrame:
    """Per platform, the k outlets with the highest mean measured popularity (value >= 0),
    among outlets with at least ``min_rows`` such rows; median interpolated exactly."""
    long = stack_columns(news.where(F.col("Source").isNotNull()), PLATFORMS, ["Source"],
                         "platform", "value").where(F.col("value") >= 0)
    per_source = (long.groupBy("platform", "Source")
                  .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_popularity"))
                  .where(F.col("n") >= min_rows))
    ranked = stage(top_k_per_group(per_source, ["platform"],
                                   [F.desc("mean_popularity"), F.asc("Source")], k), "top_sources")
    # Only the listed outlets, k per platform, keep their values for an exact median.
    medians = (long.join(F.broadcast(ranked.select("platform", "Source")), ["platform", "Source"])
               .groupBy("platform", "Source").agg(F.percentile(F.col("value"), 0.5).alias("median_popularity")))
    return ranked.join(medians, ["platform", "Source"]).select("platform", F.col("rank").cast("int").alias("rank"), "Source", "n",
                         "mean_popularity", "median_popularity")


def top_items_by_month(news: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular items per Topic, month of first publication and platform.

    An item's popularity is its largest value over its dated rows; its month and Topic come
    from its earliest dated row (among rows tied at that time, a non-null Topic first, then
    the smallest).  One aggregation per item, then a bounded top-k.
    """
    first = F.struct("PublishDate", F.col("Topic").isNull().alias("no_topic"), "Topic")
    items = (news.where(F.col("PublishDate").isNotNull())
             .groupBy("IDLink")
             .agg(*[F.max(p).alias(p) for p in PLATFORMS],
                  F.min(first).alias("__first")))
    items = items.select("IDLink", *PLATFORMS,
                         F.col("__first.Topic").alias("Topic"),
                         F.date_format(F.col("__first.PublishDate"), "yyyy-MM").alias("month"))
    long = stack_columns(items, PLATFORMS, ["IDLink", "Topic", "month"], "platform", "popularity") \
        .where(F.col("popularity") > 0)
    ranked = top_k_per_group(long, ["Topic", "month", "platform"],
                             [F.desc("popularity"), F.asc("IDLink")], k)
    return ranked.select("Topic", "month", "platform", F.col("rank").cast("int").alias("rank"),
                         "IDLink", "popularity")


def approx_popularity_quantiles(news: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentiles of positive popularity per platform and Topic.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy).
    """
    long = stack_columns(news, PLATFORMS, ["Topic"], "platform", "value").where(F.col("value") > 0)
    agg = (long.groupBy("platform", "Topic")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("__p")))
    return agg.select("platform", "Topic", "n", F.col("__p")[0].alias("p50"),
                      F.col("__p")[1].alias("p90"), F.col("__p")[2].alias("p99"))


def word_popularity(news: DataFrame) -> DataFrame:
    """Mean log popularity of the items whose title holds a word, beside their topic's mean.

    Per platform and non-null Topic, over rows with a title and a value above 0 there; a
    word repeated in a title counts once.  All platforms are averaged in one pass.
    """
    rows = (spread(news.where(F.col("Topic").isNotNull() & F.col("Title").isNotNull()).select("Topic", "Title", *PLATFORMS))
            .select(F.col("Topic").alias("topic"), F.array_distinct(word_tokens(F.col("Title"))).alias("words"),
                    *[F.when(F.col(p) > 0, F.log(F.col(p))).alias(p) for p in PLATFORMS]))

    def means(df: DataFrame, by: list[str], mean: str) -> DataFrame:
        per_platform = df.groupBy(*by).agg(*[
            F.struct(F.lit(p).alias("platform"), F.count(p).alias("n_items"), F.avg(p).alias(mean)).alias(p)
            for p in PLATFORMS])
        return per_platform.select(*by, F.inline(F.array(*PLATFORMS))).where(F.col("n_items") > 0)

    topics = means(rows, ["topic"], "topic_mean_log_popularity").drop("n_items")
    # A plain explode would make Spark clean each title once more, to leave out those without words.
    words = means(rows.select("topic", F.explode_outer("words").alias("word"), *PLATFORMS), ["topic", "word"],
                  "mean_log_popularity").where(F.col("word").isNotNull())
    return (words.join(maybe_broadcast(*materialize_small(topics, BROADCAST_TOPICS)), ["platform", "topic"])
            .select("platform", "topic", "word", "n_items", "mean_log_popularity", "topic_mean_log_popularity"))
