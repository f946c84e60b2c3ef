"""Feedback series: early means, curves, growth milestones and consistency checks.

A series is one row of 144 slice levels.  Per-row measures are array expressions over
the slice columns (no explode); per-slice summaries explode to (row, slice) inside the
scan stage and aggregate with a map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfacets.functions.feedback import levels, mean_first_slices, platform_of, topic_of
from newsfacets.operators.common import HOT_KEY_ROWS, skew_join, stack_columns
from newsfacets.sources.tables import N_SLICES, PLATFORMS, SLICE_MINUTES

HOUR_SLICES = 3
DAY_SLICES = 72


def with_keys(feedback: DataFrame, lower_topic: bool = False) -> DataFrame:
    """Add Platform and Topic taken from FileName (Topic lower-cased on request)."""
    topic = topic_of(F.col("FileName"))
    return feedback.withColumn("Platform", platform_of(F.col("FileName"))) \
        .withColumn("Topic", F.lower(topic) if lower_topic else topic)


def early_means(feedback: DataFrame, hour_slices: int = HOUR_SLICES,
                day_slices: int = DAY_SLICES) -> DataFrame:
    """Per series (repeats kept): Platform, Topic, IDLink, hour_mean and day_mean."""
    return with_keys(feedback).select(
        "Platform", "Topic", "IDLink",
        mean_first_slices(hour_slices).alias("hour_mean"),
        mean_first_slices(day_slices).alias("day_mean"))


def typed_series(feedback: DataFrame) -> DataFrame:
    """Platform, Topic (lower case, as in the news table), IDLink and the 144 levels as an array."""
    return with_keys(feedback, lower_topic=True).select(
        "Platform", "Topic", "IDLink", levels().alias("levels"))


def long_series(feedback: DataFrame) -> DataFrame:
    """One row per series and slice: Platform, Topic, IDLink, slice, minutes, level."""
    keyed = with_keys(feedback).select("Platform", "Topic", "IDLink", levels().alias("__lv"))
    return keyed.select("Platform", "Topic", "IDLink", F.posexplode("__lv").alias("__pos", "level")) \
        .select("Platform", "Topic", "IDLink", (F.col("__pos") + 1).cast("int").alias("slice"),
                ((F.col("__pos") + 1) * SLICE_MINUTES).cast("int").alias("minutes"), "level")


def _valid(level: Column) -> Column:
    return level.isNotNull() & (level != -1)


def curve_by_topic(feedback: DataFrame) -> DataFrame:
    """Per Platform, Topic and slice: measured levels (not -1, not null) and their mean."""
    long = long_series(feedback)
    ok = _valid(F.col("level"))
    return (long.groupBy("Platform", "Topic", "slice")
            .agg(F.count(F.when(ok, F.lit(1))).alias("n"),
                 F.avg(F.when(ok, F.col("level"))).alias("mean_level")))


def time_to_half(feedback: DataFrame) -> DataFrame:
    """First slice whose level reaches half the final level TS144 (series with TS144 > 0)."""
    final = F.col(f"TS{N_SLICES}")
    reached = F.transform(levels(), lambda x: x.isNotNull() & (x * 2 >= final))
    half = F.array_position(reached, True).cast("int")
    return (feedback.where(final.isNotNull() & (final > 0))
            .select("FileName", "IDLink", final.alias("final"), half.alias("half_slice"))
            .withColumn("minutes", (F.col("half_slice") * SLICE_MINUTES).cast("int")))


def early_to_final_ratio(feedback: DataFrame, hour_slice: int = HOUR_SLICES,
                         day_slice: int = DAY_SLICES) -> DataFrame:
    """Mean of TS3 / TS144 and TS72 / TS144 per Platform and Topic (-1 read as 0)."""
    final = F.col(f"TS{N_SLICES}")
    h, d = F.col(f"TS{hour_slice}"), F.col(f"TS{day_slice}")
    zero = lambda c: F.when(c == -1, F.lit(0)).otherwise(c)
    rows = with_keys(feedback).where(h.isNotNull() & d.isNotNull() & final.isNotNull() & (final > 0))
    return (rows.groupBy("Platform", "Topic")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(zero(h) / final).alias("mean_hour_ratio"),
                 F.avg(zero(d) / final).alias("mean_day_ratio")))


def first_drop(feedback: DataFrame) -> DataFrame:
    """Series whose measured level falls below an earlier measured maximum: the first such
    slice and the size of the fall.  One fold over the level array per row."""
    init = F.struct(F.lit(0).alias("i"), F.lit(None).cast("long").alias("mx"),
                    F.lit(None).cast("int").alias("slice"), F.lit(None).cast("long").alias("drop"))

    def step(acc, x):
        i = acc["i"] + 1
        measured = x.isNotNull() & (x != -1)
        falls = measured & acc["mx"].isNotNull() & (x < acc["mx"]) & acc["slice"].isNull()
        mx = F.when(measured & (acc["mx"].isNull() | (x > acc["mx"])), x).otherwise(acc["mx"])
        return F.struct(i.alias("i"), mx.alias("mx"),
                        F.when(falls, i).otherwise(acc["slice"]).alias("slice"),
                        F.when(falls, acc["mx"] - x).otherwise(acc["drop"]).alias("drop"))

    folded = F.aggregate(levels(), init, step)
    return (feedback.select("FileName", "IDLink", folded.alias("__f"))
            .where(F.col("__f.slice").isNotNull())
            .select("FileName", "IDLink", F.col("__f.slice").cast("int").alias("first_drop_slice"),
                    F.col("__f.drop").alias("drop")))


def orphans(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Series (repeats kept) whose IDLink matches no news item: FileName, IDLink."""
    ids = news.select("IDLink").where(F.col("IDLink").isNotNull()).distinct()
    return feedback.select("FileName", "IDLink").join(ids, "IDLink", "left_anti") \
        .select("FileName", "IDLink")


def final_mismatch(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Series whose TS144 is null or differs from the item's largest final popularity on
    the file's platform (items with final popularity -1 are skipped)."""
    finals = news.groupBy("IDLink").agg(*[F.max(p).alias(p) for p in PLATFORMS])
    finals = stack_columns(finals, PLATFORMS, ["IDLink"], "Platform", "news_final") \
        .withColumnRenamed("IDLink", "n_IDLink").withColumnRenamed("Platform", "n_Platform")
    series = feedback.select("FileName", "IDLink", platform_of(F.col("FileName")).alias("Platform"),
                             F.col(f"TS{N_SLICES}").alias("ts144"))
    joined = series.join(finals, (series.IDLink == finals.n_IDLink)
                         & (series.Platform == finals.n_Platform))
    return (joined.where(~(F.col("news_final") == -1).eqNullSafe(True))
            .where(F.col("ts144").isNull() | ~F.col("ts144").eqNullSafe(F.col("news_final")))
            .select("FileName", "IDLink", "ts144", "news_final"))


def coverage(feedback: DataFrame, news: DataFrame, platforms: list[str] = PLATFORMS) -> DataFrame:
    """Per topic (lower-cased, trimmed) and platform: items, items with a series, share."""
    items = (news.where(F.col("Topic").isNotNull())
             .select(F.lower(F.trim(F.col("Topic"))).alias("topic"), "IDLink").distinct())
    series = (feedback.select(F.col("IDLink").alias("s_IDLink"),
                              platform_of(F.col("FileName")).alias("s_platform"))
              .where(F.col("s_platform").isin(*platforms)).distinct())
    grid = items.select("topic", "IDLink",
                        F.explode(F.array(*[F.lit(p) for p in platforms])).alias("platform"))
    joined = grid.join(series, (grid.IDLink == series.s_IDLink)
                       & (grid.platform == series.s_platform), "left")
    return (joined.groupBy("topic", "platform")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.count("s_IDLink").alias("n_with_series"))
            .withColumn("share", F.col("n_with_series") / F.col("n_items")))


def news_join(feedback: DataFrame, news: DataFrame, hot_rows: int = HOT_KEY_ROWS
              ) -> DataFrame:
    """Inner join of series and news rows on IDLink (repeats multiply): early means beside
    the item's outlet, time and sentiment, and final = TS144.

    Both sides can repeat an IDLink, so a hot identifier's product is split over a grid
    of tasks (``skew_join``) rather than built in one.
    """
    series = feedback.select(
        platform_of(F.col("FileName")).alias("Platform"), "IDLink",
        mean_first_slices(HOUR_SLICES).alias("hour_mean"),
        mean_first_slices(DAY_SLICES).alias("day_mean"),
        F.col(f"TS{N_SLICES}").alias("final"))
    items = news.select("IDLink", "Source", "Topic", "PublishDate", "SentimentTitle",
                        "SentimentHeadline")
    return (skew_join(series, items, ["IDLink"], hot_rows)
            .select("Platform", "IDLink", "Source", "Topic", "PublishDate", "SentimentTitle",
                    "SentimentHeadline", "hour_mean", "day_mean", "final"))
