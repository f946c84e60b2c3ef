"""Popularity placed on the calendar: feedback series start at their items' publication times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfacets.functions.feedback import levels, platform_of, sentinel_as_zero, topic_of
from newsfacets.functions.timeparts import hour_number, start_of_hour
from newsfacets.operators.common import spread
from newsfacets.sources.tables import N_SLICES, SLICE_MINUTES

SLICE_SECONDS = 60 * SLICE_MINUTES


def filled_levels(raw: Column) -> Column:
    """Levels 0..n of a series: 0 before the first slice, -1 read as 0, and a null as the level before it."""
    zero = F.array(F.lit(0).cast("long"))
    plain = F.transform(raw, sentinel_as_zero)
    # Rare, so only series with a gap pay for walking through their levels.
    walked = F.aggregate(plain, zero, lambda done, x: F.concat(done, F.array(F.coalesce(x, F.element_at(done, -1)))))
    return F.when(F.exists(raw, lambda x: x.isNull()), walked).otherwise(F.concat(zero, plain))


def placed_gains(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """One row per series and clock hour in which one of its slices begins: Platform, Topic, IDLink,
    ``hour_no`` and ``gain``, what the series gained in those slices.

    A series starts at the earliest PublishDate of its item; without one it is left out.
    """
    starts = (news.where(F.col("PublishDate").isNotNull()).groupBy(F.col("IDLink").alias("item"))
              .agg(F.min("PublishDate").alias("start")))
    series = spread(feedback).select(platform_of(F.col("FileName")).alias("Platform"), topic_of(F.col("FileName")).alias("Topic"),
                                     "IDLink", filled_levels(levels()).alias("levels"))
    into = F.minute("start") * 60 + F.second("start")
    last_hour = F.floor((F.col("into") + (N_SLICES - 1) * SLICE_SECONDS) / 3600)
    # Slices that began by the end of hour j of the series.
    begun = lambda j: F.greatest(F.lit(0), F.least(F.lit(N_SLICES), F.ceil((3600 * (j + 1) - F.col("into")) / SLICE_SECONDS))).cast("int")
    level = lambda j: F.element_at("levels", begun(j) + 1)
    return (series.join(starts, F.col("IDLink") == F.col("item")).withColumn("into", into)
            .select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_hour)).alias("j"))
            .select("Platform", "Topic", "IDLink", (hour_number(F.col("start")) + F.col("j")).alias("hour_no"),
                    (level(F.col("j")) - level(F.col("j") - 1)).alias("gain")))


def attention_calendar(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Per platform, topic and hour of the calendar: the series running in it and what they gained.

    The gains of all hours add up to the last levels of all series.
    """
    return (placed_gains(feedback, news).groupBy("Platform", "Topic", "hour_no")
            .agg(F.count(F.lit(1)).alias("n_series"), F.sum("gain").alias("gained"))
            .select("Platform", "Topic", start_of_hour(F.col("hour_no")).alias("hour_start"), "n_series", "gained"))
