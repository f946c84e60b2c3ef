"""Days on which a topic's news stands out from the weeks before, and the words of such days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsfacets.functions.text import word_tokens
from newsfacets.operators.common import materialize_small, maybe_broadcast, spread, top_k_per_group
from newsfacets.operators.volume import WINDOW_FIRST_DAY, WINDOW_LAST_DAY

BASE_DAYS = 28
BROADCAST_EVENTS = 100_000


def plain_topic() -> Column:
    """Topic without spaces around it, in lower case."""
    return F.lower(F.trim("Topic"))


def topic_events(news: DataFrame, stop_words: DataFrame, days: int = 5, words: int = 5,
                 first_day: dt.date = WINDOW_FIRST_DAY, last_day: dt.date = WINDOW_LAST_DAY) -> DataFrame:
    """The ``days`` most unusual days of each topic with the ``words`` that set each apart.

    A day's ``base`` is the mean number of items on the 28 days before, days without any
    included; ``excess`` is how far the day lies above it, in units of its square root.  Only
    days with a full base period inside the window are compared, and only those above a base
    that is not 0.  A word's ``surplus`` is the number of the day's titles that hold it beyond
    what its share of the base period leads to expect.  Words are compared by exact fractions,
    so ties are true ties and go by the alphabet.
    """
    day = F.to_date("PublishDate")
    rows = spread(news.where(F.col("Topic").isNotNull() & day.between(F.lit(first_day), F.lit(last_day)))
                  .select(plain_topic().alias("topic"), day.alias("day"), "Title"))
    # Counted by day first, so a window holds one row per day of the collection at most.
    daily = rows.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n_items"))
    before = Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-BASE_DAYS, -1)
    base = F.col("n_before") / F.lit(float(BASE_DAYS))
    unusual = (daily.withColumn("n_before", F.sum("n_items").over(before))
               .where((F.col("day") >= F.lit(first_day + dt.timedelta(days=BASE_DAYS))) & (F.col("n_before") > 0))
               .withColumn("base", base).withColumn("excess", (F.col("n_items") - F.col("base")) / F.sqrt("base"))
               .where("excess > 0"))
    events = top_k_per_group(unusual, ["topic"], [F.desc("excess"), F.asc("day")], days, "event_rank")
    events, small = materialize_small(events.withColumnRenamed("topic", "event_topic").withColumnRenamed("day", "event_day"),
                                      BROADCAST_EVENTS)

    tokens = rows.select("topic", "day", F.explode_outer(F.array_distinct(word_tokens(F.col("Title")))).alias("word"))
    held = (tokens.groupBy("topic", "day", "word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("word").isNotNull()).join(stop_words.select("word").distinct(), "word", "left_anti"))
    near = (F.col("topic") == F.col("event_topic")) & F.col("day").between(F.date_sub("event_day", BASE_DAYS), F.col("event_day"))
    today = F.col("day") == F.col("event_day")
    counts = (held.join(maybe_broadcast(events, small), near)
              .groupBy("topic", "event_rank", "event_day", "n_items", "n_before", "base", "excess", "word")
              .agg(F.sum(F.when(today, F.col("n")).otherwise(0)).alias("day_count"),
                   F.sum(F.when(today, 0).otherwise(F.col("n"))).alias("before_count"))
              .where("day_count > 0"))
    # The surplus times n_before, which is the same for all words of a day.
    whole = [F.col(c).cast("decimal(18,0)") for c in ("day_count", "n_before", "n_items", "before_count")]
    best = top_k_per_group(counts.withColumn("exact", whole[0] * whole[1] - whole[2] * whole[3]), ["topic", "event_rank"],
                           [F.desc("exact"), F.asc("word")], words, "word_rank")
    return best.select("topic", "event_rank", F.col("event_day").alias("day"), "n_items", "base", "excess", "word_rank", "word",
                       "day_count", (F.col("day_count") - F.col("n_items") * F.col("before_count") / F.col("n_before")).alias("surplus"))
