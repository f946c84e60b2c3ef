"""What is known of a news item at the moment of its publication."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfacets.functions.timeparts import hour_of, weekday_no
from newsfacets.operators.common import running_totals, spread, stage
from newsfacets.sources.tables import PLATFORMS

# Popularity is final two days after publication.
FINAL_HOURS = 48
TOPIC_HOURS = 24
# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


class Part(NamedTuple):
    """``value`` of each row, added to the sum ``name`` once ``hours`` have gone by since the row's time;
    ``at_once`` tells whether it already counts at that very moment."""

    name: str
    value: Column
    hours: int
    at_once: bool


def sums_as_of(rows: DataFrame, group: Sequence[str], time: str, parts: Sequence[Part]) -> DataFrame:
    """``rows`` with sums over all rows of their group, as they stood at each row's own ``time``.

    Every row asks once, at its time, and reports its values at later moments.  Questions and
    reports are put in order of time, and a running total answers them all in one pass; it is
    spread over ranges of time, so a group may hold any share of the rows.  A negative value
    after a longer delay takes back what an earlier one gave, which makes a sliding window.
    Rows with null in ``group`` are a group of their own.
    """
    names = list(dict.fromkeys(p.name for p in parts))
    kinds = {n: next(p.value for p in parts if p.name == n) for n in names}

    def event(kind: int, moment: Column, values: dict[str, Column]) -> Column:
        # Of equal moments, kind 0 comes before the questions (1) and kind 2 after them.
        return F.struct(F.lit(kind).alias("__kind"), moment.alias("__moment"),
                        *[values.get(n, kinds[n] * 0).alias(n) for n in names])

    own = F.col(time)
    reports = {}
    for p in parts:
        reports.setdefault((p.hours, p.at_once), {})[p.name] = p.value
    events = [event(1, own, {})] + [
        event(0 if at_once else 2, own + F.make_dt_interval(hours=F.lit(hours)), values)
        for (hours, at_once), values in reports.items()]
    flat = (rows.select(*group, F.struct("*").alias("__row"), F.inline(F.array(*events)))
            .withColumn("__row", F.when(F.col("__kind") == 1, F.col("__row")))
            .withColumnsRenamed({n: f"__{n}_part" for n in names}))
    totals = running_totals(flat, group, [F.col("__moment"), F.col("__kind")], {n: F.col(f"__{n}_part") for n in names})
    return totals.where(F.col("__kind") == 1).select("__row.*", *names)


def popularity_features(news: DataFrame) -> DataFrame:
    """One row per news row with a PublishDate and platform with a value of at least 0 there.

    Features known at publication: ``hour``, ``weekday`` (1 = Monday), words and sentiments of
    title and headline; ``outlet_items`` and ``outlet_mean_log``, number and mean log
    popularity of the outlet's items whose popularity on the platform was final by then; and
    ``topic_items_24h``, the topic's items of the 24 hours before.  Rows without an outlet or
    topic have 0 items there.  ``target`` is ln(1 + value), what a model is to predict.
    """
    words = {f"{c.lower()}_words": F.coalesce(F.regexp_count(c, F.lit(WORD_PATTERN)), F.lit(0)) for c in ("Title", "Headline")}
    time = F.col("PublishDate")
    rows = spread(news.where(time.isNotNull()).select("IDLink", "Title", "Headline", "Source", "Topic", "PublishDate",
                                                      "SentimentTitle", "SentimentHeadline", *PLATFORMS))
    rows = rows.select("IDLink", "Source", "Topic", "PublishDate", hour_of(time).alias("hour"), weekday_no(time).alias("weekday"),
                       *[c.alias(n) for n, c in words.items()], "SentimentTitle", "SentimentHeadline", *PLATFORMS)
    one = F.lit(1).cast("long")
    # Written once, since dealing the next pass by ranges first looks at a sample of its input.
    rows = stage(sums_as_of(rows, ["Topic"], "PublishDate", [Part("topic_items_24h", one, 0, False),
                                                             Part("topic_items_24h", -one, TOPIC_HOURS, True)]), "topic_items")
    values = F.array(*[F.struct(F.lit(p).alias("platform"), F.col(p).alias("value")) for p in PLATFORMS])
    rows = rows.select("*", F.inline(values)).drop(*PLATFORMS).where("value >= 0").withColumn("target", F.log1p("value"))
    rows = sums_as_of(rows, ["Source", "platform"], "PublishDate", [
        Part("outlet_items", one, FINAL_HOURS, True), Part("outlet_log", F.col("target"), FINAL_HOURS, True)])
    known = F.col("Source").isNotNull()
    return rows.select(
        "IDLink", "platform", "hour", "weekday", *words, "SentimentTitle", "SentimentHeadline",
        F.when(known, F.col("outlet_items")).otherwise(0).alias("outlet_items"),
        F.when(known & (F.col("outlet_items") > 0), F.col("outlet_log") / F.col("outlet_items")).alias("outlet_mean_log"),
        F.when(F.col("Topic").isNotNull(), F.col("topic_items_24h")).otherwise(0).alias("topic_items_24h"), "target")
