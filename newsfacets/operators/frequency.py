"""Word frequencies of titles and headlines: overall, per timestamp, per day, per topic.

Tokens come from ``functions.text.word_tokens``.  Both text fields are stacked into one
(field, text) column first, so every count is one scan and one aggregation whose
partial (map-side) stage collapses repeated words before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfacets.functions.text import word_tokens
from newsfacets.functions.timeparts import timestamp_text
from newsfacets.operators.common import (
    TASK_ROWS, materialize_small, maybe_broadcast, numbered, spread, stack_columns, stage, tasks_for, top_k_per_group,
)
from newsfacets.sources.tables import TEXT_FIELDS

# Largest table of topic totals (rows) broadcast to the word counts.
BROADCAST_TOPICS = 200_000
# Largest stop-word list (rows) broadcast to the token rows.
BROADCAST_STOP_WORDS = 200_000


def field_tokens(news: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = TEXT_FIELDS
                 ) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, field and word.  Null text gives none."""
    stacked = stack_columns(spread(news.select(*keep, *fields)), fields, keep, "field", "text")
    # A plain explode would make Spark clean each text again, to leave out those without words.
    return stacked.select(*keep, "field", F.explode_outer(word_tokens(F.col("text"))).alias("word")).where("word IS NOT NULL")


def word_counts(news: DataFrame, by: Sequence[str] = (), fields: Sequence[str] = TEXT_FIELDS
                ) -> DataFrame:
    """Occurrences of each word per field and ``by`` keys (repeats and repeated rows count)."""
    return (field_tokens(news, keep=by, fields=fields)
            .groupBy("field", *by, "word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_counts_by_timestamp(news: DataFrame, fields: Sequence[str] = TEXT_FIELDS, task_rows: int = TASK_ROWS) -> DataFrame:
    """Counts per field and timestamp text (null date is its own group): field, group_value, word, count.

    Few words repeat within a timestamp, so the texts are dealt by ranges of timestamps and
    counted where they arrive: they are a small part of the size of their words.  A timestamp
    of over ``task_rows`` rows is counted where its rows lie and sends its counts instead.
    The partitions hold the timestamps in order, each timestamp whole.
    """
    base = news.select(timestamp_text(F.col("PublishDate")).alias("group_value"), *fields)
    crowded = stage(base.groupBy("group_value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > task_rows)
                    .select(F.col("group_value").alias("crowded")), "crowded_timestamps")
    texts = base
    counted = None
    if not crowded.isEmpty():
        is_crowded = F.col("group_value").eqNullSafe(F.col("crowded"))
        texts = base.join(F.broadcast(crowded), is_crowded, "left_anti")
        counted = word_counts(base.join(F.broadcast(crowded), is_crowded, "left_semi"), by=["group_value"], fields=fields)
    rows = stack_columns(texts, fields, ["group_value"], "field", "text").select(
        "group_value", "field", "text", F.lit(None).cast("string").alias("word"), F.lit(1).cast("long").alias("n"))
    if counted is not None:
        rows = rows.unionByName(counted.select("group_value", "field", F.lit(None).cast("string").alias("text"), "word",
                                               F.col("count").alias("n")))
    words = F.coalesce(word_tokens(F.col("text")), F.array("word"))
    return (rows.repartitionByRange(tasks_for(base, task_rows), "group_value")
            .select("group_value", "field", "n", F.explode_outer(words).alias("word")).where("word IS NOT NULL")
            .groupBy("field", "group_value", "word").agg(F.sum("n").alias("count")))


def word_counts_by_scope(news: DataFrame, by_timestamp: DataFrame | None = None, fields: Sequence[str] = TEXT_FIELDS
                         ) -> DataFrame:
    """Counts in three scopes at once: 'total', 'timestamp' and 'topic'.

    Columns: field, scope, group_value, word, count.  group_value is null for 'total',
    the timestamp text for 'timestamp' and the Topic as stored for 'topic'.  The totals are
    sums over the topics.  ``by_timestamp`` is the result of ``word_counts_by_timestamp``,
    if the caller has it.
    """
    by_timestamp = word_counts_by_timestamp(news, fields) if by_timestamp is None else by_timestamp
    by_topic = stage(word_counts(news, by=["Topic"], fields=fields), "topic_words")
    total = by_topic.groupBy("field", "word").agg(F.sum("count").alias("count"))
    scopes = (("total", total, F.lit(None).cast("string")), ("timestamp", by_timestamp, F.col("group_value")),
              ("topic", by_topic, F.col("Topic")))
    total, timestamp, topic = (counts.select("field", F.lit(scope).alias("scope"), value.alias("group_value"), "word", "count")
                               for scope, counts, value in scopes)
    return total.unionByName(timestamp).unionByName(topic)


def word_counts_by_day(news: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Counts per field and calendar day of PublishDate (null date is its own group)."""
    base = news.select(F.to_date("PublishDate").alias("date"), *fields)
    return word_counts(base, by=["date"], fields=fields).select("field", "date", "word", "count")


def top_words(counts: DataFrame, group_cols: Sequence[str] = ("field", "topic"), k: int = 100
              ) -> DataFrame:
    """The k most frequent words per group, ties broken by word; rank from 1."""
    ranked = top_k_per_group(counts, list(group_cols), [F.desc("count"), F.asc("word")], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_words_by_topic(news: DataFrame, k: int = 100, fields: Sequence[str] = TEXT_FIELDS
                       ) -> DataFrame:
    """Per field and Topic as stored (null its own group): the k most frequent words."""
    counts = word_counts(news.select("Topic", *fields), by=["Topic"], fields=fields) \
        .withColumnRenamed("Topic", "topic")
    return top_words(counts, ["field", "topic"], k).select("field", "topic", "word", "count", "rank")


def indexed_word_counts(news: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Overall counts per field with a 0-based position in the ranking by count, then word."""
    counts = word_counts(news.select(*fields), fields=fields)
    out = numbered(counts, ["field"], [F.desc("count"), F.asc("word")], "index", start=0)
    return out.select("field", "index", "word", "count")


def trending_words(news: DataFrame, stop_words: DataFrame, k: int = 10, field: str = "Title"
                   ) -> DataFrame:
    """The k most frequent words of ``field`` per Topic and publication day, stop words removed.

    The stop-word list is a dimension table: it is staged, counted and broadcast into a
    left anti join when it holds at most ``BROADCAST_STOP_WORDS`` words, so the token
    rows are filtered where they are produced and a frequent word never gathers in one
    task; a larger list falls back to a shuffled join.
    """
    base = (news.where(F.col("PublishDate").isNotNull())
            .select("Topic", F.to_date("PublishDate").alias("day"), field))
    tokens = field_tokens(base, keep=["Topic", "day"], fields=[field])
    stops, small = materialize_small(stop_words.select(F.col("word")).distinct(),
                                     BROADCAST_STOP_WORDS)
    counts = (tokens.join(maybe_broadcast(stops, small), "word", "left_anti")
              .groupBy("Topic", "day", "word").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k_per_group(counts, ["Topic", "day"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("Topic", "day", F.col("rank").cast("int").alias("rank"), "word", "count")


def approx_distinct_words(news: DataFrame, rsd: float = 0.01,
                          fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Per field and Topic: exact token occurrences and a HyperLogLog++ distinct estimate."""
    tokens = field_tokens(news.select("Topic", *fields), keep=["Topic"], fields=fields)
    return (tokens.groupBy("field", F.col("Topic").alias("topic"))
            .agg(F.count(F.lit(1)).alias("n_tokens"),
                 F.approx_count_distinct("word", rsd).cast("double").alias("distinct_est")))


def frequent_words(news: DataFrame, support: float = 0.01, tracked: int = 10_000,
                   fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Words holding at least ``support`` of their (field, Topic) group's token occurrences.

    One pass: each group keeps a frequent-items sketch of ``tracked`` words, whose counts are
    off by less than a thousandth of the group's occurrences, never below the true count.
    """
    tokens = field_tokens(news.select("Topic", *fields), keep=["Topic"], fields=fields)
    most = int(1 / support) + 1
    return (tokens.groupBy("field", F.col("Topic").alias("topic"))
            .agg(F.count(F.lit(1)).alias("n_tokens"),
                 F.expr(f"approx_top_k(word, {2 * most}, {tracked})").alias("top"))
            .select("field", "topic", "n_tokens", F.inline("top"))
            .where(F.col("count") >= F.col("n_tokens") * F.lit(support))
            .select("field", "topic", F.col("item").alias("word"), "n_tokens", F.col("count").alias("count_est")))


def distinctive_words(news: DataFrame, k: int = 25, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """The k words that most set each topic (trimmed, lower-cased) apart from the others, per field.

    A word scores by the log-likelihood ratio of its occurrences in the topic and in all
    others against an equal share in both; only words more frequent in the topic count.
    """
    base = news.where(F.col("Topic").isNotNull()).select(F.lower(F.trim("Topic")).alias("topic"), *fields)
    counts = stage(word_counts(base, by=["topic"], fields=fields), "topic_words")
    totals = (counts.groupBy("field", "topic").agg(F.sum("count").alias("c"))
              .withColumn("d", F.sum("c").over(Window.partitionBy("field")) - F.col("c")))
    # A word has one row per topic, so its window stays small however common it is.
    rows = (counts.select("field", "topic", "word", F.col("count").alias("a"),
                          (F.sum("count").over(Window.partitionBy("field", "word")) - F.col("count")).alias("b"))
            .join(maybe_broadcast(*materialize_small(totals, BROADCAST_TOPICS)), ["field", "topic"]))
    whole = {x: F.col(x).cast("decimal(19,0)") for x in "abcd"}
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    share = (a + b) / (c + d)
    others = F.when(b > 0, b * F.log(b / (d * share))).otherwise(0.0)
    scored = (rows.where(whole["a"] * whole["d"] > whole["b"] * whole["c"])
              .withColumn("score", 2 * (a * F.log(a / (c * share)) + others)))
    ranked = top_k_per_group(scored, ["field", "topic"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("field", "topic", F.col("rank").cast("int").alias("rank"), "word",
                         F.col("a").alias("n_topic"), F.col("b").alias("n_other"), "score")
