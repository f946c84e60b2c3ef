"""Batch jobs: read the input tables, compute, and write durable outputs.

Every job takes ``(spark, tables_dir, out_dir=None)``.  Without ``out_dir`` it writes to
a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``).  Outputs are
written with mode "overwrite", so rerunning a job after a stop replaces its outputs and
never appends twice.  Each job returns its main result read back from what it wrote, and
removes the intermediates it staged once its outputs are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.functions.feedback import mean_of_levels, platform_of, topic_of
from newsfacets.operators import bag_of_words as bow
from newsfacets.operators import cooccurrence as co
from newsfacets.operators import distribution as dist
from newsfacets.operators import feedback as fb
from newsfacets.operators import frequency as fq
from newsfacets.operators import quality
from newsfacets.operators import sentiment as sent
from newsfacets.operators import volume as vol
from newsfacets.operators.common import stage
from newsfacets.plans.outputs import out_folder as _out
from newsfacets.plans.outputs import removes_staged as _removes_staged
from newsfacets.plans.outputs import write_parquet as _write_parquet
from newsfacets.sources import item_table
from newsfacets.sources.csv_io import (
    read_feedback_files, read_feedback_levels, read_news_csv, read_word_counts_csv, write_csv,
)
from newsfacets.sources.tables import NEWS_SCHEMA, read_feedback_series, read_news, read_stop_words


@_removes_staged
def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of titles and headlines overall, per timestamp and per topic.

    All counts are stored as Parquet, beside three CSV reports (one folder per field) whose part
    files read in order: total by count then word, the others by count within each timestamp or
    topic.  The counts per timestamp, nearly as many as there are words in the texts, are sorted
    where they are counted.  Returns field, scope, group_value, word, count.
    """
    out = _out(spark, "word_count_job", out_dir)
    news = read_news(spark, tables_dir)
    by_timestamp = fq.word_counts_by_timestamp(news)
    counts = _write_parquet(fq.word_counts_by_scope(news, by_timestamp), f"{out}/counts")
    total = counts.where(F.col("scope") == "total").select("field", "word", "count")
    write_csv(total.orderBy("field", F.desc("count"), "word"), f"{out}/total_word_counts",
              partition_by=["field"])
    write_csv(by_timestamp.select("field", F.col("group_value").alias("date"), "word", "count")
              .sortWithinPartitions("field", "date", F.desc("count"), "word"),
              f"{out}/per_timestamp_word_counts", partition_by=["field"])
    topics = counts.where(F.col("scope") == "topic").select("field", F.col("group_value").alias("topic"), "word", "count")
    write_csv(topics.orderBy("field", "topic", F.desc("count"), "word"), f"{out}/per_topic_word_counts",
              partition_by=["field"])
    return counts.select("field", "scope", "group_value", "word", "count")


@_removes_staged
def word_counts_indexed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Overall counts per field with their 0-based ranking position, written as CSV whose
    leading unnamed column is the index."""
    out = _out(spark, "word_counts_indexed", out_dir)
    indexed = _write_parquet(fq.indexed_word_counts(read_news(spark, tables_dir)), f"{out}/indexed")
    write_csv(indexed.select("field", F.col("index").alias(""), "word", "count")
              .orderBy("field", ""), f"{out}/csv", partition_by=["field"])
    return indexed.select("field", "index", "word", "count")


@_removes_staged
def word_counts_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Per-topic word counts written as CSV with a header and read back with a declared schema."""
    out = _out(spark, "word_counts_csv_roundtrip", out_dir)
    counts = fq.word_counts(read_news(spark, tables_dir).select("Topic", "Title", "Headline"),
                            by=["Topic"]).select("field", F.col("Topic").alias("topic"), "word", "count")
    write_csv(counts.orderBy("field", "topic", F.desc("count"), "word"), f"{out}/per_topic_word_counts")
    return read_word_counts_csv(spark, f"{out}/per_topic_word_counts")


@_removes_staged
def news_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """News items written as CSV with a header and read back with the declared schema."""
    out = _out(spark, "news_csv_roundtrip", out_dir)
    write_csv(read_news(spark, tables_dir), f"{out}/news")
    return read_news_csv(spark, f"{out}/news")


@_removes_staged
def early_popularity_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """First-hour and first-day mean popularity of every feedback series.

    All twelve platform-topic files are one table, so the means are one projection.  The
    job writes one headerless first-hour and one first-day CSV per platform (partition
    folders Platform=...), each row Topic, IDLink and the mean.
    """
    out = _out(spark, "early_popularity_job", out_dir)
    means = _write_parquet(fb.early_means(read_feedback_series(spark, tables_dir)), f"{out}/means")
    for horizon in ("hour", "day"):
        write_csv(means.select("Platform", "Topic", "IDLink", f"{horizon}_mean"),
                  f"{out}/{horizon}", header=False, partition_by=["Platform"])
    return means.select("Platform", "Topic", "IDLink", "hour_mean", "day_mean")


@_removes_staged
def topic_sentiment_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Sum and mean of title and headline sentiment per topic, written as a CSV summary.

    The summary has one row per distinct topic, so it is written as a single file."""
    out = _out(spark, "topic_sentiment_job", out_dir)
    summary = _write_parquet(sent.topic_sentiment(read_news(spark, tables_dir)), f"{out}/summary")
    write_csv(summary.orderBy("Topic").coalesce(1), f"{out}/topic_sentiment_summary")
    return summary


@_removes_staged
def cooccurrence_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 100
                     ) -> DataFrame:
    """Co-occurrence matrix of each topic's k most frequent words, per topic and field.

    The long cells table is stored as Parquet; the labelled matrices are written as CSV,
    one partition folder with one file per field and topic: a heading row with the words in
    rank order, then one row per word in the same order, labelled with the word.
    """
    out = _out(spark, "cooccurrence_job", out_dir)
    cells = _write_parquet(co.cooccurrence_matrix(read_news(spark, tables_dir), k=k), f"{out}/cells")
    labelled = co.labelled_matrix(cells, k=k)
    write_csv(labelled.repartition("field", "topic").sortWithinPartitions("field", "topic", "rank").drop("rank"),
              f"{out}/matrices", header=False, partition_by=["field", "topic"])
    return cells.select("field", "topic", "row_rank", "col_rank", "row_word", "col_word", "count")


@_removes_staged
def temporal_popularity_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Box statistics of log popularity per platform by publication hour and weekday,
    written as CSV per platform and grouping."""
    out = _out(spark, "temporal_popularity_job", out_dir)
    stats = _write_parquet(dist.box_stats(read_news(spark, tables_dir)), f"{out}/box_stats")
    write_csv(stats.orderBy("platform", "by", "bucket"), f"{out}/csv", partition_by=["platform", "by"])
    return stats


@_removes_staged
def news_volume_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Items per topic and day inside the collection window, with per-topic totals and the
    smoothed daily trend, each written as CSV; daily rows sorted by day."""
    out = _out(spark, "news_volume_job", out_dir)
    daily = _write_parquet(vol.news_per_topic_day(read_news(spark, tables_dir)), f"{out}/daily")
    write_csv(daily.orderBy("Day", "Topic"), f"{out}/news_per_topic_day")
    totals = daily.groupBy("Topic").agg(F.sum("nrNews").alias("nrNews"))
    write_csv(totals.orderBy("Topic").coalesce(1), f"{out}/news_per_topic")
    write_csv(vol.loess_trend(daily).orderBy("Topic", "grid_no"), f"{out}/news_volume_trend")
    return daily.select("Topic", "Day", "month", "nrNews")


@_removes_staged
def bow_dataset_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    topic: str = "economy") -> DataFrame:
    """Bag-of-words features of one topic's headlines.

    Writes the long feature table and the wide table (item columns plus one zero-filled
    column per kept term); returns the long table.
    """
    out = _out(spark, "bow_dataset_job", out_dir)
    pattern = bow.stop_pattern_from(read_stop_words(spark, tables_dir))
    docs = bow.documents(read_news(spark, tables_dir), pattern, topic=topic)
    counts = stage(bow.term_counts(docs), "term_counts")
    vocab, _ = bow.materialize_small(bow.frequent_terms(docs, counts), bow.BROADCAST_TERMS_ROWS)
    feats = _write_parquet(bow.features(docs, counts, vocab), f"{out}/features")
    terms = [r["term"] for r in vocab.orderBy("term").select("term").collect()]
    _write_parquet(bow.widen(feats, terms).drop("row_no"), f"{out}/features_wide")
    return feats.select("row_no", "IDLink", "PublishDate", "SentimentTitle", "SentimentHeadline",
                        "n_terms", "term", "tf")


@_removes_staged
def news_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read news with the declared schema, quarantine rows without PublishDate or Topic
    (with the first failed check as reason) and write the clean news table."""
    out = _out(spark, "news_ingest", out_dir)
    valid, rejected = quality.ingest_split(read_news(spark, tables_dir))
    _write_parquet(rejected, f"{out}/quarantine")
    return _write_parquet(valid, f"{out}/news").select(*NEWS_SCHEMA.fieldNames())


@_removes_staged
def news_invalid_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation report (one row per row and failed check) written beside the quarantine."""
    out = _out(spark, "news_invalid_rows", out_dir)
    news = read_news(spark, tables_dir)
    _, rejected = quality.ingest_split(news)
    _write_parquet(rejected, f"{out}/quarantine")
    return _write_parquet(quality.failed_checks(news), f"{out}/report").select("IDLink", "check")


@_removes_staged
def news_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the news table without exact repeated rows."""
    out = _out(spark, "news_dedup", out_dir)
    return _write_parquet(quality.dedup(read_news(spark, tables_dir)), f"{out}/news").select(
        *NEWS_SCHEMA.fieldNames())


@_removes_staged
def news_item_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the news rows into the item table keyed by IDLink and return the new version.

    Rerunning on the same input yields a table equal to the previous version."""
    out = _out(spark, "news_item_merge", out_dir)
    path = f"{out}/items"
    v = item_table.upsert(spark, path, read_news(spark, tables_dir), quality.merge_items)
    return item_table.read_version(spark, path, v, NEWS_SCHEMA)


@_removes_staged
def feedback_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the feedback file family with its declared schema and write one typed table
    (Platform, Topic, IDLink, levels) partitioned by Platform and Topic."""
    out = _out(spark, "feedback_ingest", out_dir)
    typed = fb.typed_series(read_feedback_series(spark, tables_dir))
    return _write_parquet(typed, f"{out}/feedback", partition_by=["Platform", "Topic"]).select(
        "Platform", "Topic", "IDLink", "levels")


@_removes_staged
def feedback_files_ingest(spark: SparkSession, family_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Read a folder of ``{Platform}_{Topic}.csv`` feedback files (platform and topic from
    each name) and write one typed table (Platform, Topic, IDLink, levels) partitioned by
    Platform and Topic."""
    out = _out(spark, "feedback_files_ingest", out_dir)
    typed = fb.typed_series(read_feedback_files(spark, family_dir))
    return _write_parquet(typed, f"{out}/feedback", partition_by=["Platform", "Topic"]).select(
        "Platform", "Topic", "IDLink", "levels")


@_removes_staged
def feedback_any_width_job(spark: SparkSession, family_dir: str, out_dir: str | None = None) -> DataFrame:
    """First-hour and whole-span means of every series in a folder of ``{Platform}_{Topic}.csv``
    files, each with a number of slices of its own that nobody has to state."""
    out = _out(spark, "feedback_any_width_job", out_dir)
    levels = F.col("levels")
    means = read_feedback_levels(spark, family_dir).select(
        platform_of(F.col("FileName")).alias("Platform"), topic_of(F.col("FileName")).alias("Topic"), "IDLink",
        F.size(levels).alias("n_slices"), mean_of_levels(levels, F.lit(3)).alias("hour_mean"),
        mean_of_levels(levels, F.size(levels)).alias("span_mean"))
    return _write_parquet(means, f"{out}/means")
