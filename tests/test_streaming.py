"""Streaming reports equal their batch versions across several batches and a restart."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from newsfacets.operators import frequency, quality, sentiment, volume
from newsfacets.sources.tables import NEWS_SCHEMA, read_news
from newsfacets.streaming import news_stream as ns


def _rows(df):
    return Counter(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r)
                   for r in df.collect())


def _split_news(spark, src_dir, folder, parts):
    """Writes the news rows as ``parts`` separate files, to arrive as separate batches."""
    news = read_news(spark, src_dir).withColumn("__part", F.abs(F.xxhash64("IDLink", "Title")) % parts)
    for p in range(parts):
        (news.where(F.col("__part") == p).drop("__part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"news_{p}")))
        for f in os.listdir(os.path.join(folder, f"news_{p}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f"news_{p}", f), os.path.join(folder, f"batch_{p}.parquet"))


def test_streams_match_batch_after_restart(spark, data_root):
    odd = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    _split_news(spark, odd, src, 3)
    state = os.path.join(work, "state")

    def run_all():
        stream = lambda: ns.read_stream(spark, src, NEWS_SCHEMA, max_files_per_trigger=1)
        return {
            "dedup": ns.dedup_news(stream(), f"{state}/dedup/t", f"{state}/dedup/c"),
            "words": ns.word_counts_by_topic(stream(), f"{state}/words/t", f"{state}/words/c"),
            "volume": ns.news_volume_by_day(stream(), f"{state}/vol/t", f"{state}/vol/c"),
            "sentiment": ns.topic_sentiment(stream(), f"{state}/sent/t", f"{state}/sent/c"),
            "items": ns.popularity_upsert(stream(), f"{state}/items/t", f"{state}/items/c"),
        }

    def expected(news):
        return {
            "dedup": quality.dedup(news),
            "words": frequency.word_counts(news.select("Topic", "Title", "Headline"), by=["Topic"])
            .select("field", F.col("Topic").alias("topic"), "word", "count"),
            "volume": volume.news_per_topic_day(news).select("Topic", "Day", "nrNews"),
            "sentiment": sentiment.topic_sentiment(news),
            "items": quality.merge_items(news),
        }

    got = run_all()
    want = expected(read_news(spark, odd))
    for name in want:
        assert _rows(got[name].select(*want[name].columns)) == _rows(want[name]), name

    # A restart with the same checkpoints and one more, late file: a re-delivery of batch 0.
    os.link(os.path.join(src, "batch_0.parquet"), os.path.join(src, "batch_3.parquet"))
    got = run_all()
    all_rows = spark.read.schema(NEWS_SCHEMA).parquet(*[os.path.join(src, f"batch_{p}.parquet") for p in range(4)])
    want = expected(all_rows)
    for name in want:
        assert _rows(got[name].select(*want[name].columns)) == _rows(want[name]), name
