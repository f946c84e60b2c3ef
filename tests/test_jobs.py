"""Laws of the writing jobs, checked on the small dirty tables (nulls, repeats, odd text)."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsfacets.operators import quality
from newsfacets.plans import jobs
from newsfacets.sources.tables import NEWS_COLUMNS, read_feedback_series, read_news


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _out():
    return tempfile.mkdtemp(prefix="job-")


def test_news_csv_roundtrip_keeps_rows(spark, odd):
    back = jobs.news_csv_roundtrip(spark, odd, _out())
    src = read_news(spark, odd)
    expected = src.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                            if dict(src.dtypes)[c] == "string" else F.col(c) for c in NEWS_COLUMNS])
    assert _rows(back) == _rows(expected)


def test_word_counts_csv_roundtrip(spark, odd):
    out = _out()
    back = jobs.word_counts_csv_roundtrip(spark, odd, out)
    from newsfacets.operators.frequency import word_counts
    direct = word_counts(read_news(spark, odd), by=["Topic"]).select(
        "field", F.col("Topic").alias("topic"), "word", "count")
    assert _rows(back) == _rows(direct)
    assert back.where(F.col("topic").isNull()).count() > 0


def test_news_ingest_partitions_input(spark, odd):
    out = _out()
    valid = jobs.news_ingest(spark, odd, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"PublishDate null", "Topic null"}
    both = _rows(valid) + _rows(quarantine.select(*NEWS_COLUMNS))
    assert both == _rows(read_news(spark, odd))
    n_valid = valid.count()
    again = jobs.news_ingest(spark, odd, out)
    assert again.count() == n_valid


def test_item_merge_is_idempotent(spark, odd):
    out = _out()
    first = jobs.news_item_merge(spark, odd, out)
    second = jobs.news_item_merge(spark, odd, out)
    assert _rows(first) == _rows(second)
    assert spark.read.parquet(f"{out}/items").select("version").distinct().count() == 2
    news = read_news(spark, odd)
    assert first.count() == news.select("IDLink").distinct().count()
    remerged = quality.merge_items(first.unionByName(news.sample(0.3, seed=7)))
    assert _rows(remerged) == _rows(first)
    top = news.groupBy("IDLink").agg(F.max("Facebook").alias("fb"))
    bad = first.join(top, "IDLink").where(~F.col("Facebook").eqNullSafe(F.col("fb")))
    assert bad.count() == 0


def test_word_count_scopes_sum_to_same_total(spark, odd):
    counts = jobs.word_count_job(spark, odd, _out())
    sums = {(r.field, r.scope): r.s for r in counts.groupBy("field", "scope").agg(F.sum("count").alias("s")).collect()}
    for field in ("Title", "Headline"):
        assert sums[(field, "total")] == sums[(field, "timestamp")] == sums[(field, "topic")]


def test_cooccurrence_matrix_laws(spark, odd):
    cells = jobs.cooccurrence_job(spark, odd, _out(), k=20)
    m = {(r.field, r.topic, r.row_word, r.col_word): r["count"] for r in cells.collect()}
    for (f, t, a, b), c in m.items():
        assert m[(f, t, b, a)] == c
        if a == b:
            assert c == 0
    sizes = Counter((f, t) for (f, t, a, b) in m)
    assert all(round(n ** 0.5) ** 2 == n for n in sizes.values())


def test_feedback_ingest_counts_per_file(spark, odd):
    typed = jobs.feedback_ingest(spark, odd, _out())
    raw = read_feedback_series(spark, odd)
    per_file = {r.FileName: r["count"] for r in raw.groupBy("FileName").count().collect()}
    got = {f"{r.Platform}_{r.Topic}": r["count"] for r in typed.groupBy("Platform", "Topic").count().collect()}
    assert sum(per_file.values()) == sum(got.values())
    assert {k.lower().removesuffix(".csv") for k in per_file} == {k.lower() for k in got}
    assert all(len(r.levels) == 144 for r in typed.select("levels").limit(20).collect())


def test_feedback_file_family_reads_back(spark, odd):
    from newsfacets.sources.csv_io import read_feedback_files

    folder = tempfile.mkdtemp(prefix="family-")
    table = read_feedback_series(spark, odd).toPandas()
    for name, part in table.groupby("FileName"):
        part.drop(columns=["FileName"]).astype("Int64").to_csv(os.path.join(folder, name), index=False)
    back = read_feedback_files(spark, folder)
    assert _rows(back) == _rows(read_feedback_series(spark, odd))
    some = read_feedback_files(spark, folder, platforms=["LinkedIn"], topics=["Economy", "Software"])
    assert {r.FileName for r in some.select("FileName").distinct().collect()} == {
        "LinkedIn_Economy.csv", "LinkedIn_Software.csv"}


def test_per_topic_summaries_are_one_sorted_file(spark, odd):
    import glob

    out = _out()
    jobs.topic_sentiment_job(spark, odd, f"{out}/sentiment")
    jobs.news_volume_job(spark, odd, f"{out}/volume")
    for folder in (f"{out}/sentiment/topic_sentiment_summary", f"{out}/volume/news_per_topic"):
        parts = glob.glob(f"{folder}/part-*")
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8") as fh:
            topics = [line.split(",")[0] for line in fh.read().splitlines()[1:]]
        assert topics == sorted(topics) and len(topics) == len(set(topics))


def test_jobs_remove_their_staged_tables(spark, odd):
    import glob

    from newsfacets.session import shared_dir

    stage_root = f"{shared_dir(spark)}/newsfacets/stage"
    before = set(glob.glob(f"{stage_root}/*/*"))
    feats = jobs.bow_dataset_job(spark, odd, _out())
    indexed = jobs.word_counts_indexed_job(spark, odd, _out())
    assert set(glob.glob(f"{stage_root}/*/*")) == before
    # The returned results read the jobs' own outputs and stay usable.
    assert feats.count() > 0 and indexed.count() > 0
