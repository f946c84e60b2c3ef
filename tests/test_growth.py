"""Results stay right as tables grow: many files, partitions, zones, large counts and hot keys."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from newsfacets.functions.text import DROP_PATTERN, TOKEN_PATTERN, clean_text
from newsfacets.functions.timeparts import timestamp_text
from newsfacets.operators import models
from newsfacets.operators.common import pearson, skew_join, spread, spread_evenly
from newsfacets.operators.frequency import frequent_words, word_counts, word_counts_by_timestamp
from newsfacets.plans import jobs, restart, stream_reports
from newsfacets.session import shared_dir
from newsfacets.sources import item_table
from newsfacets.sources.csv_io import read_feedback_files, read_news_csv, write_csv
from newsfacets.sources.tables import NEWS_SCHEMA, read_feedback_series, read_news, read_stop_words


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def folders(spark, sf001):
    """The tables of sf0.001 written as folders of several part files."""
    base = tempfile.mkdtemp(prefix="folders-")
    read_news(spark, sf001).repartition(4).write.parquet(f"{base}/news_items.parquet")
    read_feedback_series(spark, sf001).repartition(3).write.parquet(f"{base}/feedback_series.parquet")
    read_stop_words(spark, sf001).write.parquet(f"{base}/stop_words.parquet")
    return base


@pytest.mark.parametrize("name", ["stream_news_dedup", "stream_topic_sentiment", "stream_early_popularity",
                                  "stream_word_counts_by_topic", "stream_news_volume_by_day", "stream_popularity_upsert"])
def test_streams_read_tables_of_several_files(spark, sf001, folders, name):
    stream = getattr(stream_reports, name)
    got, want = stream(spark, folders), stream(spark, sf001)
    digits = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in got.dtypes]
    assert _rows(got.select(digits)) == _rows(want.select(digits)) != []


def test_constant_column_has_no_correlation(spark):
    rows = spark.range(0, 1000, 1, 7).select(F.lit(0.1).alias("x"), F.rand(3).alias("y"))
    assert rows.agg(pearson(F.col("x"), F.col("y"))).first()[0] is None


def test_timestamps_keep_their_text_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.createDataFrame([(dt.datetime(2016, 3, 13, 2, 30),)], "t timestamp_ntz").select(timestamp_text(F.col("t")))
        assert row.first()[0] == "2016-03-13 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_half_written_version_is_ignored(spark, sf001):
    path = tempfile.mkdtemp(prefix="items-")
    news = read_news(spark, sf001)
    item_table.upsert(spark, path, news, lambda df: df.dropDuplicates(["IDLink"]))
    news.limit(5).write.parquet(f"{path}/version=1")
    os.remove(f"{path}/version=1/_SUCCESS")
    assert item_table.latest_version(spark, path) == 0
    assert item_table.upsert(spark, path, news, lambda df: df.dropDuplicates(["IDLink"])) == 1
    assert item_table.read_latest(spark, path, NEWS_SCHEMA).count() == news.select("IDLink").distinct().count()


def test_changed_input_runs_again(spark, folders):
    out = tempfile.mkdtemp(prefix="again-")
    job = [("topic_sentiment_job", jobs.topic_sentiment_job, "summary")]
    status = lambda: restart.run_all(spark, folders, out, analyses=job).first().status
    assert [status(), status()] == ["ran", "skipped"]
    read_stop_words(spark, folders).limit(1).write.mode("append").parquet(f"{folders}/stop_words.parquet")
    assert status() == "ran"


def test_key_with_many_pairs_is_split(spark):
    left = spark.range(60).select(F.lit(1).alias("k"), F.col("id").alias("a"))
    right = spark.range(50).select(F.lit(1).alias("k"), F.col("id").alias("b"))
    joined = skew_join(left, right, ["k"], hot_rows=1000, hot_pairs=100)
    assert joined.distinct().count() == joined.count() == 3000
    assert "explode" in joined._jdf.queryExecution().toString()


def test_feedback_files_of_any_width_are_split(spark):
    base = tempfile.mkdtemp(prefix="narrow-")
    with open(f"{base}/Facebook_Economy.csv", "w") as f:
        f.write("IDLink,TS1,TS2,TS3\n" + "".join(f"{i},{-1 if i % 7 else 0},{i},{i + 1}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        rows = read_feedback_files(spark, base)
        assert rows.rdd.getNumPartitions() > 1
        assert rows.columns == ["FileName", "IDLink", "TS1", "TS2", "TS3"]
        assert rows.agg(F.count("*"), F.sum("TS3")).first()[:] == (20_000, sum(range(1, 20_001)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_with_other_column_order_is_refused(spark, sf001):
    path = tempfile.mkdtemp(prefix="csv-") + "/news"
    news = read_news(spark, sf001).limit(3)
    write_csv(news.select("IDLink", "Headline", "Title", *news.columns[3:]), path)
    with pytest.raises(Exception, match="(?i)header"):
        read_news_csv(spark, path).collect()


def test_matrix_files_are_headed_by_their_words(spark, sf001):
    out = tempfile.mkdtemp(prefix="matrix-")
    cells = jobs.cooccurrence_job(spark, sf001, out, k=5)
    want = {(r.row_word, r.col_word): r["count"] for r in cells.where("field = 'Title' and topic = 'economy'").collect()}
    folder = f"{out}/matrices/field=Title/topic=economy"
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    lines = [line.rstrip("\n").split(",") for line in open(f"{folder}/{files[0]}")]
    assert lines[0][0] == "word" and lines[0][1:] == [line[0] for line in lines[1:]]
    assert {(a[0], b): int(v) for a in lines[1:] for b, v in zip(lines[0][1:], a[1:])} == want


def _headlines(spark, texts):
    columns = "IDLink long, Headline string, Topic string, PublishDate timestamp_ntz, SentimentTitle double, SentimentHeadline double"
    return spark.createDataFrame([(i, t, "economy", dt.datetime(2016, 1, 1 + i), 0.5, None) for i, t in enumerate(texts)], columns)


def test_frequent_words_within_a_thousandth(spark, sf001):
    news = read_news(spark, sf001)
    exact = {(r.field, r.Topic, r.word): r["count"] for r in word_counts(
        news.select("Topic", "Title", "Headline"), by=["Topic"]).collect()}
    total = {}
    for (field, topic, _), n in exact.items():
        total[field, topic] = total.get((field, topic), 0) + n
    got = {(r.field, r.topic, r.word): r for r in frequent_words(news).collect()}
    for key, r in got.items():
        assert r.n_tokens == total[key[:2]] and abs(r.count_est - exact[key]) <= 0.001 * r.n_tokens
    assert {k for k, n in exact.items() if n >= 0.01 * total[k[:2]]} <= got.keys()


def test_rare_words_have_features_and_few_curves_end(spark):
    train = spark.createDataFrame([(["good"] * 3 + ["unique"], 1.0), (["bad"], -1.0)] * 3, "tokens array<string>, SentimentHeadline double")
    model = models.fit_headline_sentiment(train)
    score = lambda word: model.transform(spark.createDataFrame([([word],)], "tokens array<string>")).first().prediction
    assert score("unique") > score("bad") and not math.isclose(score("unique"), score("neverseen"))
    curves = spark.createDataFrame([("f", i, [float(i % 2)] * 144) for i in range(6)], "FileName string, IDLink long, curve array<double>")
    found = models.cluster_curves(curves, k=5).collect()
    assert len({r.cluster for r in found}) == 2 and all(r.dist == 0 for r in found)


def test_shared_folder_without_a_setting(spark):
    assert shared_dir(spark)


def test_many_rows_are_dealt_to_more_tasks(spark):
    assert spread(spark.range(0, 1_300_000, 1, 4)).rdd.getNumPartitions() == 13
    assert spread(spark.range(0, 1_300_000, 1, 20)).rdd.getNumPartitions() == 20


def test_tasks_of_the_curve_fit_are_bounded(spark):
    path = tempfile.mkdtemp(prefix="curves-")
    spark.range(0, 1000, 1, 1).select(F.array(F.col("id").cast("double")).alias("curve")).write.mode("overwrite").parquet(path)
    assert models.curve_vectors(spark.read.parquet(path), task_rows=50).rdd.getNumPartitions() == 20


def test_characters_of_words_are_looked_up_not_searched_by_ranges(spark):
    assert not any(re.search(r"\w-\w", pattern) for pattern in (DROP_PATTERN, TOKEN_PATTERN))
    every = "".join(map(chr, [*range(1, 0xD800), 0x1F600]))
    cleaned = spark.createDataFrame([(every,)], "text string").select(clean_text(F.col("text"))).first()[0]
    assert cleaned == re.sub(r"[^A-Za-z0-9_ \t\n\x0B\f\r]", "", every.replace("-", " "))


@pytest.fixture(scope="module")
def dated(spark):
    """Made-up items: one moment with many rows, rows without a date or a text, and others."""
    day = dt.datetime(2016, 1, 1)
    rows = [(day, "bank rate bank", "a")] * 40 + [(None, "no date", None)] * 3 + [
        (day + dt.timedelta(hours=i), f"rate {i} rate w{i % 3}", None if i % 2 else "the end") for i in range(1, 30)]
    return spark.createDataFrame([(i, t, h, "economy", d) for i, (d, t, h) in enumerate(rows)],
                                 "IDLink long, Title string, Headline string, Topic string, PublishDate timestamp_ntz")


def test_words_per_timestamp_are_counted_where_the_texts_arrive(spark, dated):
    columns = ["field", "group_value", "word", "count"]
    expected = _rows(word_counts(dated.withColumn("group_value", timestamp_text(F.col("PublishDate"))), by=["group_value"]).select(columns))
    for task_rows in (10, 1000):  # with and without a crowded timestamp
        assert _rows(word_counts_by_timestamp(dated, task_rows=task_rows).select(columns)) == expected
    plan = word_counts_by_timestamp(dated)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate explode") < plan.index("Exchange")


def test_words_per_timestamp_are_written_in_order(spark, dated):
    path, out = tempfile.mkdtemp(prefix="dated-"), tempfile.mkdtemp(prefix="counts-")
    dated.write.mode("overwrite").parquet(f"{path}/news_items.parquet")
    jobs.word_count_job(spark, path, out)
    lines = []
    for part in sorted(glob.glob(f"{out}/per_timestamp_word_counts/field=Title/part-*")):
        with open(part) as f:
            lines += [line.rstrip("\n").split(",") for line in f][1:]
    assert len(lines) > 60 and lines == sorted(lines, key=lambda x: (x[0].strip('"'), -int(x[2]), x[1]))


def test_rows_of_uneven_files_are_dealt_evenly(spark):
    uneven = spark.range(0, 1000, 1, 1).union(spark.range(0, 8, 1, 5))
    sizes = [r["count"] for r in spread_evenly(uneven, task_rows=100).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) % spark.sparkContext.defaultParallelism == 0 and len(sizes) >= 11 and max(sizes) < 1.2 * min(sizes)
    assert spread_evenly(uneven, task_rows=2000) is uneven
