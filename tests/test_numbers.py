"""Golden and hand-derived numeric cases: early means, sentiment, box statistics, volume."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsfacets.functions.feedback import mean_first_slices
from newsfacets.operators import distribution, sentiment, volume
from newsfacets.sources.tables import NEWS_SCHEMA


def _news(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(NEWS_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in NEWS_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, NEWS_SCHEMA)


def test_early_means_golden(spark):
    # Two demo series per topic with six slices each, and their published means.
    rows = [(23, 1, 5, -1, -1, 86, 86), (24, -1, -1, -1, -1, 86, 86),
            (28, 1, 4, -1, -1, 86, 86), (29, 1, 1, 2, -1, 86, 86)]
    df = spark.createDataFrame(rows, "IDLink long, TS1 long, TS2 long, TS3 long, TS4 long, TS5 long, TS6 long")
    cols = [f"TS{i}" for i in range(1, 7)]
    got = df.select("IDLink", mean_first_slices(3, cols).alias("h"), mean_first_slices(6, cols).alias("d")) \
        .orderBy("IDLink").collect()
    assert [r.h for r in got] == [2.0, 0.0, 1.6666666666666667, 1.3333333333333333]
    assert [r.d for r in got] == pytest.approx([29.666666666666668, 28.666666666666668, 29.5, 29.333333333333332])


def test_early_means_null_and_negative(spark):
    df = spark.createDataFrame([(3, None, 3), (-2, -1, 5)], "TS1 long, TS2 long, TS3 long")
    got = [r.m for r in df.select(mean_first_slices(3, ["TS1", "TS2", "TS3"]).alias("m")).collect()]
    assert got == [None, 1.0]
    with pytest.raises(ValueError):
        mean_first_slices(72, ["TS1", "TS2", "TS3"])


def test_topic_sentiment_pools_scores(spark):
    news = _news(spark, [
        dict(IDLink=1, Topic="economy", SentimentTitle=0.5, SentimentHeadline=-0.25),
        dict(IDLink=2, Topic="economy", SentimentTitle=0.25, SentimentHeadline=0.0),
        dict(IDLink=3, Topic="economy", SentimentTitle=-0.5, SentimentHeadline=0.5),
        dict(IDLink=4, Topic="candidate", SentimentTitle=None, SentimentHeadline=0.125),
        dict(IDLink=5, Topic=None, SentimentTitle=None, SentimentHeadline=None),
    ])
    got = {r.Topic: r for r in sentiment.topic_sentiment(news).collect()}
    assert got["economy"].Total_Sum_Sentiment == pytest.approx(0.5)
    assert got["economy"].Avg_Sentiment == pytest.approx(0.5 / 6)
    assert got["candidate"].Avg_Sentiment == pytest.approx(0.125)
    assert got[None].Total_Sum_Sentiment == 0.0 and got[None].Avg_Sentiment is None


def test_box_stats_example(spark):
    values = [-1, 0, 1, 100, 200, 300, 400, 22026, 22027]
    news = _news(spark, [dict(IDLink=i, PublishDate=dt.datetime(2016, 1, 4, 10, 0), Facebook=v)
                         for i, v in enumerate(values)])
    rows = distribution.box_stats(news).where(F.col("platform") == "Facebook").collect()
    by = {r.by: r for r in rows}
    hour = by["hour"]
    assert hour.n == 6 and hour.bucket == 10 and hour.label == "10"
    assert hour.q1 == pytest.approx(4.778457, abs=1e-6)
    assert hour.median == pytest.approx(5.501050, abs=1e-6)
    assert hour.q3 == pytest.approx(5.919544, abs=1e-6)
    assert hour.whisker_lo == pytest.approx(4.605170, abs=1e-6)
    assert hour.whisker_hi == pytest.approx(5.991465, abs=1e-6)
    assert hour.n_outliers == 2
    assert by["weekday"].bucket == 1 and by["weekday"].label == "Monday"


def test_volume_window_edges(spark):
    news = _news(spark, [
        dict(IDLink=1, Topic="economy", PublishDate=dt.datetime(2015, 11, 9, 23, 59, 59)),
        dict(IDLink=2, Topic="economy", PublishDate=dt.datetime(2015, 11, 10, 0, 0, 0)),
        dict(IDLink=3, Topic="economy", PublishDate=dt.datetime(2015, 11, 10, 8, 30, 0)),
        dict(IDLink=4, Topic="candidate", PublishDate=dt.datetime(2016, 7, 7, 23, 59, 59)),
        dict(IDLink=5, Topic="candidate", PublishDate=dt.datetime(2016, 7, 8, 0, 0, 0)),
        dict(IDLink=6, Topic="candidate", PublishDate=None),
    ])
    got = {r.Topic: r.nrNews for r in volume.news_per_topic(news).collect()}
    assert got == {"economy": 2, "candidate": 1}
    daily = volume.news_per_topic_day(news).where(F.col("Topic") == "economy").collect()
    assert [(r.Day, r.month, r.nrNews) for r in daily] == [(dt.date(2015, 11, 10), "11-2015", 2)]


def test_loess_reproduces_quadratic(spark):
    days = [dt.date(2016, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [("t", d, 3 + 2 * i + 0.5 * i * i) for i, d in enumerate(days)]
    daily = spark.createDataFrame(rows, "Topic string, Day date, nrNews double")
    out = volume.loess_trend(daily, points=80).orderBy("grid_no").collect()
    assert len(out) == 80
    x_start = (days[0] - dt.date(1970, 1, 1)).days
    for r in out:
        i = r.x - x_start
        assert r.fit == pytest.approx(3 + 2 * i + 0.5 * i * i, rel=1e-9)


def test_loess_null_when_too_few_points(spark):
    rows = [("t", dt.date(2016, 1, 1), 4.0), ("t", dt.date(2016, 1, 3), 5.0)]
    daily = spark.createDataFrame(rows, "Topic string, Day date, nrNews double")
    assert all(r.fit is None for r in volume.loess_trend(daily).collect())
