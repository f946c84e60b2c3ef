"""Laws of the jobs that build tables out of the whole history, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from newsfacets.operators import common
from newsfacets.operators.attention import attention_calendar
from newsfacets.operators.events import topic_events
from newsfacets.operators.features import popularity_features
from newsfacets.plans import release
from newsfacets.sources.csv_io import read_feedback_files, read_news_csv
from newsfacets.sources.tables import (
    FEEDBACK_SCHEMA, NEWS_SCHEMA, SLICE_COLUMNS, STOP_WORDS_SCHEMA, read_feedback_series, read_news,
)


def _news(spark, rows):
    """Rows of (IDLink, PublishDate, Topic, Source, Facebook, Title)."""
    full = [(i, title, None, source, topic, date, 0.0, 0.0, value, -1, None) for i, date, topic, source, value, title in rows]
    return spark.createDataFrame(full, NEWS_SCHEMA)


def _at(hours, seconds=0):
    return dt.datetime(2016, 1, 4) + dt.timedelta(hours=hours, seconds=seconds)


def test_later_rows_change_no_feature(spark, data_root):
    news = read_news(spark, os.path.join(data_root, "odd"))
    cut = dt.datetime(2016, 2, 1)
    early = news.where(F.col("PublishDate") < F.lit(cut))
    known = news.where(F.col("PublishDate").isNotNull()).select("IDLink", "PublishDate").distinct()
    key = lambda r: tuple(round(v, 9) if isinstance(v, float) else str(v) for v in r)
    before = sorted(map(key, popularity_features(early).collect()), key=str)
    later_ids = known.where(F.col("PublishDate") >= F.lit(cut)).select("IDLink").distinct()
    every = popularity_features(news).join(later_ids, "IDLink", "left_anti")
    some = popularity_features(early).join(later_ids, "IDLink", "left_anti")
    assert len(before) > 100
    assert sorted(map(key, every.collect()), key=str) == sorted(map(key, some.collect()), key=str)


def test_edges_of_the_feature_windows(spark):
    rows = [(1, _at(0), "economy", "A", 9, "one two"), (2, _at(24), "economy", "A", 0, None), (3, _at(24, -1), "economy", None, 5, " "),
            (4, _at(48), "economy", "A", 3, "a\tb c"), (5, _at(48, -1), "economy", "A", 1, "x"), (6, _at(0), None, "B", -1, "x")]
    got = {r.IDLink: r for r in popularity_features(_news(spark, rows)).collect()}
    assert {i: (r.outlet_items, r.topic_items_24h, r.title_words) for i, r in got.items()} == {
        1: (0, 0, 2), 2: (0, 1, 0), 3: (0, 1, 0), 4: (1, 1, 3), 5: (0, 1, 1)}
    assert got[4].outlet_mean_log == pytest.approx(2.302585092994046) and got[5].outlet_mean_log is None


def test_one_outlet_is_spread_over_tasks(spark, monkeypatch):
    """The only outlet's rows lie in several ranges, whose running sums still join up."""
    parts = []
    monkeypatch.setattr(common, "stage", lambda df, name, stage=common.stage: parts.append(stage(df, name)) or parts[-1])
    news = _news(spark, [(i, _at(i), "economy", "A", 1, "x") for i in range(3000)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = popularity_features(news).where("platform = 'Facebook'").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(r.outlet_items == max(0, r.IDLink - 47) and r.topic_items_24h == min(r.IDLink, 23) for r in got) and len(got) == 3000
    with_parts = [p for p in parts if "__part" in p.columns]
    assert with_parts and all(p.select("__part").distinct().count() > 1 for p in with_parts)


def test_event_ties_are_exact_and_empty_days_count(spark):
    rows = [(k, _at(24 * -d), "Economy ", "A", 1, "old news") for k, d in enumerate([1, 5, 28, 40])]
    rows += [(100 + k, _at(1), "economy", "A", 1, t) for k, t in enumerate(["new b", "new a", "a b b", "the old", None])]
    stop = spark.createDataFrame([("the", "english")], STOP_WORDS_SCHEMA)
    got = topic_events(_news(spark, rows), stop, days=1).orderBy("word_rank").collect()
    assert [r.word for r in got] == ["a", "b", "new", "old"]
    assert (got[0].n_items, got[0].base, got[0].day_count) == (5, 3 / 28, 2) and got[3].surplus == 1 - 5 * 3 / 3


def test_calendar_holds_all_gains_in_any_time_zone(spark, data_root):
    odd = os.path.join(data_root, "odd")
    news, feedback = read_news(spark, odd), read_feedback_series(spark, odd)
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        # One of these zones skips an hour inside the collection window.
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(tuple, attention_calendar(feedback, news).select(
                "Platform", "Topic", F.col("hour_start").cast("string"), "n_series", "gained").collect()), key=str))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    last = F.coalesce(*[F.when(F.col(c) == -1, 0).otherwise(F.col(c)) for c in reversed(SLICE_COLUMNS)], F.lit(0))
    dated = news.where("PublishDate IS NOT NULL").select("IDLink").distinct()
    assert sum(r[4] for r in found[0]) == feedback.join(dated, "IDLink", "left_semi").agg(F.sum(last)).first()[0]


def test_gaps_take_the_level_before(spark):
    levels = [None, 4, None, -1, 7] + [None] * 139
    feedback = spark.createDataFrame([("Facebook_Economy.csv", 1, *levels), ("Facebook_Economy.csv", 2, *levels)], FEEDBACK_SCHEMA)
    got = attention_calendar(feedback, _news(spark, [(1, _at(0, 3599), "economy", "A", 1, "x")])).orderBy("hour_start").collect()
    assert [(r.hour_start, r.gained) for r in got][:3] == [(_at(0), 0), (_at(1), 0), (_at(2), 7)]
    assert len(got) == 49 and {r.n_series for r in got} == {1}


def test_release_is_all_or_nothing(spark, data_root, monkeypatch):
    odd, out = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="release-")
    first = {r.file: r for r in release.dataset_release_job(spark, odd, out).collect()}
    current = release.current_release(spark, out)

    # The files hold what the manifest says, and every series has its item.
    news, series = read_news_csv(spark, f"{current}/News.csv"), read_feedback_files(spark, f"{current}/feedback")
    assert news.count() == news.select("IDLink").distinct().count() == first["News.csv"].n_rows
    assert series.join(news, "IDLink", "left_anti").isEmpty()
    counts = {r.FileName: r["count"] for r in series.groupBy("FileName").count().collect()}
    assert counts == {f: r.n_rows for f, r in first.items() if f != "News.csv" and r.n_rows}
    assert {r.reason for r in spark.read.parquet(f"{current}/quarantine/feedback").collect()} == {"item not in the news"}

    # A run that stops after the news file leaves the release as it was.
    def stopped(*args):
        raise RuntimeError("stopped on purpose")
    with monkeypatch.context() as half_way:
        half_way.setattr(release, "write_family", stopped)
        with pytest.raises(RuntimeError):
            release.dataset_release_job(spark, odd, out)
    assert release.current_release(spark, out) == current

    # The next run replaces it, with equal results from equal deliveries.
    again = {r.file: r for r in release.dataset_release_job(spark, odd, out).collect()}
    assert again == first and release.current_release(spark, out) != current


def test_files_without_rows_are_released_too(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    _news(spark, [(1, _at(0), "economy", "A", 1, "x"), (1, None, "economy", "A", 99, "x")]).write.parquet(f"{folder}/news_items.parquet")
    spark.createDataFrame([("Facebook_Economy.csv", 1, *[5] * 144), ("LinkedIn_Economy.csv", 2, *[5] * 144)],
                          FEEDBACK_SCHEMA).write.parquet(f"{folder}/feedback_series.parquet")
    got = sorted(map(tuple, release.dataset_release_job(spark, folder, f"{folder}/out").collect()))
    assert got == [("Facebook_Economy.csv", 1, 1, 5), ("LinkedIn_Economy.csv", 0, 0, 0), ("News.csv", 1, 1, 1)]
    assert read_feedback_files(spark, f"{release.current_release(spark, f'{folder}/out')}/feedback", ["LinkedIn"]).count() == 0
