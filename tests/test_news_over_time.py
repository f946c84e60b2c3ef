"""Bursts and first-hour measures from streams, in batches and orders made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from newsfacets.session import committed_numbers
from newsfacets.sources.tables import NEWS_SCHEMA
from newsfacets.streaming.bursts import BurstTable, news_bursts
from newsfacets.streaming.first_hour import first_hour_measures
from newsfacets.streaming.news_stream import read_stream

START = dt.datetime(2016, 1, 4)


def _news(spark, rows):
    """Rows of (minutes after the start, topic, outlet)."""
    return spark.createDataFrame([(k, None, None, outlet, topic, None if m is None else START + dt.timedelta(minutes=m), None, None, 1, 1, 1)
                                  for k, (m, topic, outlet) in enumerate(rows)], NEWS_SCHEMA).coalesce(1)


def _bursts(rows):
    """The bursts of ``rows``, found by going through them in order."""
    found = []
    for m, topic, outlet in sorted((r for r in rows if r[0] is not None and r[1]), key=lambda r: (r[1].strip().lower(), r[0])):
        topic = topic.strip().lower()
        if not found or found[-1][0] != topic or m - found[-1][2] >= 20:
            found.append([topic, m, m, 0, set()])
        found[-1][2] = m
        found[-1][3] += 1
        found[-1][4] |= {outlet} - {None}
    at = lambda m: START + dt.timedelta(minutes=m)
    return sorted((t, at(a), at(b), n, len(s)) for t, a, b, n, s in found)


def test_bursts_in_any_batching(spark):
    rng = random.Random(2)
    rows = [(rng.choice([rng.randrange(9000), rng.randrange(300)]), rng.choice(["economy", "Economy ", "software", None]), rng.choice("abc"))
            for _ in range(250)] + [(None, "economy", "a"), (10, "economy", None), (30, "ceasefire", "a"), (50, "ceasefire", "a")]
    folder = tempfile.mkdtemp(prefix="bursts-")
    for k in range(4):
        _news(spark, rows[k::4]).write.mode("append").parquet(f"{folder}/news")
        # Every run goes on from the checkpoint of the one before.
        got = news_bursts(read_stream(spark, f"{folder}/news", NEWS_SCHEMA), f"{folder}/table", f"{folder}/checkpoint",
                          patience=dt.timedelta(hours=3))
        assert sorted(map(tuple, got.collect())) == _bursts([r for j in range(k + 1) for r in rows[j::4]])


def test_late_rows_join_written_bursts_and_state_stays_small(spark):
    table = BurstTable(tempfile.mkdtemp(prefix="bursts-") + "/table", patience=dt.timedelta(hours=1))
    batches = [[(0, "a", "x"), (30, "a", "x")], [(500, "a", "x"), (500, "b", "x")],
               [(490, "a", "y")],  # late, but its burst is still open
               [(15, "a", "z")],  # the two bursts it joins were written long before
               [(1000, "b", "x")]]
    for k, rows in enumerate(batches):
        news = _news(spark, rows)
        table.write_batch(news, k)
        if k == 3:
            table.write_batch(news, k)  # as after a stop
            assert ("a", START, START + dt.timedelta(minutes=30), 3, 2) in map(tuple, table.current(news).collect())
        if k:
            assert {r.burst_start for r in table.open_bursts(news).collect()} <= {START + dt.timedelta(minutes=m) for m in (490, 500, 1000)}
    assert [r.topic for r in table.open_bursts(news).collect()] == ["b"]
    assert sorted(map(tuple, table.current(news).collect())) == _bursts([r for b in batches for r in b])


def test_no_news(spark):
    folder = tempfile.mkdtemp(prefix="bursts-")
    _news(spark, []).write.parquet(f"{folder}/news")
    got = news_bursts(read_stream(spark, f"{folder}/news", NEWS_SCHEMA), f"{folder}/table", f"{folder}/checkpoint")
    assert got.count() == 0


@pytest.mark.parametrize("ahead", ["news", "measures", "neither"])
def test_first_hour_whichever_stream_runs_ahead(spark, ahead):
    at = lambda m: START + dt.timedelta(minutes=m)
    news = [(1, "s", "t", at(0)), (1, None, "t", at(10)), (2, "s", None, at(95)), (3, "s", "t", at(400)), (3, "s", "t", at(400)), (None, "s", "t", at(5))]
    measures = [(i, p, at(m), m) for i, first in ((1, 0), (2, 90), (3, 400), (4, 0)) for m in range(first, first + 100, 20) for p in ("F", "G")]
    want = sorted((n[0], str(n[1]), str(n[2]), n[3], p, t, v) for n in news for i, p, t, v in measures
                  if i == n[0] and n[3] < t <= n[3] + dt.timedelta(minutes=60))
    schemas = {"news": "IDLink long, Source string, Topic string, PublishDate timestamp_ntz",
               "measures": "IDLink long, Platform string, measured_at timestamp_ntz, level long"}
    rows, time = {"news": news, "measures": measures}, {"news": 3, "measures": 2}
    folder = tempfile.mkdtemp(prefix="first-hour-")
    for low, high in ((0, 60), (60, 300), (300, 900)):
        for name in schemas:
            # The stream that runs ahead delivers all it has in the first step.
            first, last = ((0, 900) if low == 0 else (0, 0)) if name == ahead else (low, high)
            part = [r for r in rows[name] if at(first) <= r[time[name]] < at(last)]
            spark.createDataFrame(part, schemas[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        streams = [read_stream(spark, f"{folder}/{name}", spark.createDataFrame([], s).schema) for name, s in schemas.items()]
        found = first_hour_measures(*streams, f"{folder}/table", f"{folder}/checkpoint")
    assert sorted((r[0], str(r[1]), str(r[2]), *r[3:]) for r in map(tuple, found.collect())) == want and len(want) > 20


def test_rows_wait_only_while_a_partner_may_come(spark):
    at = lambda m: START + dt.timedelta(minutes=m)
    folder = tempfile.mkdtemp(prefix="waiting-")
    schemas = {"news": "IDLink long, Source string, Topic string, PublishDate timestamp_ntz",
               "measures": "IDLink long, Platform string, measured_at timestamp_ntz, level long"}
    for low in (0, 2000):
        rows = {"news": [(i, "s", "t", at(i)) for i in range(low, low + 2000)],
                "measures": [(i, "F", at(i + 20), i) for i in range(low, low + 2000)]}
        for name, schema in schemas.items():
            spark.createDataFrame(rows[name], schema).write.mode("append").parquet(f"{folder}/{name}")
        streams = [read_stream(spark, f"{folder}/{name}", spark.createDataFrame([], s).schema) for name, s in schemas.items()]
        found = first_hour_measures(*streams, f"{folder}/table", f"{folder}/checkpoint")
        last = max(committed_numbers(spark, f"{folder}/table_waiting", "batch_id"))
        assert 0 < spark.read.parquet(f"{folder}/table_waiting/batch_id={last}").count() < 150
    assert found.count() == found.distinct().count() == 4000
