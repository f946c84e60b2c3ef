"""Word sets, daily sketches, totals by level and headline search against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newsfacets.operators import word_sets
from newsfacets.operators.reach import add_summaries, outlet_reach, read_summaries
from newsfacets.operators.totals import news_totals
from newsfacets.operators.word_sets import topic_word_rules
from newsfacets.sources.tables import NEWS_SCHEMA, PLATFORMS, STOP_WORDS_SCHEMA, read_news

DAY = dt.datetime(2016, 1, 4, 12)


def _news(spark, rows):
    """Rows of (topic, headline, outlet, date, Facebook)."""
    return spark.createDataFrame([(k, None, h, s, t, d, 0.0, 0.5, v, -1, None) for k, (t, h, s, d, v) in enumerate(rows)], NEWS_SCHEMA)


def test_word_sets_of_any_size(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(7)] + ["the"]
    texts = [(rng.choice(["economy", "Economy ", "software"]), " ".join(rng.choices(words, weights=range(10, 2, -1), k=rng.randrange(14)))) for _ in range(150)]
    texts += [("small", "w1 w2 w3 w3")] * 9 + [("economy", None), (None, "w1 w2 w3")]
    got = topic_word_rules(_news(spark, [(t, h, None, None, 1) for t, h in texts]), spark.createDataFrame([("the", "english")], STOP_WORDS_SCHEMA),
                           least_percent=12)
    baskets = defaultdict(list)
    for topic, text in texts:
        if topic and text is not None:
            baskets[topic.strip().lower()].append(set(text.split()) - {"the"})
    want = {}
    for topic, sets in baskets.items():
        held = lambda ws: sum(ws <= s for s in sets)
        for size in range(3, 8):
            for ws in combinations(words[:7], size):
                if (n := held(set(ws))) >= 10 and n * 100 > 12 * len(sets):
                    for w in ws:
                        others = [x for x in ws if x != w]
                        confidence = n / held(set(others))
                        want[topic, " ".join(others), w] = (n, confidence, confidence * len(sets) / held({w}))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert found.keys() == want.keys() and max(len(k[1].split()) for k in want) >= 3
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    assert topic_word_rules(_news(spark, []), spark.createDataFrame([], STOP_WORDS_SCHEMA)).count() == 0


def test_sets_are_counted_in_parts_and_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(word_sets, "SETS_AT_ONCE", 3)
    baskets = spark.range(0, 3000, 1, 7).selectExpr("'t' AS topic", "filter(array('a', 'b', 'c', 'd', 'x'), (w, i) -> id % (i + 1) = 0) AS words")
    sets = list(combinations("abcd", 2))
    got = {sets[r["set"]]: r["n"] for r in word_sets._held_together(baskets, {"t": sets}).collect()}
    assert got == {s: sum(all(i % ("abcd".index(w) + 1) == 0 for w in s) for i in range(3000)) for s in sets}


def test_reach_from_stored_summaries(spark, sf01):
    news = read_news(spark, sf01)
    path = tempfile.mkdtemp(prefix="reach-") + "/summaries"
    assert read_summaries(spark, path) is None
    add_summaries(news.where("PublishDate < '2016-03-01'"), path)
    files = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if "2016-02" in d}
    add_summaries(news, path)
    assert files and files == {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if "2016-02" in d}

    ranges = defaultdict(list)
    for r in news.where("Topic IS NOT NULL").withColumn("d", F.to_date("PublishDate")).where("d BETWEEN '2015-11-10' AND '2016-07-07'").collect():
        for p in PLATFORMS:
            if (r[p] or 0) > 0:
                for k in range(28):
                    if (day := r.d + dt.timedelta(days=k)) <= dt.date(2016, 7, 7):
                        ranges[p, r.Topic.strip().lower(), day].append((r[p], r.Source))
    got = outlet_reach(read_summaries(spark, path)).collect()
    assert {(r.platform, r.topic, r.day) for r in got} == ranges.keys()
    for r in got:
        items = ranges[r.platform, r.topic, r.day]
        n, values, outlets = len(items), [v for v, _ in items], len({s for _, s in items} - {None})
        assert r.n_items == n and abs(r.outlets_est - outlets) <= 0.05 * outlets and r.p50 <= r.p90
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in values
            assert sum(v < value for v in values) <= (share + 0.02) * n and sum(v <= value for v in values) >= (share - 0.02) * n


def test_missing_values_are_no_subtotals(spark):
    rows = [("economy", None, None, DAY, 5), ("economy", None, "A", None, -1), (None, None, "A", DAY, None)]
    got = {tuple(r)[:4]: (r.n_items, r.popularity) for r in news_totals(_news(spark, rows)).collect()}
    assert got["all", None, None, None] == (3, 5) and got["topic", None, None, None] == (1, 0)
    assert got["month+outlet", None, None, "A"] == (1, 0) and got["outlet", None, None, None] == (1, 5)
    levels = Counter(k[0] for k in got for _ in range(got[k][0]))
    assert set(levels.values()) == {3} and len(levels) == 8
