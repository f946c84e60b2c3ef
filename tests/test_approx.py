"""The approximate reports stay inside their stated error bounds, checked against exact
DuckDB results on the dirty tables."""

from __future__ import annotations

import math
import os

import pytest

from newsfacets.plans import news_reports, text_reports
from tests.conftest import duck

# Token occurrences per field, stored Topic and word, cleaned like the text reports.
_TOKENS_SQL = f"""
WITH {text_reports._STACKED_SQL}
SELECT field, Topic AS topic, word, count(*) AS n FROM tokens GROUP BY ALL
"""


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_distinct_words_within_five_percent(spark, odd_dir):
    exact = duck(odd_dir).sql(f"""
        SELECT field, topic, sum(n) AS n_tokens, count(*) AS distinct_words
        FROM ({_TOKENS_SQL}) GROUP BY ALL""").df()
    want = {(r.field, _key(r.topic)): (r.n_tokens, r.distinct_words) for r in exact.itertuples()}
    got = text_reports.approx_distinct_words_by_topic(spark, odd_dir).collect()
    assert {(r["field"], r["topic"]) for r in got} == set(want)
    for r in got:
        n_tokens, distinct = want[(r["field"], r["topic"])]
        assert r["n_tokens"] == n_tokens
        assert abs(r["distinct_est"] - distinct) <= 0.05 * distinct


def test_frequent_words_bounds(spark, odd_dir):
    exact = duck(odd_dir).sql(_TOKENS_SQL).df()
    totals = exact.groupby(["field", "topic"], dropna=False)["n"].sum()
    counts = {(r.field, _key(r.topic), r.word): r.n for r in exact.itertuples()}
    got = text_reports.approx_top_words_by_topic(spark, odd_dir).collect()
    found = {(r["field"], r["topic"], r["word"]): r for r in got}
    t_of = {(f, _key(t)): n for (f, t), n in totals.items()}
    for key, n in counts.items():
        if n >= 0.01 * t_of[key[:2]]:
            assert key in found, key
    for key, r in found.items():
        t = t_of[key[:2]]
        assert r["n_tokens"] == t
        assert counts[key] >= 0.005 * t
        assert abs(r["count_est"] - counts[key]) <= 0.001 * t


def test_popularity_quantiles_rank_error(spark, odd_dir):
    groups = duck(odd_dir).sql("""
        WITH long AS (
          SELECT 'Facebook' AS platform, Topic, Facebook AS v FROM news_items UNION ALL
          SELECT 'GooglePlus', Topic, GooglePlus FROM news_items UNION ALL
          SELECT 'LinkedIn', Topic, LinkedIn FROM news_items)
        SELECT platform, Topic, list(v) AS vs FROM long WHERE v > 0 GROUP BY ALL""").df()
    values = {(r.platform, _key(r.Topic)): sorted(r.vs) for r in groups.itertuples()}
    got = news_reports.approx_popularity_quantiles(spark, odd_dir).collect()
    assert {(r["platform"], r["Topic"]) for r in got} == set(values)
    for r in got:
        vs = values[(r["platform"], r["Topic"])]
        n = len(vs)
        assert r["n"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(v < p for v in vs)
            at_most = sum(v <= p for v in vs)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n, (r, q)


def test_daily_distinct_sources_within_five_percent(spark, odd_dir):
    exact = duck(odd_dir).sql("""
        SELECT Topic, CAST(PublishDate AS DATE) AS day, count(*) AS n_rows,
               count(DISTINCT Source) AS sources
        FROM news_items WHERE PublishDate IS NOT NULL AND Source IS NOT NULL GROUP BY ALL""").df()
    want = {(_key(r.Topic), r.day.date()): (r.n_rows, r.sources) for r in exact.itertuples()}
    got = news_reports.approx_daily_distinct_sources(spark, odd_dir).collect()
    assert {(r["Topic"], r["day"]) for r in got} == set(want)
    for r in got:
        n_rows, sources = want[(r["Topic"], r["day"])]
        assert r["n_rows"] == n_rows
        assert abs(r["sources_est"] - sources) <= 0.05 * sources
