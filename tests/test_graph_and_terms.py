"""Graph, profile and term reports against brute-force versions on the dirty tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from newsfacets.plans import quality_reports, text_reports
from tests.conftest import duck

_VOCAB_SQL = f"{text_reports._VOCAB_SETS_SQL} SELECT field, topic, word FROM vocab"


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _vocab(con):
    words = defaultdict(list)
    for field, topic, word in con.sql(_VOCAB_SQL).fetchall():
        words[(field, topic)].append(word)
    return {g: sorted(ws) for g, ws in words.items()}


def test_word_rank_matches_power_iteration(spark, odd_dir):
    con = duck(odd_dir)
    vocab = _vocab(con)
    weights = defaultdict(dict)
    for field, topic, a, b, n in con.sql(text_reports.COOCCURRENCE_PAIRS_SQL).fetchall():
        weights[(field, topic)][(a, b)] = n
    want = {}
    for g, words in vocab.items():
        k = len(words)
        idx = {w: i for i, w in enumerate(words)}
        c = np.zeros((k, k))
        for (a, b), n in weights[g].items():
            c[idx[a], idx[b]] = c[idx[b], idx[a]] = n
        out = c.sum(axis=1)
        s = np.full(k, 1.0 / k)
        for _ in range(2000):
            spread = np.zeros(k)
            for v in range(k):
                spread += s[v] * (c[v] / out[v] if out[v] > 0 else np.full(k, 1.0 / k))
            nxt = 0.15 / k + 0.85 * spread
            if np.abs(nxt - s).max() < 1e-15:
                s = nxt
                break
            s = nxt
        for w in words:
            want[(*g, w)] = s[idx[w]]
    got = text_reports.cooccurrence_word_rank(spark, odd_dir).collect()
    assert {(r["field"], r["topic"], r["word"]) for r in got} == set(want)
    by_group = defaultdict(list)
    for r in got:
        assert math.isclose(r["score"], want[(r["field"], r["topic"], r["word"])], rel_tol=1e-6)
        by_group[(r["field"], r["topic"])].append(r)
    for rows in by_group.values():
        assert math.isclose(sum(r["score"] for r in rows), 1.0, rel_tol=1e-9)
        ordered = sorted(rows, key=lambda r: r["rank"])
        assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))
        for x, y in zip(ordered, ordered[1:]):
            assert x["score"] >= y["score"] * (1 - 1e-6)


def test_components_match_graph_search(spark, odd_dir):
    con = duck(odd_dir)
    vocab = _vocab(con)
    adj = defaultdict(lambda: defaultdict(set))
    for field, topic, a, b, n_ab, pmi in con.sql(text_reports.WORD_PMI_BY_TOPIC_SQL).fetchall():
        if n_ab >= 5 and pmi > 0:
            adj[(field, topic)][a].add(b)
            adj[(field, topic)][b].add(a)
    want = {}
    for g, words in vocab.items():
        seen = set()
        for w in words:
            if w in seen:
                continue
            comp, todo = {w}, [w]
            while todo:
                for nb in adj[g][todo.pop()]:
                    if nb not in comp:
                        comp.add(nb)
                        todo.append(nb)
            seen |= comp
            for m in comp:
                want[(*g, m)] = (min(comp), len(comp))
    got = text_reports.word_graph_components(spark, odd_dir).collect()
    assert {(r["field"], r["topic"], r["word"]): (r["component"], r["size"]) for r in got} == want


def test_column_profile(spark, odd_dir):
    con = duck(odd_dir)
    got = {r["column"]: r for r in quality_reports.news_column_profile(spark, odd_dir).collect()}
    cols = [c[0] for c in con.sql("DESCRIBE news_items").fetchall()]
    assert sorted(got) == sorted(cols)
    n_rows = con.sql("SELECT count(*) FROM news_items").fetchall()[0][0]
    for c, kind in con.sql("SELECT column_name, column_type FROM (DESCRIBE news_items)").fetchall():
        n_null, n_distinct, lo, hi = con.sql(
            f'SELECT count(*) - count("{c}"), count(DISTINCT "{c}"), min("{c}"), max("{c}") '
            f"FROM news_items").fetchall()[0]
        r = got[c]
        assert (r["n_rows"], r["n_null"], r["n_distinct"]) == (n_rows, n_null, n_distinct), c
        for text, value in ((r["min_value"], lo), (r["max_value"], hi)):
            if value is None:
                assert text is None
            elif kind.startswith("TIMESTAMP"):
                assert text == value.strftime("%Y-%m-%d %H:%M:%S")
            elif kind in ("BIGINT", "DOUBLE", "INTEGER"):
                assert float(text) == float(value)
            else:
                assert text == value
