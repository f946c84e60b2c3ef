"""The hot-key join gives exactly the rows of a plain inner join, whichever side is hot."""

from __future__ import annotations

import os

import pandas as pd

from newsfacets.operators.common import skew_join
from newsfacets.operators.feedback import news_join
from newsfacets.plans.feedback_reports import FEEDBACK_NEWS_JOIN_SQL
from newsfacets.sources.tables import read_feedback_series, read_news
from tests.conftest import assert_same_rows, duck


def _brute(left: pd.DataFrame, right: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    pairs = []
    for _, a in left.iterrows():
        for _, b in right.iterrows():
            if all(a[k] is not None and b[k] is not None and a[k] == b[k] for k in keys):
                row = a.to_dict()
                row.update({c: b[c] for c in right.columns if c not in keys})
                pairs.append(row)
    return pd.DataFrame(pairs, columns=[*left.columns, *[c for c in right.columns if c not in keys]])


def _tables(spark):
    # Key 1 is hot on the left, key 2 on both sides, key 3 on the right only; key 4 is
    # cold, key 5 has no partner and null keys never match.  Left rows of key 2 repeat
    # exactly, so their buckets must come from position, not content.
    left = ([(1, "k", f"l1-{i}") for i in range(9)] + [(2, "k", "l2")] * 7
            + [(3, "k", "l3"), (4, "k", "l4"), (5, "k", "l5"), (None, "k", "ln"), (2, None, "lx")])
    right = ([(1, "k", "r1")] + [(2, "k", f"r2-{i}") for i in range(5)]
             + [(3, "k", f"r3-{i}") for i in range(8)] + [(4, "k", "r4"), (4, "k", "r4"),
                                                         (None, "k", "rn"), (2, None, "rx")])
    l_df = spark.createDataFrame(left, "id long, part string, lv string")
    r_df = spark.createDataFrame(right, "id long, part string, rv string")
    return l_df, r_df


def test_skew_join_matches_brute_force(spark):
    l_df, r_df = _tables(spark)
    want = _brute(l_df.toPandas(), r_df.toPandas(), ["id", "part"])
    for hot_rows in (1, 2, 3, 100):
        got = skew_join(l_df, r_df, ["id", "part"], hot_rows=hot_rows).toPandas()
        assert len(got) == len(want) == 9 + 7 * 5 + 8 + 2
        assert_same_rows(got[list(want.columns)], want)


def test_skew_join_single_key(spark):
    l_df, r_df = _tables(spark)
    l1, r1 = l_df.drop("part"), r_df.drop("part")
    want = _brute(l1.toPandas(), r1.toPandas(), ["id"])
    got = skew_join(l1, r1, ["id"], hot_rows=2).toPandas()
    assert_same_rows(got[list(want.columns)], want)


def test_news_join_with_hot_identifiers(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = news_join(read_feedback_series(spark, tables), read_news(spark, tables),
                    hot_rows=1).toPandas()
    want = duck(tables).sql(FEEDBACK_NEWS_JOIN_SQL).df()
    assert_same_rows(got[list(want.columns)], want)


def test_numbering_splits_a_group_of_copies(spark):
    from pyspark.sql import functions as F

    from newsfacets.operators.common import numbered

    # A third of the rows are exact copies of one row; the rest are distinct.
    rows = [(7, "same")] * 300 + [(i, f"v{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(6)
    # Keep the tiny range partitions apart so that their spread can be seen.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = numbered(df, [], [F.asc("k"), F.asc("v")], "n")
        got = out.collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(r["n"] for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r["n"])
    assert [(r["k"], r["v"]) for r in ordered] == sorted(rows)
    # The staged partitioning keeps each row's range partition; the copies span several.
    staged = out.inputFiles()[0].rsplit("/", 1)[0]
    parts = (spark.read.parquet(staged).where(F.col("v") == "same")
             .select("__pid").distinct().count())
    assert parts > 1


def test_skew_join_random_tables(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.integers(0, 3))
    side = st.lists(st.tuples(keys, st.sampled_from(["x", "y"])), max_size=25)

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(left=side, right=side, hot_rows=st.integers(1, 6))
    def check(left, right, hot_rows):
        l_df = spark.createDataFrame(left, "id long, lv string")
        r_df = spark.createDataFrame(right, "id long, rv string")
        want = _brute(l_df.toPandas(), r_df.toPandas(), ["id"]) if left and right else None
        got = skew_join(l_df, r_df, ["id"], hot_rows=hot_rows).toPandas()
        if want is None or want.empty:
            assert got.empty
        else:
            assert_same_rows(got[list(want.columns)], want)

    check()
