"""Text cleaning, tokenising and bag-of-words normalisation on hand-built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from newsfacets.functions.text import (
    clean_text, space_pieces, stop_word_pattern, word_tokens,
)
from newsfacets.plans.catalog import REPORTS


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("r")).first()["r"]


def test_clean_text_examples(spark):
    assert _one(spark, clean_text, "Kalo's U.S. trip...") == "Kalo  US trip"
    assert _one(spark, clean_text, "O'Drean don’t") == "ODrean dont"
    assert _one(spark, clean_text, "wait...what a—b") == "waitwhat ab"
    assert _one(spark, clean_text, "the 'sharing economy'") == "the  haring economy"
    assert _one(spark, clean_text, "pro-Palestine\tcafé_2 3.5%") == "pro Palestine\tcaf_2 35"
    assert _one(spark, clean_text, None) is None
    assert _one(spark, clean_text, "") == ""


def test_word_tokens(spark):
    assert _one(spark, word_tokens, "Obama's  U.S.\ttrip\n") == ["obama", "us", "trip"]
    assert _one(spark, word_tokens, "OBAMA'S") == ["obamas"]
    assert _one(spark, word_tokens, "... --- !!!") == []
    assert _one(spark, word_tokens, None) is None


def test_space_pieces_keep_tabs(spark):
    pieces = _one(spark, space_pieces, "oil  up\toil oil")
    assert sorted(pieces) == sorted(["oil", "", "up\toil"])


def test_stop_word_pattern_prefers_longer_words(spark):
    pattern = stop_word_pattern(["it", "it's", "i"])
    got = _one(spark, lambda c: F.regexp_replace(c, pattern, ""), "it's item i it")
    assert got == " item  "


@pytest.mark.parametrize("report, steps", [("word_popularity_effect", 2)])
def test_each_text_is_cleaned_once(spark, sf001, report, steps):
    plan = REPORTS[report](spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") <= steps
