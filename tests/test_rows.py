"""Row fingerprints are equal exactly when rows are equal."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsfacets.functions.rows import row_fingerprint
from newsfacets.sources.tables import read_news

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                       T.StructField("x", T.DoubleType()), T.StructField("t", T.TimestampNTZType())])


def test_fingerprint_separates_what_concatenation_would_merge(spark):
    t0 = dt.datetime(2016, 1, 2, 3, 4, 5)
    rows = [
        ("ab", "c", 1.0, t0), ("a", "bc", 1.0, t0), ("a:b", None, 1.0, t0), ("a", ":b", 1.0, t0),
        ("-", None, 1.0, t0), (None, "-", 1.0, t0), ("", None, 1.0, t0), (None, "", 1.0, t0),
        (None, None, None, None), ("ab", "c", 1.0000000000000002, t0),
        ("ab", "c", 1.0, t0.replace(microsecond=1)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    fps = [r[0] for r in df.select(row_fingerprint(SCHEMA)).collect()]
    assert len(set(fps)) == len(rows)


def test_fingerprint_equal_for_equal_rows(spark):
    t0 = dt.datetime(2016, 1, 2, 3, 4, 5, 123456)
    rows = [("x", None, 0.0, t0), ("x", None, -0.0, t0), ("x", None, 0.0, t0),
            (None, None, float("nan"), None), (None, None, float("nan"), None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert df.select(row_fingerprint(SCHEMA)).distinct().count() == df.distinct().count() == 2


def test_fingerprint_counts_distinct_news_rows(spark, data_root):
    news = read_news(spark, os.path.join(data_root, "odd"))
    fp = news.select(row_fingerprint(news.schema).alias("fp"))
    assert fp.agg(F.countDistinct("fp")).first()[0] == news.distinct().count()
