"""Data-quality views of the news table: repeats, identifier conflicts, merges, checks
and a column profile.  All are aggregations keyed by the full row or by IDLink."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfacets.functions.timeparts import timestamp_text
from newsfacets.operators.volume import WINDOW_FIRST_DAY, WINDOW_LAST_DAY
from newsfacets.sources.tables import NEWS_COLUMNS, PLATFORMS, TOPICS

# Columns that keep the value of one chosen row when items are merged.
_DESCRIPTIVE = [c for c in NEWS_COLUMNS if c not in ("IDLink", *PLATFORMS)]


def exact_repeats(news: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice (nulls equal, text byte for byte), with copies."""
    return (news.groupBy(*NEWS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def dedup(news: DataFrame) -> DataFrame:
    """One row per distinct row; rows sharing an IDLink but differing anywhere all stay."""
    return news.select(*NEWS_COLUMNS).distinct()


def id_conflicts(news: DataFrame) -> DataFrame:
    """IDLinks whose rows are not all equal: n_rows, n_distinct and the differing columns.

    Exact repeats collapse first; per IDLink a column differs when its min and max
    differ or it mixes null and non-null, so no distinct aggregate is needed.
    """
    distinct_rows = news.groupBy(*NEWS_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    cols = [c for c in NEWS_COLUMNS if c != "IDLink"]
    aggs = [F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")]
    for c in cols:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
                 F.count(c).alias(f"__cnt_{c}")]
    per_id = distinct_rows.groupBy("IDLink").agg(*aggs).where(F.col("n_distinct") > 1)
    differs = [
        F.when((F.col(f"__min_{c}") != F.col(f"__max_{c}"))
               | ((F.col(f"__cnt_{c}") > 0) & (F.col(f"__cnt_{c}") < F.col("n_distinct"))),
               F.lit(c))
        for c in cols]
    return per_id.select("IDLink", "n_rows", "n_distinct",
                         F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("columns"))


def merge_items(news: DataFrame) -> DataFrame:
    """One row per IDLink: the largest popularity per platform (a re-crawl only grows it;
    -1, not measured, loses to any measure) and the descriptive columns of the smallest
    such row.  Taking max and min makes the merge idempotent and order independent, so
    merging the result again with any part of the input changes nothing.
    """
    merged = news.groupBy("IDLink").agg(
        *[F.max(p).alias(p) for p in PLATFORMS],
        F.min(F.struct(*_DESCRIPTIVE)).alias("__row"))
    return merged.select("IDLink", *[F.col(f"__row.{c}").alias(c) for c in _DESCRIPTIVE],
                         *PLATFORMS).select(*NEWS_COLUMNS)


def failed_checks(news: DataFrame, first_day: dt.date = WINDOW_FIRST_DAY,
                  last_day: dt.date = WINDOW_LAST_DAY, topics: list[str] = TOPICS) -> DataFrame:
    """One row per (news row, failed check): IDLink and check name."""
    day = F.to_date("PublishDate")
    checks = [
        ("PublishDate null", F.col("PublishDate").isNull()),
        ("PublishDate outside window", F.col("PublishDate").isNotNull()
         & ((day < F.lit(first_day)) | (day > F.lit(last_day)))),
        ("Topic null", F.col("Topic").isNull()),
        ("Topic not canonical", F.col("Topic").isNotNull() & ~F.col("Topic").isin(*topics)),
        ("Title missing", F.col("Title").isNull() | (F.col("Title") == "")),
        ("Headline missing", F.col("Headline").isNull() | (F.col("Headline") == "")),
        ("Sentiment missing", F.col("SentimentTitle").isNull() | F.col("SentimentHeadline").isNull()),
        ("Popularity below -1", F.greatest(*[F.col(p) < -1 for p in PLATFORMS])),
    ]
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return news.select("IDLink", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("check"))


def ingest_split(news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a reason): a row is valid when PublishDate and
    Topic are set; the reason names the first failed check in that order."""
    reason = (F.when(F.col("PublishDate").isNull(), F.lit("PublishDate null"))
              .when(F.col("Topic").isNull(), F.lit("Topic null")))
    tagged = news.withColumn("reason", reason)
    return (tagged.where(F.col("reason").isNull()).select(*NEWS_COLUMNS),
            tagged.where(F.col("reason").isNotNull()))


def column_profile(news: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values and the smallest / largest value
    as text (numbers in numeric order, text in byte order, timestamps to the second).

    One aggregation computes every column's figures; the 11 x 6 result is then turned
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in NEWS_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__nn"), F.count_distinct(c).alias(f"{c}__nd"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = news.agg(*aggs)

    def as_text(c: str, suffix: str):
        col = F.col(f"{c}__{suffix}")
        if c == "PublishDate":
            return timestamp_text(col)
        return col.cast("string")

    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("__rows").alias("n_rows"),
                 (F.col("__rows") - F.col(f"{c}__nn")).alias("n_null"),
                 F.col(f"{c}__nd").alias("n_distinct"),
                 as_text(c, "min").alias("min_value"), as_text(c, "max").alias("max_value"))
        for c in NEWS_COLUMNS])
    return wide.select(F.inline(entries))
