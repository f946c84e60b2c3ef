"""Releases of the analysis data set: a clean news file and the feedback file family that goes with it.

A release consists of several files, which cannot be written in one step.  So each release has a
folder of its own, and its manifest is written last, elsewhere: a release counts from the moment
its manifest is complete.  A job that stops half way leaves the current release as it is, and
the next run writes over the unfinished files.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.functions.feedback import sentinel_as_zero
from newsfacets.operators.common import stage
from newsfacets.operators.quality import ingest_split, merge_items
from newsfacets.plans.outputs import out_folder, removes_staged, write_parquet
from newsfacets.session import committed_numbers
from newsfacets.sources.csv_io import write_csv
from newsfacets.sources.tables import FEEDBACK_VALUES_SCHEMA, N_SLICES, PLATFORMS, read_feedback_series, read_news

NEWS_FILE = "News.csv"


def current_release(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest complete release in ``out_dir``, if there is one."""
    done = committed_numbers(spark, f"{out_dir}/manifests", "release")
    return f"{out_dir}/releases/{max(done)}" if done else None


def write_family(feedback: DataFrame, folder: str) -> None:
    """Write ``feedback`` as one CSV member per FileName, all in one pass.

    Spark names each member's folder after the partition; it is then given the file's own name."""
    spark = feedback.sparkSession
    fields = FEEDBACK_VALUES_SCHEMA.fieldNames()
    write_csv(feedback.select("FileName", *fields), folder, partition_by=["FileName"])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(root):
        key, _, name = status.getPath().getName().partition("=")
        if key == "FileName":
            fs.rename(status.getPath(), path(root, unquote(name)))


def _totals(by: Column, final: Column) -> list[Column]:
    return [F.count(by).alias("n_rows"), F.count_distinct("IDLink").alias("n_items"),
            F.coalesce(F.sum(final), F.lit(0)).alias("total_final")]


@removes_staged
def dataset_release_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish a release from the raw deliveries, and return its manifest.

    ``News.csv`` has one row per item that a valid row (with PublishDate and Topic) describes,
    with its highest popularity per platform.  Each feedback file has the distinct series whose
    item is in the news file.  The manifest has, per file, its rows, items and total final
    popularity, files left without rows included.  Invalid news rows and series without an item
    go to the release's quarantine with a reason.  Each file is a folder of parts, as Spark
    reads and writes it; the files of earlier releases stay where they are.
    """
    out = out_folder(spark, "dataset_release_job", out_dir)
    number = max(committed_numbers(spark, f"{out}/manifests", "release"), default=0) + 1
    target = f"{out}/releases/{number}"
    valid, invalid = ingest_split(read_news(spark, tables_dir))
    write_parquet(invalid, f"{target}/quarantine/news")
    items = stage(merge_items(valid), "items")
    write_csv(items, f"{target}/{NEWS_FILE}")

    feedback = read_feedback_series(spark, tables_dir)
    known = items.select(F.col("IDLink").alias("item"))
    checked = stage(feedback.distinct().join(known, F.col("IDLink") == F.col("item"), "left"), "series")
    write_parquet(checked.where("item IS NULL").drop("item").withColumn("reason", F.lit("item not in the news")),
                  f"{target}/quarantine/feedback")
    series = checked.where("item IS NOT NULL").drop("item")
    write_family(series, f"{target}/feedback")

    final = sum((F.greatest(F.coalesce(p, F.lit(0)), F.lit(0)) for p in PLATFORMS), F.lit(0))
    news_row = items.agg(*_totals(F.lit(1), final)).select(F.lit(NEWS_FILE).alias("file"), "*")
    in_release = F.col("item").isNotNull()
    level = F.when(in_release, sentinel_as_zero(F.col(f"TS{N_SLICES}")))
    files = (checked.withColumn("IDLink", F.when(in_release, F.col("IDLink")))
             .groupBy(F.col("FileName").alias("file")).agg(*_totals(F.col("item"), level)))
    empty = [r["file"] for r in files.where("n_rows = 0").collect()]
    for name in empty:
        write_csv(series.limit(0).drop("FileName"), f"{target}/feedback/{name}")
    return write_parquet(news_row.union(files), f"{out}/manifests/release={number}")


DATASET_MANIFEST_SQL = """
WITH valid AS (SELECT * FROM news_items WHERE PublishDate IS NOT NULL AND Topic IS NOT NULL),
items AS (SELECT IDLink, max(Facebook) AS f, max(GooglePlus) AS g, max(LinkedIn) AS l FROM valid GROUP BY IDLink),
files AS (SELECT DISTINCT FileName FROM feedback_series),
kept AS (SELECT DISTINCT * FROM feedback_series WHERE IDLink IN (SELECT IDLink FROM items))
SELECT 'News.csv' AS file, count(*) AS n_rows, count(*) AS n_items,
  CAST(coalesce(sum(greatest(coalesce(f, 0), 0) + greatest(coalesce(g, 0), 0) + greatest(coalesce(l, 0), 0)), 0) AS BIGINT) AS total_final
FROM items
UNION ALL
SELECT f.FileName, count(k.FileName), count(DISTINCT k.IDLink),
  CAST(coalesce(sum(CASE WHEN k.TS144 = -1 THEN 0 ELSE k.TS144 END), 0) AS BIGINT)
FROM files f LEFT JOIN kept k ON k.FileName = f.FileName GROUP BY f.FileName
"""
