"""Run every analysis from raw inputs to written outputs, resuming after a stop.

Each analysis writes into its own folder and, only after all its outputs are committed,
a small done-marker table.  A rerun with the same output folder skips analyses whose
marker exists for the same input files, so finished outputs are neither redone nor duplicated; an analysis that
stopped half way has no marker and runs again, overwriting its partial outputs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsfacets.plans import jobs
from newsfacets.session import files_under, run_dir
from newsfacets.sources.tables import table_path

INPUTS = ("news_items", "feedback_series", "stop_words")

# The analyses in run order: name, job, and the folder (under the job's output) holding
# its main table.
ANALYSES: list[tuple[str, Callable[..., DataFrame], str]] = [
    ("word_count_job", jobs.word_count_job, "counts"),
    ("early_popularity_job", jobs.early_popularity_job, "means"),
    ("topic_sentiment_job", jobs.topic_sentiment_job, "summary"),
    ("cooccurrence_job", jobs.cooccurrence_job, "cells"),
    ("temporal_popularity_job", jobs.temporal_popularity_job, "box_stats"),
    ("news_volume_job", jobs.news_volume_job, "daily"),
    ("bow_dataset_job", jobs.bow_dataset_job, "features"),
]


def _done(spark: SparkSession, marker: str) -> bool:
    try:
        spark.read.parquet(marker).limit(1).collect()
        return True
    except AnalysisException:
        return False


def run_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
            analyses: list[tuple[str, Callable[..., DataFrame], str]] | None = None) -> DataFrame:
    """Run (or resume) all analyses; returns one row per analysis: job, status ('ran' or
    'skipped' in this call), output folder and the row count of its main table."""
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    base = out_dir.rstrip("/") if out_dir else run_dir(spark, "analysis_restart", stable_key=key)
    # A changed input file is another input, with outputs of its own.
    files = [f for table in INPUTS for f in files_under(spark, table_path(tables_dir, table))]
    base = f"{base}/{hashlib.sha1(repr(files).encode()).hexdigest()[:16]}"
    status = []
    for name, job, main in analyses if analyses is not None else ANALYSES:
        marker = f"{base}/_done/{name}"
        if _done(spark, marker):
            status.append((name, "skipped", f"{base}/{name}/{main}"))
            continue
        job(spark, tables_dir, f"{base}/{name}")
        spark.range(1).select(F.lit(name).alias("job"), F.current_timestamp().alias("finished")) \
            .write.mode("overwrite").parquet(marker)
        status.append((name, "ran", f"{base}/{name}/{main}"))
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("job"), F.lit(state).alias("status"),
                     F.lit(path).alias("output"), "rows")
             for name, state, path in status]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def analysis_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All analyses from raw inputs to written outputs, resumable after a stop."""
    return run_all(spark, tables_dir)
