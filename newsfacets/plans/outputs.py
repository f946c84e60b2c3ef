"""Where jobs write, and what they leave behind."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsfacets.operators.common import staged_tables_removed
from newsfacets.session import run_dir


def removes_staged(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``job`` and then remove the intermediates it staged: a job's result is read
    back from its own output folder, so nothing it returns depends on them."""
    @functools.wraps(job)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs) -> DataFrame:
        with staged_tables_removed(spark):
            return job(spark, tables_dir, *args, **kwargs)
    return run


def out_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir``, or a fresh folder for this run of job ``name``."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, name)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df``, replacing an earlier output, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
