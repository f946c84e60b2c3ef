"""A keyed item table kept as numbered versions under one folder.

Each upsert writes the merged table as a new ``version=N`` sub-folder; readers take the
highest complete version.  A version is visible only after Spark commits its files, so
a stopped write leaves the previous version in place, and writing version N again
replaces it, which makes a replayed upsert idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from newsfacets.session import committed_numbers


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """Highest committed version number (optionally below ``below``), or None."""
    return max((v for v in committed_numbers(spark, path, "version") if below is None or v < below), default=None)


def read_version(spark: SparkSession, path: str, version: int, schema: T.StructType) -> DataFrame:
    """The rows of one version, with the declared schema."""
    return spark.read.schema(schema).parquet(f"{path}/version={version}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The rows of the highest committed version, or None for a new table."""
    v = latest_version(spark, path)
    return None if v is None else read_version(spark, path, v, schema)


def upsert(spark: SparkSession, path: str, updates: DataFrame,
           merge: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
    """Merge ``updates`` into the table and write the result as a new version.

    ``merge`` reduces a union of old rows and updates to one row per key; it must be
    idempotent.  With ``version`` given (a streaming batch id), the base is the highest
    version below it, so replaying that batch rewrites the same version.
    """
    schema = updates.schema
    if version is None:
        base_v = latest_version(spark, path)
        version = 0 if base_v is None else base_v + 1
    else:
        base_v = latest_version(spark, path, below=version)
    combined = updates
    if base_v is not None:
        combined = read_version(spark, path, base_v, schema).unionByName(updates)
    merge(combined).write.mode("overwrite").parquet(f"{path}/version={version}")
    return version
