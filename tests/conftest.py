"""Shared fixtures: one local SparkSession, the test tables folder and a DuckDB helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="newsfacets-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("newsfacets-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the news tables registered as views under their names."""
    con = duckdb.connect()
    for name in ("news_items", "feedback_series", "stop_words"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, digits)
    if isinstance(v, np.ma.MaskedArray):
        return _value(v.tolist(), digits)
    if isinstance(v, (datetime.datetime, datetime.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 1) == 0:
        return _value(v.item(), digits)
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes, dict)):
        return tuple(_value(x, digits) for x in v)
    return v


def _rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    objs = df.astype(object).where(pd.notna(df), None)
    return [tuple(_value(v, digits) for v in r) for r in objs.itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    """Equal as multisets of rows, floats compared after rounding to ``digits`` places."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    ra = sorted(_rows(actual, digits), key=key)
    re_ = sorted(_rows(expected, digits), key=key)
    for x, y in zip(ra, re_):
        assert x == y, (x, y)
