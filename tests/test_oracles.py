"""Every report with DuckDB SQL gives the same rows as that SQL, on the dirty tables
(nulls, repeated rows, repeated keys, odd text)."""

from __future__ import annotations

import os

import pytest

from newsfacets.plans.catalog import ORACLE_SQL, REPORTS
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_sql(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    got = REPORTS[name](spark, tables).toPandas()
    want = duck(tables).sql(ORACLE_SQL[name]).df()
    assert_same_rows(got[list(want.columns)], want)
