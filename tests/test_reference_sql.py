"""Every query with reference SQL returns the same rows as that SQL run on DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.frames import assert_same_rows
from wardflow.plans import queries
from wardflow.plans.oracles import reference_sql
from wardflow.sources.tables import SCHEMAS

SQL = reference_sql()


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = getattr(queries, name)(spark, data_dir).toPandas()
    want = _duck(data_dir).execute(SQL[name]).df()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)
