"""Tests that queries with a plain SQL equivalent match its results in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from firmtree import queries
from firmtree.queries.catalog import equivalent_sql
from firmtree.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    run_queries_concurrently,
    with_utc_timestamps,
)

SQL_QUERY_NAMES = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("*.sql")
)


@pytest.mark.parametrize("fixture", ["odd", "sample"])
def test_queries_match_equivalent_sql(spark, request, subtests, fixture):
    tables = request.getfixturevalue(fixture)
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{tables.folder}/{table}.parquet'")
    for name, future in run_queries_concurrently(
        spark, tables.folder, SQL_QUERY_NAMES
    ).items():
        with subtests.test(name):
            expected = conn.sql(equivalent_sql(name)).to_arrow_table().to_pylist()
            assert_same_rows(future.result(), map(with_utc_timestamps, expected))
