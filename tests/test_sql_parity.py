"""Check that every query with reference SQL returns exactly the same result as DuckDB.

Each query runs on the sample tables with default settings, and on the edge-case tables with the large-scale plans.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quaymark.duckdb_sql import has_sql, load_sql
from quaymark.queries import QUERIES
from tests.comparing import assert_same_table, connect_duckdb


@pytest.fixture(scope="module")
def setups(spark, spark_at_scale, sample_dir, awkward_dir):
    return {"sample": (spark, sample_dir), "awkward": (spark_at_scale, awkward_dir)}


@pytest.fixture(scope="module")
def results(request, setups):
    """Submit the selected cases to a thread pool up front, since a single query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, tables: str):
        return QUERIES[name](*setups[tables]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(results, setups, name, tables):
    _, folder = setups[tables]
    with connect_duckdb(folder) as connection:
        expected = connection.sql(load_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(results[name, tables].result(), expected)
