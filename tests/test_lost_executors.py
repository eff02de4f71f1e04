"""Tests that job results are unaffected by repeated loss of shuffle output, which simulates executor loss."""

from __future__ import annotations

import pytest

from quaymark.duckdb_sql import load_sql
from quaymark.queries import QUERIES
from tests.comparing import assert_same_table, connect_duckdb
from tests.stopping import run_with_shuffle_loss

# Covers a multi-table write, an iterative job, a sliced window and a stateful stream.
JOBS = (
    "container_log_append",
    "berth_wait_chains",
    "container_visits",
    "stream_hourly_event_counts",
)


@pytest.fixture(scope="module")
def results(spark_at_scale, awkward_dir):
    return run_with_shuffle_loss(
        spark_at_scale, {name: QUERIES[name] for name in JOBS}, awkward_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_duckdb_after_shuffle_loss(results, awkward_dir, name):
    with connect_duckdb(awkward_dir) as connection:
        assert_same_table(
            results[name].result(), connection.sql(load_sql(name)).to_arrow_table()
        )
