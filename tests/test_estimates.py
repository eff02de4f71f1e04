"""Tests that approximate results stay within their error bounds and hub ranks match a brute-force calculation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from quaymark.plans.analysis.queries import turnaround_percentiles
from quaymark.plans.network.queries import port_hub_rank
from quaymark.plans.yard.queries import (
    distinct_containers_handled,
    recording_lag_percentiles,
)
from tests.comparing import connect_duckdb, collect_sorted_tuples


@pytest.fixture(params=["large", "awkward"])
def setup(request, spark, spark_at_scale, data_root, awkward_dir):
    return (
        (spark, str(data_root / "sf0.1"))
        if request.param == "large"
        else (spark_at_scale, awkward_dir)
    )


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_percentiles(actual: list[float], sorted_values: list[float]) -> None:
    assert actual == sorted(actual)
    rank_tolerance = 0.002 * len(sorted_values) + 1
    for quantile, value in zip((0.5, 0.9, 0.99), actual, strict=True):
        lowest_rank = bisect_left(sorted_values, value) + 1
        highest_rank = bisect_right(sorted_values, value)
        assert lowest_rank <= highest_rank
        assert (
            lowest_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= highest_rank + rank_tolerance
        )


def test_turnaround_percentiles_are_within_rank_tolerance(setup):
    sql = """SELECT port_key, ship_size_class_key, list(turnaround_hours::DOUBLE ORDER BY turnaround_hours)
        FROM (SELECT DISTINCT * FROM fact_port_calls) SEMI JOIN dim_port USING (port_key)
        WHERE turnaround_hours IS NOT NULL
            AND ship_size_class_key IN (SELECT member_key FROM dim_lookup WHERE dimension = 'ship_size_class')
        GROUP BY port_key, ROLLUP (ship_size_class_key) ORDER BY 1, 2"""
    for row, (*key, hours) in zip(
        collect_sorted_tuples(turnaround_percentiles(*setup)),
        query_duckdb(setup[1], sql),
        strict=True,
    ):
        assert row[:3] == (*key, len(hours))
        assert_percentiles(list(row[3:]), hours)


def test_recording_lag_percentiles_are_within_rank_tolerance_and_other_stats_are_exact(
    setup,
):
    sql = """SELECT event_type, date_trunc('month', created_at)::DATE,
            list_sort(list((epoch_us(created_at) - epoch_us(event_timestamp)) / 1e6))
        FROM (SELECT DISTINCT * FROM ops_container_event) GROUP BY 1, 2 ORDER BY 1, 2"""
    for row, (*key, lags) in zip(
        collect_sorted_tuples(recording_lag_percentiles(*setup)),
        query_duckdb(setup[1], sql),
        strict=True,
    ):
        assert row[:6] == (
            *key,
            len(lags),
            sum(lag > 7200 for lag in lags),
            lags[0],
            lags[-1],
        )
        assert_percentiles(list(row[6:]), lags)


def test_distinct_containers_are_within_five_percent(setup):
    sql = """SELECT port_key, date_trunc('month', event_timestamp)::DATE AS month_start,
            min(event_timestamp), max(event_timestamp), count(DISTINCT container_number)
        FROM ops_container_event JOIN ops_container USING (container_number)
        GROUP BY CUBE (port_key, month_start) ORDER BY 1, 2"""
    for row, (*exact_values, count) in zip(
        collect_sorted_tuples(distinct_containers_handled(*setup)),
        query_duckdb(setup[1], sql),
        strict=True,
    ):
        assert [*row[:2], *row[3:]] == exact_values
        assert row[2] == pytest.approx(count, rel=0.05, abs=2)


def test_hub_ranks_are_the_page_rank_fixed_point_for_leg_counts(setup):
    sql = """SELECT list(port_key ORDER BY arrival_datetime, port_call_id)
        FROM (SELECT DISTINCT * FROM fact_port_calls) SEMI JOIN dim_port USING (port_key)
        WHERE vessel_key IS NOT NULL GROUP BY vessel_key"""
    leg_counts = Counter(
        leg
        for (ports,) in query_duckdb(setup[1], sql)
        for leg in pairwise(ports)
        if leg[0] != leg[1]
    )
    hubs = collect_sorted_tuples(port_hub_rank(*setup))
    assert [hub[:1] for hub in hubs] == query_duckdb(
        setup[1], "SELECT port_key FROM dim_port ORDER BY 1"
    )
    for port, legs_in, legs_out, rank in hubs:
        assert legs_in == sum(
            count for (_, target), count in leg_counts.items() if target == port
        )
        assert legs_out == sum(
            count for (source, _), count in leg_counts.items() if source == port
        )
        incoming_rank = sum(
            source_rank
            * (leg_counts[source, port] / out_weight if out_weight else 1 / len(hubs))
            for source, _, out_weight, source_rank in hubs
        )
        assert rank == pytest.approx(0.15 / len(hubs) + 0.85 * incoming_rank, abs=1e-12)
