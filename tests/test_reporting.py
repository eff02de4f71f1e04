"""Tests for staging, mart, analysis and dashboard queries on small datasets with hand-computed results."""

from __future__ import annotations

import shutil
from datetime import date, datetime

import pytest

from quaymark.jobs.monthly_totals import refresh_monthly_totals
from quaymark.jobs.publish import REPORT_QUERIES
from quaymark.jobs.queries import analysis_report_run, publish_bi_marts
from quaymark.model.tables import CALLS, LOOKUP, MOVEMENTS, PORTS, TERMINALS
from quaymark.plans.analysis import queries as analysis
from quaymark.plans.dashboards import queries as dashboards
from quaymark.plans.marts import queries as marts
from quaymark.plans.marts.catalog import DASHBOARD_MARTS, MONTHLY_THROUGHPUT
from quaymark.plans.staging import queries as staging
from quaymark.sources.store import TableStore
from quaymark.sources.warehouse import YEARS_SETTING
from tests.building import (
    call,
    quay_local_time,
    make_member,
    movement,
    make_default_dimensions,
    make_port,
    make_terminal,
    write_parquet,
)
from tests.comparing import assert_same_rows, collect_as_dict, collect_sorted_tuples
from tests.stopping import stopped


def test_turnaround_and_waiting_band_boundaries(spark, folder_of):
    cases = [
        (None, None, 1, "No Wait"),
        ("23.99", "-1", 1, "Short (<6h)"),
        ("24", "6", 2, "Short (<6h)"),
        ("48", "6.01", 3, "Medium (6-24h)"),
        ("71.99", "24", 3, "Medium (6-24h)"),
        ("72", "24.01", 4, "Long (>24h)"),
    ]
    calls = [
        call(i, turnaround_hours=case[0], berth_waiting_hours=case[1])
        for i, case in enumerate(cases)
    ]
    staged = staging.stg_port_calls(spark, folder_of({CALLS: calls}))
    expected = [(i, *case[2:]) for i, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(
            staged, "port_call_id", "turnaround_band_id", "waiting_band"
        )
        == expected
    )


def test_cargo_value_tier_boundaries(spark, folder_of):
    tiers = {
        "99999.99": "Low",
        "100000": "Standard",
        "999999.99": "Standard",
        "1000000": "Medium",
        "10000000": "High",
    }
    movements = [movement(i, cargo_value_usd=value) for i, value in enumerate(tiers)]
    orphan_movement = movement(9, port_call_id=2)
    staged = staging.stg_cargo_movements(
        spark, folder_of({CALLS: [call(1)], MOVEMENTS: [*movements, orphan_movement]})
    )
    actual = collect_as_dict(
        staged, "cargo_movement_id", "substring_index(cargo_value_tier, ' ', 1)"
    )
    assert list(actual.values()) == list(tiers.values())


def test_monthly_throughput_avoids_join_fanout_and_includes_empty_months(
    spark, folder_of
):
    calls = [
        call(1, berth_waiting_hours=10, is_delayed=1),
        call(2, berth_waiting_hours=2),
    ]
    folder = folder_of(
        {
            CALLS: calls,
            MOVEMENTS: [movement(1), movement(2), movement(3, direction_key=4)],
        }
    )
    monthly = marts.mart_port_monthly_throughput(spark, folder).filter(
        "year = 2023 AND month IN (3, 4)"
    )
    columns = (
        "month",
        "avg_waiting_hours",
        "delay_rate_pct",
        "total_teu",
        "import_teu",
        "import_export_ratio",
    )
    assert collect_sorted_tuples(monthly, *columns) == [
        (3, 6.0, 50.0, 30, 20, None),
        (4, 0.0, None, 0, 0, None),
    ]


def test_march_calls_map_to_q1_unless_legacy_quarters_enabled(spark, folder_of):
    folder = folder_of(
        {CALLS: [call(1)], MOVEMENTS: [movement(1), movement(2, date_key=20230415)]}
    )
    assert collect_as_dict(
        marts.mart_route_analysis(spark, folder), "quarter", "avg_waiting_hours"
    ) == {1: 2.0, 2: 0.0}
    legacy = marts.mart_route_analysis(spark, folder, legacy_quarters=True)
    assert collect_as_dict(legacy, "quarter", "avg_waiting_hours") == {1: 0.0, 2: 2.0}


def test_carrier_share_uses_call_carrier_and_groups_by_name(spark, folder_of):
    carriers = [
        make_member("carrier", 2, member_name="Twin"),
        make_member("carrier", 3, member_name="Twin"),
    ]
    calls = [call(1), call(2, carrier_key=2), call(3, carrier_key=3), call(4)]
    movements = [
        movement(i, port_call_id=call_id) for i, call_id in enumerate([1, 2, 2, 3])
    ]
    folder = folder_of(
        {
            LOOKUP: make_default_dimensions()[LOOKUP] + carriers,
            CALLS: calls,
            MOVEMENTS: movements,
        }
    )
    shares = analysis.carrier_share_for_year(spark, folder, year=2023)
    assert collect_sorted_tuples(
        shares, "carrier_name", "teu_share_pct", "call_share_pct"
    ) == [
        ("Twin", 75.0, 66.67),
        ("carrier 1", 25.0, 33.33),
    ]


def test_terminals_are_ranked_before_rounding_with_ties_and_nulls_last(
    spark, folder_of
):
    hours = {1: "10.01", 2: "10.01", 3: "10.04", 4: None}
    calls = [
        call(key, terminal_key=key, turnaround_hours=value)
        for key, value in hours.items()
    ]
    folder = folder_of({TERMINALS: [make_terminal(key) for key in hours], CALLS: calls})
    ranks = collect_as_dict(
        analysis.terminal_efficiency_ranking(spark, folder),
        "terminal_key",
        "efficiency_rank",
    )
    assert ranks == {1: 1, 2: 1, 3: 3, 4: 4}


def test_berth_time_is_split_by_month_and_adjacent_calls_do_not_overlap(
    spark, folder_of
):
    intervals = [
        (quay_local_time(0), quay_local_time(10)),
        (quay_local_time(10), quay_local_time(12)),
        (datetime(2023, 3, 31), datetime(2023, 5, 1)),
    ]
    calls = [
        call(i, berth_datetime=interval[0], departure_datetime=interval[1])
        for i, interval in enumerate(intervals)
    ]
    utilisation = analysis.berth_utilisation(spark, folder_of({CALLS: calls})).filter(
        "year = 2023 AND month IN (3, 4, 5)"
    )
    assert collect_sorted_tuples(
        utilisation, "month", "occupied_hours", "peak_vessels"
    ) == [(3, 36.0, 1), (4, 720.0, 1), (5, 0.0, 0)]


def test_slicers_accept_single_or_multiple_values(spark, folder_of):
    movements = [
        movement(1),
        movement(2, port_key=2, teu_count=5),
        movement(3, date_key=20240101, teu_count=1),
    ]
    folder = folder_of({PORTS: [make_port(1), make_port(2)], MOVEMENTS: movements})
    page = dashboards.dash_cargo_page(
        spark, folder, year=[2022, 2023], port_name="Port 2", direction_name=None
    )
    assert set(collect_as_dict(page, "visual", "total_teu").values()) == {5}
    with pytest.raises(ValueError, match="alliance"):
        dashboards.dash_cargo_page(spark, folder, alliance="North")


def test_twelve_month_lookback_from_leap_day_starts_on_february_28(spark, folder_of):
    calls = [
        call(i, date_key=date_key)
        for i, date_key in enumerate([20240229, 20230228, 20230227])
    ]
    slowest_calls = dashboards.dash_slowest_calls(spark, folder_of({CALLS: calls}))
    assert collect_as_dict(slowest_calls, "port_call_id", "slow_rank") == {0: 1, 1: 2}


def test_dashboards_read_published_marts_until_facts_change(spark, folder_of, tmp_path):
    source = folder_of({CALLS: [call(1)], MOVEMENTS: [movement(1)]})
    target = str(tmp_path)
    store = TableStore(spark, target)
    totals = publish_bi_marts(spark, source, target)
    with stopped():
        publish_bi_marts(spark, folder_of({}), target)
    assert all(store.read(mart.name).count() > 0 for mart in DASHBOARD_MARTS)
    assert_same_rows(publish_bi_marts(spark, source, target), totals)
    assert_same_rows(
        store.read(MONTHLY_THROUGHPUT.name),
        marts.mart_port_monthly_throughput(spark, source),
    )
    assert all(
        "/year=" in file
        for file in dashboards.dash_delay_heatmap(spark, target).inputFiles()
    )

    late_calls = TableStore(spark, folder_of({CALLS: [call(2, is_delayed=1)]})).read(
        CALLS.name
    )
    with store.transaction() as txn:
        txn.append(CALLS.name, txn.write(late_calls))
    assert (
        collect_as_dict(
            dashboards.dash_delay_heatmap(spark, target), "year", "month_03"
        )[2023]
        == 50.0
    )


def test_new_fact_file_invalidates_marts_and_totals(spark, tmp_path):
    for table, rows in {**make_default_dimensions(), MOVEMENTS: [movement(1)]}.items():
        write_parquet(tmp_path / f"{table.name}.parquet", table, rows)
    folder = str(tmp_path)
    store = TableStore(spark, str(tmp_path))
    write_parquet(tmp_path / f"{CALLS.name}.parquet" / "1.parquet", CALLS, [call(1)])
    publish_bi_marts(spark, folder, folder)
    refresh_monthly_totals(store)
    assert store.unused_folders() == []

    write_parquet(tmp_path / f"{CALLS.name}.parquet" / "2.parquet", CALLS, [call(2)])
    assert collect_sorted_tuples(
        analysis.annual_throughput_comparison(spark, folder), "total_calls"
    ) == [(2,)]
    assert collect_sorted_tuples(refresh_monthly_totals(store), "total_calls") == [(2,)]

    publish_bi_marts(spark, folder, folder)
    for unused_folder in store.unused_folders():
        shutil.rmtree(unused_folder.removeprefix("file:"))
    annual_mart = spark.read.parquet(f"{folder}/mart_port_comparison_annual")
    assert collect_sorted_tuples(annual_mart, "year", "total_calls") == [(2023, 2)]
    assert all(store.read(mart.name).count() > 0 for mart in DASHBOARD_MARTS)


def test_year_filter_overrides_twelve_month_lookback(spark, folder_of):
    folder = folder_of(
        {CALLS: [call(1, date_key=20220105), call(2, date_key=20241201)]}
    )
    assert collect_sorted_tuples(
        dashboards.dash_slowest_calls(spark, folder, year=2022), "port_call_id"
    ) == [(1,)]


def test_session_config_sets_year_range_for_plain_parquet_folder(spark, folder_of):
    session = spark.newSession()
    session.conf.set(YEARS_SETTING, "2025-2026")
    folder = folder_of({CALLS: [call(1), call(2, date_key=20260101, year=2026)]})
    assert collect_sorted_tuples(
        analysis.seasonality_index(session, folder), "year"
    ) == [(2026,)]


def test_report_includes_empty_query_results(spark, folder_of, tmp_path):
    assert collect_sorted_tuples(
        analysis_report_run(spark, folder_of({}), str(tmp_path))
    ) == [(name, 0, 0) for name in sorted(REPORT_QUERIES)]
    assert all(
        spark.read.parquet(str(tmp_path / name)).isEmpty() for name in REPORT_QUERIES
    )


def test_cargo_trace_joins_through_call_and_reports_first_broken_link(spark, folder_of):
    calls = [call(1), call(2, vessel_key=None, carrier_key=9)]
    movements = [
        movement(1, port_key=9),
        movement(2, port_call_id=2),
        movement(3, port_call_id=3),
    ]
    folder = folder_of({CALLS: calls, MOVEMENTS: movements})
    assert collect_sorted_tuples(
        analysis.cargo_trace(spark, folder),
        "cargo_movement_id",
        "port_name",
        "broken_link",
    ) == [
        (1, "Port 1", None),
        (2, "Port 1", "vessel"),
        (3, None, "call"),
    ]
    assert collect_sorted_tuples(
        analysis.cargo_trace(spark, folder, port_call_id=2), "cargo_movement_id"
    ) == [(2,)]


def test_snapshot_compares_two_periods_of_equal_length(spark, folder_of):
    folder = folder_of(
        {
            CALLS: [
                call(day, date_key=20230300 + day, turnaround_hours=day)
                for day in range(1, 7)
            ]
        }
    )
    columns = ("last_day", "recent_turnaround_hours", "earlier_turnaround_hours")
    assert collect_sorted_tuples(
        analysis.carrier_route_snapshot(spark, folder, days=2), *columns
    ) == [(date(2023, 3, 6), 5.5, 3.5)]
    first_day_snapshot = analysis.carrier_route_snapshot(
        spark, folder, days=2, last_day=date(2023, 3, 1)
    )
    assert collect_sorted_tuples(first_day_snapshot, *columns) == [
        (date(2023, 3, 1), 1.0, None)
    ]


def test_fiscal_year_starts_in_october_and_growth_uses_daily_average(spark, folder_of):
    movements = [
        movement(1, date_key=20220930, teu_count=273),
        movement(2, date_key=20221001, teu_count=730),
    ]
    throughput = analysis.fiscal_year_throughput(
        spark, folder_of({MOVEMENTS: movements})
    )
    assert collect_sorted_tuples(
        throughput, "fiscal_year", "day_count", "teu_per_day", "growth_pct"
    ) == [
        (2022, 273, 1.0, None),
        (2023, 365, 2.0, 100.0),
        (2024, 366, 0.0, -100.0),
        (2025, 92, 0.0, None),
    ]
