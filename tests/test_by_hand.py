"""Tests that queries return hand-computed results on a small warehouse and yard dataset."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from quaymark.model import tables
from quaymark.queries import QUERIES
from tests import building
from tests.building import (
    BOX,
    OTHER_BOX,
    yard_timestamp,
    block,
    call,
    container,
    event,
    make_member,
    movement,
    make_port,
    reservation,
)
from tests.comparing import collect_sorted_tuples

CARRIERS = [
    make_member("carrier", 1, member_name="Auk", alliance="North"),
    make_member("carrier", 2, member_name="Tern", alliance="South"),
]
MEMBERS = [
    *CARRIERS,
    make_member("route", 1, avg_transit_days=2),
    make_member("route", 2, avg_transit_days=0),
    *(make_member("direction", key) for key in (1, 2)),
    *(
        make_member(dimension, 1)
        for dimension in ("cargo_type", "country", "ship_size_class")
    ),
    make_member("incoterm", 1, freight_responsibility="Buyer"),
    make_member("holiday", 1, holiday_month=3, holiday_day=15),
]

# Auk has two port calls on a holiday in March 2023 and one in January 2024. Tern has one on a Saturday in April 2023
# and one in February 2024. Port 2 has no calls.
CALLS = [
    call(
        1, at_berth_hours="0.01", crane_moves_total=1, turnaround_hours=10, is_delayed=1
    ),
    call(
        1, at_berth_hours="0.01", crane_moves_total=1, turnaround_hours=10, is_delayed=1
    ),
    call(
        2,
        at_berth_hours="0.02",
        crane_moves_total=4,
        turnaround_hours=None,
        is_delayed=2,
        berth_waiting_hours=4,
    ),
    call(
        3, carrier_key=2, route_key=2, date_key=20230401, month=4, turnaround_hours=30
    ),
    call(4, date_key=20240110, year=2024, month=1, turnaround_hours=50),
    call(5, carrier_key=2, date_key=20240207, year=2024, month=2, turnaround_hours=20),
]

# Movement 4 is dated May 2023, a month without calls.
MOVEMENTS = [
    movement(1, teu_count=20, cargo_value_usd="0.25"),
    movement(2, teu_count=10, cargo_value_usd="0.25", direction_key=2),
    movement(
        3,
        port_call_id=3,
        carrier_key=2,
        route_key=2,
        date_key=20230401,
        cargo_value_usd="0.50",
    ),
    movement(
        4,
        port_call_id=3,
        carrier_key=2,
        route_key=2,
        date_key=20230502,
        teu_count=60,
        cargo_value_usd=None,
    ),
    movement(5, port_call_id=4, date_key=20240110, teu_count=30),
    movement(6, port_call_id=5, carrier_key=None, date_key=20240207),
]

EVENTS = [
    event(1, "discharge", port_call_id=1, event_timestamp=yard_timestamp(0.5)),
    event(
        2,
        "shift",
        to_position="A1:1:1:1",
        event_timestamp=yard_timestamp(1),
        created_at=yard_timestamp(3),
    ),
    event(
        3,
        "shift",
        from_position="A1:1:1:1",
        to_position="A1:2:1:1",
        event_timestamp=yard_timestamp(1.5),
        created_at=yard_timestamp(3.6),
    ),
    event(4, "shift", from_position="a1:2:1:1", to_position="A1:1:1:1", operator=""),
    event(4, "shift", from_position="a1:2:1:1", to_position="A1:1:1:1", operator=""),
    event(5, "load", container_number=OTHER_BOX, port_call_id=9, operator="é" * 101),
    event(6, "release", event_timestamp=yard_timestamp(6.5)),
    event(7, "gate-out", event_timestamp=yard_timestamp(8)),
    event(8, "discharge", event_timestamp=yard_timestamp(9)),
]

YARD_TABLES = {
    tables.YARD_BLOCKS: [block(1), block(2, is_active=False)],
    tables.CONTAINERS: [
        container(BOX, ("A1", 1, 1, 1), status="at-quay"),
        container(OTHER_BOX, ("A1", 1, 1, 1), is_reefer=True),
        container("TESU0000003", ("A2", 3, 1, 1)),
        container("TESU0000004", ("A1", 1, 2, 1), status="departed"),
    ],
    tables.EVENTS: EVENTS,
    tables.RESERVATIONS: [
        reservation(1, block_code="A2", end_time=yard_timestamp(61 * 24))
    ],
}

# Each case is (query name, query options, row filter, selected columns, expected rows).
QUERY_TEST_CASES = [
    (
        "mart_port_throughput",
        {},
        "total_calls = 2",
        "avg_turnaround_hours fast_calls",
        [(5.0, 2)],
    ),
    (
        "mart_port_throughput",
        {},
        "import_export_ratio > 0",
        "avg_crane_moves_per_hour total_cargo_value_usd",
        [(150, 1)],
    ),
    # The averages 2.5 and 0.015 are rounded to 3 and 0.02 before the division.
    (
        "mart_terminal_performance",
        {},
        "total_calls = 2 AND year = 2023",
        "avg_crane_moves avg_berth_hours crane_moves_per_crane_per_hour delay_rate_pct",
        [(3, 0.02, 75.0, 50.0)],
    ),
    (
        "mart_vessel_dwell_analysis",
        {},
        "port_call_id IN (2, 3)",
        "carrier_name is_public_holiday crane_moves_per_hour turnaround_band",
        [("Auk", 1, 200.0, "Very Slow (>72h)"), ("Tern", 0, 10.0, "Normal (24-48h)")],
    ),
    (
        "mart_vessel_performance",
        {},
        "true",
        "carrier_key year delay_rate_pct avg_teu_per_call",
        [
            (1, 2023, 150.0, 15),
            (1, 2024, 0.0, 30),
            (2, 2023, 0.0, 70),
            (2, 2024, 0.0, 0),
        ],
    ),
    (
        "mart_cargo_by_route_and_direction",
        {},
        "year = 2023",
        "quarter movement_count total_teu total_cargo_value_usd",
        [(1, 1, 10, 0), (1, 1, 20, 0), (2, 2, 70, 1)],
    ),
    (
        "dwell_by_size_and_alliance",
        {},
        "true",
        "alliance group_count avg_waiting_hours avg_delay_rate_pct avg_teu_per_call",
        [("North", 2, 2.5, 75.0, 23), ("South", 2, 2.0, 0.0, 35)],
    ),
    # Route 1 has congestion indexes of 6.25, 6.25 and 4.17.
    (
        "top_congested_routes",
        {},
        "true",
        "route_key total_teu avg_congestion_index",
        [(1, 70, 5.56), (2, 70, None)],
    ),
    ("top_congested_routes", {"top": 1}, "true", "route_key", [(2,)]),
    (
        "seasonality_index",
        {},
        "year = 2023",
        "month seasonality_index",
        [(3, 150.0), (4, 50.0)],
    ),
    (
        "trade_balance",
        {},
        "true",
        "year annual_import_teu import_export_ratio",
        [(2023, 30, 3.0), (2024, 40, None)],
    ),
    (
        "holiday_and_weekend_effect",
        {},
        "port_key = 1",
        "day_type day_count total_calls teu_per_day",
        [
            ("holiday", 3, 2, 10.0),
            ("weekend", 314, 1, 10 / 314),
            ("workday", 779, 2, 100 / 779),
        ],
    ),
    (
        "partner_trade_by_incoterm",
        {},
        "year = 2023",
        "movement_count total_value_usd import_value_usd export_value_usd",
        [(4, 1, Decimal("0.75"), Decimal("0.25"))],
    ),
    (
        "dash_kpi_cards",
        {},
        "coalesce(port_key, year, quarter) IS NULL",
        "total_calls total_teu delay_rate_pct avg_turnaround_hours",
        [(5, 140, 20.0, 27.5)],
    ),
    (
        "dash_kpi_cards",
        {"year": [2022, 2023], "quarter": 2, "port_name": ["Port 1", "Port 2"]},
        "coalesce(port_key, year, quarter) IS NULL",
        "total_calls total_teu",
        [(1, 70)],
    ),
    (
        "dash_annual_teu_and_capacity",
        {},
        "true",
        "teu_2022 teu_2023 utilisation_pct_2024",
        [(None, 100, 4), (None,) * 3],
    ),
    (
        "dash_annual_teu_and_capacity",
        {"year": 2023, "port_name": "Port 1"},
        "true",
        "*",
        [(1, "Port 1", 100, 10.0)],
    ),
    (
        "dash_monthly_trend",
        {},
        "port_key = 1",
        "min(year*100+month) count(*) sum(total_teu)",
        [(202303, 12, 140)],
    ),
    (
        "dash_monthly_trend",
        {"months": 2},
        "port_key = 1",
        "month avg_turnaround_hours",
        [(1, 50.0), (2, 20.0)],
    ),
    (
        "dash_monthly_trend",
        {"year": 2022},
        "port_key = 1",
        "min(month) count(*) sum(total_calls)",
        [(1, 12, 0)],
    ),
    (
        "dash_delay_heatmap",
        {"year": 2023},
        "port_key = 1",
        "year month_02 month_03",
        [(2023, None, 50.0)],
    ),
    (
        "dash_top_routes",
        {},
        "port_name IS NULL AND year IS NULL",
        "route_rank route_name",
        [(1, "route 1"), (2, "route 2")],
    ),
    (
        "dash_top_routes",
        {"year": 2023, "top": 1},
        "true",
        "route_name total_teu",
        [("route 2", 70)] * 4,
    ),
    (
        "dash_latest_year_shares",
        {},
        "true",
        "year carrier_name teu_share_pct",
        [(2024, "Auk", 75), (2024, "Tern", 25)],
    ),
    (
        "dash_latest_year_shares",
        {"alliance": "South"},
        "true",
        "teu_share_pct alliance_share_pct",
        [(25.0, 25.0)],
    ),
    (
        "dash_latest_year_shares",
        {"year": 2023},
        "true",
        "teu_share_pct",
        [(30.0,), (70.0,)],
    ),
    (
        "dash_carrier_benchmark",
        {},
        "true",
        "*",
        [("Auk", 3, 30.0, 1.0), ("Tern", 2, 25.0, 0.0)],
    ),
    (
        "dash_carrier_benchmark",
        {"year": 2024, "alliance": "North"},
        "true",
        "*",
        [("Auk", 1, 50.0, 0.0)],
    ),
    (
        "dash_top_carrier_share_change",
        {"top": 1},
        "true",
        "*",
        [
            ("Tern", 2022, 0, None, None),
            ("Tern", 2023, 70, 70.0, None),
            ("Tern", 2024, 10, 25.0, -45.0),
        ],
    ),
    (
        "dash_top_carrier_share_change",
        {"year": 2024, "alliance": "North"},
        "true",
        "*",
        [("Auk", 2024, 30, 75, 45)],
    ),
    (
        "dash_size_class_by_carrier",
        {},
        "true",
        "carrier_name total_calls total_teu",
        [("Auk", 3, 60), ("Tern", 2, 70)],
    ),
    (
        "dash_size_class_by_carrier",
        {"year": 2024},
        "true",
        "total_calls total_teu",
        [(1, 0), (1, 30)],
    ),
    (
        "dash_slowest_calls",
        {"year": 2023},
        "true",
        "slow_rank port_call_id",
        [(1, 3), (2, 1)],
    ),
    (
        "dq_duplicate_keys",
        {},
        "true",
        "*",
        [
            ("fact_port_calls", "port_call_id", "1", 2),
            ("ops_container_event", "event_id", "4", 2),
        ],
    ),
    (
        "dq_null_counts",
        {},
        "null_count > 0",
        "column_name row_count null_count first_bad_id",
        [
            ("cargo_value_usd", 6, 1, 4),
            ("carrier_key", 6, 1, 6),
            ("turnaround_hours", 5, 1, 2),
        ],
    ),
    (
        "dq_text_lengths",
        {},
        "too_long_rows + empty_rows > 0",
        "*",
        [("ops_container_event", "operator", 100, 101, 1, 1)],
    ),
    (
        "dq_cargo_call_mismatch",
        {},
        "true",
        "*",
        [(4, 3, "date_key", 20230502, 20230401), (6, 5, "carrier_key", None, 2)],
    ),
    ("dq_master_log_drift", {}, "true", "*", [(OTHER_BOX, "in-yard", "loaded", 5)]),
    (
        "dq_position_chain_breaks",
        {},
        "true",
        "*",
        [(4, BOX, 3, "A1:2:1:1", "a1:2:1:1")],
    ),
    (
        "dq_vessel_overlaps",
        {"pooled_vessels": 1},
        "is_pooled",
        "port_call_id",
        [(2,), (3,), (4,), (5,)],
    ),
    (
        "dq_audit_summary",
        {"pooled_vessels": [1]},
        "audit IN ('null_counts', 'text_lengths', 'vessel_overlaps')",
        "*",
        [("null_counts", 3), ("text_lengths", 2), ("vessel_overlaps", 0)],
    ),
    (
        "hourly_event_counts",
        {},
        "event_type = 'shift'",
        "*",
        [(yard_timestamp(1), "shift", 2, 1), (yard_timestamp(4), "shift", 1, 0)],
    ),
    (
        "call_lift_reconciliation",
        {},
        "true",
        "*",
        [(1, True, 1, 0, 1, 1, 0, 1), (9, False, 0, 1, 1, None, None, None)],
    ),
    (
        "yard_bay_occupancy",
        {},
        "true",
        "bay_number capacity occupied occupancy_pct",
        [(1, 4, 2, 50.0), (2, 4, 0, 0.0)],
    ),
    (
        "yard_placement_violations",
        {},
        "true",
        "right(container_number,1) violation",
        [("1", "shared_slot"), ("2", "reefer_misplaced"), ("2", "shared_slot")]
        + [("3", "inactive_block"), ("3", "outside_grid"), ("3", "under_maintenance")],
    ),
    (
        "customs_clearance_funnel",
        {},
        "true",
        "discharged released collected awaiting_release avg_hours_to_release avg_hours_to_collect",
        [(2, 1, 1, 1, 6.0, 1.5)],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    warehouse_tables = {
        tables.PORTS: [make_port(1), make_port(2)],
        tables.LOOKUP: MEMBERS,
        tables.CALLS: CALLS,
        tables.MOVEMENTS: MOVEMENTS,
    }
    return building.write_tables(
        tmp_path_factory.mktemp("by_hand"), warehouse_tables | YARD_TABLES
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    """Submit all cases to a thread pool up front, since a single query leaves most cores idle."""

    def run_query(
        name: str, options: dict, predicate: str, columns: str
    ) -> list[tuple]:
        return collect_sorted_tuples(
            QUERIES[name](spark, folder, **options).filter(predicate), *columns.split()
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield [pool.submit(run_query, *case[:-1]) for case in QUERY_TEST_CASES]
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", range(len(QUERY_TEST_CASES)), ids=[name for name, *_ in QUERY_TEST_CASES]
)
def test_query_matches_hand_computed_result(results, case):
    assert results[case].result() == QUERY_TEST_CASES[case][-1]
