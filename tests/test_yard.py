"""Tests for the yard queries on hand-built rows, and for the slot assignment invariants."""

from __future__ import annotations

from datetime import date

import pytest

from quaymark.model.tables import CONTAINERS, EVENTS, RESERVATIONS, YARD_BLOCKS
from quaymark.plans.yard import queries as yard
from tests.building import (
    BOX,
    OTHER_BOX,
    yard_timestamp,
    block,
    container,
    event,
    reservation,
)
from tests.comparing import (
    assert_same_rows,
    collect_as_dict,
    connect_duckdb,
    collect_sorted_tuples,
)

BLOCK_TYPES_BY_CARGO_TYPE = {
    "hazmat": ["hazmat"],
    "reefer": ["reefer"],
    "general": ["import", "export"],
}


def test_container_state_differs_between_ingestion_order_and_event_time(
    spark, folder_of
):
    folder = folder_of(
        {
            EVENTS: [
                event(1, "gate-out"),
                event(2, "gate-in", event_timestamp=yard_timestamp(0)),
                event(3, "lift"),
            ]
        }
    )
    assert collect_sorted_tuples(yard.container_current_state(spark, folder)) == [
        (BOX, "on-terminal", 2)
    ]
    assert collect_sorted_tuples(
        yard.container_current_state(spark, folder, by_event_time=True)
    ) == [(BOX, "departed", 1)]
    assert collect_sorted_tuples(
        yard.container_status_as_of(spark, folder, moment=yard_timestamp(0))
    ) == [(BOX, None, None, 2, "on-terminal")]


def test_event_history_deduplicates_before_applying_limit(spark, folder_of):
    folder = folder_of(
        {EVENTS: [event(event_id, "shift") for event_id in (1, 2, 3, 3, 3)]}
    )
    assert collect_as_dict(
        yard.container_event_history(spark, folder, limit=2), "event_id", "recency_rank"
    ) == {2: 2, 3: 1}


def test_event_history_ranks_match_with_and_without_limit_pushdown(
    spark_at_scale, awkward_dir
):
    with_pushdown, without_pushdown = (
        yard.container_event_history(spark_at_scale, awkward_dir, limit=limit)
        for limit in (1000, 1001)
    )
    assert_same_rows(without_pushdown, with_pushdown)


def test_visits_end_at_exit_event_or_stay_open(spark, folder_of):
    event_types = ["gate-in", "shift", "load", "gate-out", "discharge"]
    visits = yard.container_visits(
        spark,
        folder_of(
            {EVENTS: [event(*id_and_type) for id_and_type in enumerate(event_types)]}
        ),
    )
    assert collect_sorted_tuples(
        visits,
        "visit_number",
        "entry_type",
        "exit_type",
        "dwell_hours",
        "event_count",
        "shift_count",
    ) == [
        (1, "gate-in", "load", 2.0, 3, 1),
        (2, "gate-out", "gate-out", 0.0, 1, 0),
        (3, "discharge", None, None, 1, 0),
    ]


def test_daily_stock_is_forward_filled_on_days_without_events(spark, folder_of):
    events = [
        event(1, "gate-in", event_timestamp=yard_timestamp(-900)),
        event(2, "load", event_timestamp=yard_timestamp(48)),
    ]
    folder = folder_of({CONTAINERS: [container(BOX, is_reefer=True)], EVENTS: events})
    stock = yard.yard_daily_stock(
        spark, folder, first_day=date(2024, 10, 1), last_day=date(2024, 10, 4)
    )
    assert list(collect_as_dict(stock, "stock_date", "reefer_count").values()) == [
        1,
        1,
        0,
        0,
    ]


def test_occupancy_excludes_exited_containers_and_does_not_overflow(spark, folder_of):
    blocks = [
        block(1),
        block(2, row_count=32767, bay_count=32767, tier_count=4),
        block(3, terminal_key=2),
    ]
    containers = [
        container(BOX, ("A1", 1, 1, 1)),
        container(OTHER_BOX, ("A1", 1, 1, 2), status="loaded"),
    ]
    occupancy = yard.yard_block_occupancy(
        spark, folder_of({YARD_BLOCKS: blocks, CONTAINERS: containers}), terminal_key=1
    )
    assert collect_sorted_tuples(
        occupancy, "capacity", "occupied", "occupancy_pct"
    ) == [(8, 1, 12.5), (4 * 32767**2, 0, 0.0)]


def test_reservation_start_and_end_times_are_inclusive(spark, folder_of):
    reservations = [
        reservation(1),
        reservation(2, start_time=yard_timestamp(10), end_time=yard_timestamp(11)),
        reservation(3, is_active=False),
        reservation(4, end_time=None),
        reservation(5, terminal_key=2),
    ]
    active = yard.active_maintenance(
        spark,
        folder_of({RESERVATIONS: reservations}),
        moment=yard_timestamp(10),
        terminal_key=1,
    )
    assert collect_sorted_tuples(active, "maintenance_id") == [(1,), (2,)]


def test_container_lookup_is_case_insensitive(spark, folder_of):
    events = [
        event(1, "gate-in"),
        event(1, "gate-in"),
        event(2, "gate-in", container_number=OTHER_BOX),
    ]
    folder = folder_of({CONTAINERS: [container(BOX)], EVENTS: events})
    records = yard.container_lookup(spark, folder, numbers=[BOX.lower(), "it's absent"])
    assert collect_as_dict(records, "requested_number", "container_number") == {
        BOX.lower(): BOX,
        "it's absent": None,
    }
    assert collect_sorted_tuples(
        yard.container_event_history(spark, folder, numbers=BOX.lower()), "event_id"
    ) == [(1,)]
    assert yard.container_lookup(spark, folder, numbers=[]).count() == 0


def test_overstay_starts_after_free_days_and_ends_at_exit(spark, folder_of):
    events = [
        event(1, "gate-in", event_timestamp=yard_timestamp(0)),
        event(2, "gate-out", event_timestamp=yard_timestamp(100)),
    ]
    folder = folder_of({CONTAINERS: [container(BOX)], EVENTS: events})
    overstays = (
        yard.container_overstays(
            spark, folder, moment=yard_timestamp(hours), free_days=2
        )
        for hours in (48, 48.1, 100)
    )
    assert [collect_sorted_tuples(df, "days_over") for df in overstays] == [
        [],
        [(1,)],
        [],
    ]


def test_suspect_overstays_are_flagged_but_not_dropped(spark, folder_of):
    events = [
        event(1, "gate-in"),
        event(
            2,
            "gate-in",
            container_number=OTHER_BOX,
            event_timestamp=yard_timestamp(-24 * 9000),
        ),
    ]
    folder = folder_of(
        {
            CONTAINERS: [container(BOX, status="departed"), container(OTHER_BOX)],
            EVENTS: events,
        }
    )
    flags_by_status = collect_as_dict(
        yard.container_overstays(spark, folder), "status", "doubt"
    )
    assert flags_by_status == {
        "departed": "left_by_master",
        "in-yard": "implausible_start",
    }


def test_closed_and_over_capacity_blocks_have_no_usable_slots(spark, folder_of):
    tables = {
        YARD_BLOCKS: [
            block(1),
            block(2),
            block(3, row_count=1, bay_count=1, tier_count=1),
        ],
        CONTAINERS: [container(number, ("A3", 1, 1, 1)) for number in (BOX, OTHER_BOX)],
        RESERVATIONS: [reservation(1), reservation(2)],
    }
    usable_capacity = yard.yard_usable_capacity(
        spark, folder_of(tables), moment=yard_timestamp(5)
    )
    assert collect_sorted_tuples(usable_capacity) == [(1, "import", 3, 1, 17, 2, 8, 8)]


def test_slot_assignment_fills_stack_gaps_and_scales_to_huge_blocks(spark, folder_of):
    waiting_containers = [
        container(f"WAIT{serial:07d}", status="at-quay", is_reefer=serial > 1)
        for serial in range(3)
    ]
    max_dimensions = dict.fromkeys(("row_count", "bay_count", "tier_count"), 32767)
    blocks = [
        block(1, row_count=1, bay_count=1),
        block(2, block_type="reefer", **max_dimensions),
    ]
    folder = folder_of(
        {
            YARD_BLOCKS: blocks,
            CONTAINERS: [container(BOX, ("A1", 1, 1, 2)), *waiting_containers],
        }
    )
    assignments = collect_sorted_tuples(
        yard.yard_slot_assignment(spark, folder), "wanted", "block_code", "slot_tier"
    )
    assert assignments == [
        ("general", "A1", 1),
        ("general", None, None),
        ("reefer", "A2", 1),
    ]


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "sample_dir"), ("spark_at_scale", "awkward_dir")]
)
def test_assigns_valid_slots_until_capacity_is_exhausted(request, session, tables):
    folder = request.getfixturevalue(tables)
    assignments = collect_sorted_tuples(
        yard.yard_slot_assignment(request.getfixturevalue(session), folder)
    )
    with connect_duckdb(folder) as db:
        waiting_containers = db.sql(
            """SELECT container_number, terminal_key,
            if(is_hazardous, 'hazmat', if(is_reefer, 'reefer', 'general')) FROM ops_container
            WHERE status IN ('on-terminal', 'at-quay') AND current_block IS NULL ORDER BY 1"""
        ).fetchall()
        occupied_before = db.sql(
            """SELECT terminal_key, current_block, current_row, current_bay, current_tier
            FROM ops_container WHERE status NOT IN ('departed', 'loaded')"""
        ).fetchall()
        blocks = db.sql(
            """SELECT terminal_key, block_code, block_type, row_count, bay_count, tier_count
            FROM ops_yard_block ANTI JOIN (
                FROM ops_maintenance_block WHERE is_active AND '2024-12-01' BETWEEN start_time AND end_time
            ) USING (terminal_key, block_code) WHERE is_active"""
        ).fetchall()
    usable_slots = {cargo_type: set() for cargo_type in BLOCK_TYPES_BY_CARGO_TYPE}
    for terminal, block_code, block_type, rows, bays, tiers in blocks:
        block_slots = {
            (terminal, block_code, r + 1, b + 1, t + 1)
            for r in range(rows)
            for b in range(bays)
            for t in range(tiers)
        }
        for cargo_type, allowed_block_types in BLOCK_TYPES_BY_CARGO_TYPE.items():
            usable_slots[cargo_type] |= (
                block_slots if block_type in allowed_block_types else set()
            )

    assert [row[:3] for row in assignments] == waiting_containers
    assigned_slots = [
        (cargo_type, (terminal, *slot))
        for _, terminal, cargo_type, *slot in assignments
        if slot[0] is not None
    ]
    occupied_after = set(occupied_before) | {slot for _, slot in assigned_slots}
    assert assigned_slots and len(occupied_after) == len(set(occupied_before)) + len(
        assigned_slots
    )
    for cargo_type, slot in assigned_slots:
        assert slot in usable_slots[cargo_type]
        assert slot[4] == 1 or (*slot[:4], slot[4] - 1) in occupied_after
    for _, terminal, cargo_type, block_code, *_ in assignments:
        assert block_code is not None or not any(
            slot[0] == terminal for slot in usable_slots[cargo_type] - occupied_after
        )
