"""Tests for the data quality checks, using small synthetic datasets with known errors."""

from __future__ import annotations

from quaymark.jobs.audit import CHECK_SUMMARY, ORPHAN_ROWS
from quaymark.jobs.queries import (
    dq_check_violations,
    dq_orphan_keys,
    request_validation,
)
from quaymark.model.tables import CALLS, CONTAINERS, EVENTS, MOVEMENTS, PORTS, REQUESTS
from quaymark.plans.quality import queries as quality
from quaymark.sources.store import TableStore
from tests.building import (
    BOX,
    call,
    quay_local_time,
    container,
    event,
    movement,
    make_port,
    request,
)
from tests.comparing import collect_as_dict, collect_sorted_tuples


def test_audits_persist_detail_tables(spark, folder_of, tmp_path):
    folder = folder_of({EVENTS: [event(1, "lift"), event(1, "lift")]})
    assert dq_orphan_keys(spark, folder, str(tmp_path)).count() == 30
    dq_check_violations(spark, folder, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert collect_sorted_tuples(store.read(ORPHAN_ROWS)) == [
        (EVENTS.name, "1", "container_number", BOX)
    ]
    counts = collect_as_dict(
        store.read(CHECK_SUMMARY), "table_name || '.' || column_name", "violation_count"
    )
    assert counts.pop(f"{EVENTS.name}.event_type") == 1
    assert set(counts.values()) == {0}


def test_weight_per_teu_is_validated_after_rounding(spark, folder_of):
    weights = ["79.94", "79.95", "250.04", "250.05"]
    folder = folder_of(
        {
            MOVEMENTS: [
                movement(i, weight_tonnes=weight) for i, weight in enumerate(weights)
            ]
        }
    )
    violations = quality.dq_cargo_plausibility(spark, folder)
    assert collect_as_dict(violations, "cargo_movement_id", "tonnes_per_teu") == {
        0: 7.99,
        3: 25.01,
    }


def test_derived_hours_check_tolerates_two_hundredths_difference(spark, folder_of):
    calls = [
        call(1, turnaround_hours="12.02"),
        call(2, turnaround_hours="12.03"),
        call(3, departure_datetime=None),
    ]
    violations = quality.dq_call_derived_columns(spark, folder_of({CALLS: calls}))
    assert collect_sorted_tuples(violations) == [(2, "turnaround_hours", 12.03, 12.0)]


def test_reports_all_invalid_fields_for_request_endpoint_only(spark, folder_of):
    invalid_request = request(
        1, "position", operator=None, to_block="", to_tier=0, size_feet=99
    )
    violations = quality.dq_request_field_errors(
        spark, folder_of({REQUESTS: [invalid_request, invalid_request]})
    )
    assert collect_sorted_tuples(violations) == [
        (1, "operator", "missing"),
        (1, "to_block", "length"),
        (1, "to_tier", "range"),
    ]


def test_denormalized_keys_must_match_existing_dimension_rows(spark, folder_of):
    calls = [
        call(1, ship_size_class_key=2),
        call(2, ship_size_class_key=None),
        call(3, port_key=2, terminal_key=9),
    ]
    violations = quality.dq_dimension_mismatch(
        spark, folder_of({CALLS: calls, CONTAINERS: [container(BOX, port_key=2)]})
    )
    assert collect_sorted_tuples(violations) == [
        (CALLS.name, "1", "ship_size_class_key", 2, 1),
        (CONTAINERS.name, BOX, "port_key", 2, 1),
    ]


def test_long_call_overlaps_all_calls_starting_before_it_ends(spark, folder_of):
    intervals = {1: (0, 10), 2: (1, 2), 3: (5, 12), 4: (12, 13)}
    calls = [
        call(
            call_id,
            arrival_datetime=quay_local_time(start),
            departure_datetime=quay_local_time(end),
        )
        for call_id, (start, end) in intervals.items()
    ]
    violations = quality.dq_vessel_overlaps(spark, folder_of({CALLS: calls * 2}))
    assert collect_sorted_tuples(violations) == [
        (2, 1, 1, quay_local_time(1), quay_local_time(2), False),
        (3, 1, 1, quay_local_time(5), quay_local_time(10), False),
    ]


def test_validates_foreign_keys_when_dimension_is_too_large_to_inline(spark, folder_of):
    gate_ins = [
        request(1, "container", port_key=1500),
        request(2, "container", port_key=1501),
    ]
    folder = folder_of(
        {PORTS: [make_port(key) for key in range(1501)], REQUESTS: gate_ins}
    )
    assert collect_as_dict(
        request_validation(spark, folder), "request_id", "verdict"
    ) == {1: "valid", 2: "bad_reference"}
