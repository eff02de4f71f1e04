"""Tests for batch processing of requests and reservations."""

from __future__ import annotations

from quaymark.jobs import queries as jobs
from quaymark.jobs import yard_service
from quaymark.jobs.yard_service import (
    ACCEPTED_RESERVATIONS,
    INVALID_REQUESTS,
    REFUSED_REQUESTS,
    REQUEST_LOG,
)
from quaymark.model.tables import CONTAINERS, EVENTS, REQUESTS, RESERVATIONS, TERMINALS
from quaymark.sources.store import TableStore
from tests.building import (
    BOX,
    OTHER_BOX,
    yard_timestamp,
    container,
    event,
    request,
    reservation,
    make_terminal,
)
from tests.comparing import collect_as_dict, collect_sorted_tuples
from tests.serving import process_requests_sequentially
from tests.stopping import stopped


def test_batch_processing_matches_sequential_processing(
    spark_at_scale, awkward, awkward_dir, tmp_path
):
    jobs.container_state_replay(spark_at_scale, awkward_dir, str(tmp_path))
    store = TableStore(spark_at_scale, str(tmp_path))
    expected_master, expected_log = process_requests_sequentially(awkward)
    assert collect_sorted_tuples(store.read(CONTAINERS.name)) == expected_master
    assert (
        collect_sorted_tuples(
            store.read(REQUEST_LOG),
            "request_id",
            "event_type",
            "from_position",
            "to_position",
        )
        == expected_log
    )


def test_upsert_preserves_attributes_and_position_of_returning_container(
    spark, folder_of
):
    tables = {
        TERMINALS: [make_terminal(1), make_terminal(2)],
        CONTAINERS: [container(BOX, ("A1", 1, 1, 1), status="departed")],
        REQUESTS: [
            request(1, "container", container_number=BOX.lower(), terminal_key=2),
            request(2, "container", container_number=OTHER_BOX, size_feet=40),
            request(3, "container", container_number=OTHER_BOX, terminal_key=2),
        ],
    }
    merged_df = jobs.container_gate_in_upsert(spark, folder_of(tables))
    assert collect_sorted_tuples(
        merged_df,
        "container_number",
        "size_feet",
        "status",
        "terminal_key",
        "current_block",
        "is_new",
    ) == [
        (BOX, 20, "on-terminal", 2, "A1", False),
        (OTHER_BOX, 40, "on-terminal", 2, None, True),
    ]


def test_small_batch_does_not_rewrite_large_master_table(spark, folder_of, tmp_path):
    existing_containers = [container(f"TESU{serial:07d}") for serial in range(30_000)]
    requests = [
        request(1, "position", to_row=2),
        request(2, "container", container_number="NEWU0000001"),
    ]
    source_dir = folder_of({CONTAINERS: existing_containers, REQUESTS: requests})
    master_df = jobs.container_state_replay(spark, source_dir, str(tmp_path))
    assert collect_sorted_tuples(
        master_df.groupBy("status", "current_row").count()
    ) == [
        ("in-yard", 2, 1),
        ("in-yard", None, len(existing_containers) - 1),
        ("on-terminal", None, 1),
    ]
    assert any(source_dir in file for file in master_df.inputFiles())


def test_last_event_in_arrival_order_sets_status(spark, folder_of):
    event_requests = [
        request(1, "event", event_timestamp=yard_timestamp(9)),
        request(2, "event", event_type="discharge", event_timestamp=yard_timestamp(1)),
    ]
    result_df = jobs.container_event_apply(
        spark, folder_of({CONTAINERS: [container(BOX)], REQUESTS: event_requests})
    )
    assert collect_sorted_tuples(result_df) == [(BOX, "in-yard", "at-quay", 2, 2)]


def test_replay_updates_master_and_log_atomically_and_is_idempotent(
    spark, folder_of, tmp_path
):
    base_tables = {
        CONTAINERS: [container(BOX, ("A1", 1, 1, 1))],
        EVENTS: [event(100, "gate-in")],
    }
    initial_requests = [
        request(5, "position", to_row=2),
        request(6, "position", container_number=OTHER_BOX),
    ]
    source_dir = folder_of({**base_tables, REQUESTS: initial_requests})
    store = TableStore(spark, str(tmp_path), origin=source_dir)
    with stopped():
        jobs.container_state_replay(spark, source_dir, str(tmp_path))
    assert (
        collect_sorted_tuples(store.read(CONTAINERS.name), "current_row"),
        store.read(EVENTS.name).count(),
    ) == ([(1,)], 1)

    jobs.container_state_replay(spark, source_dir, str(tmp_path))
    jobs.container_state_replay(spark, source_dir, str(tmp_path))
    assert store.snapshot().version == 1
    updated_source_dir = folder_of(
        {**base_tables, REQUESTS: [*initial_requests, request(7, "position", to_row=3)]}
    )
    assert collect_sorted_tuples(
        jobs.container_state_replay(spark, updated_source_dir, str(tmp_path)),
        "current_row",
    ) == [(3,)]
    assert collect_sorted_tuples(
        store.read(EVENTS.name), "event_id", "from_position", "to_position"
    ) == [
        (100, None, None),
        (101, "A1:1:1:1", "A1:2:1:1"),
        (102, "A1:2:1:1", "A1:3:1:1"),
    ]
    assert collect_as_dict(store.read(REFUSED_REQUESTS), "request_id", "outcome") == {
        6: "unknown_container"
    }


def test_new_event_ids_continue_from_replacement_log(spark, folder_of, tmp_path):
    source_dir = folder_of(
        {REQUESTS: [request(1, "container"), request(2, "position")]}
    )
    store = TableStore(spark, str(tmp_path), origin=source_dir)
    yard_service.apply_requests(store, store.read(REQUESTS.name), "container")
    replacement_log_df = TableStore(
        spark, folder_of({EVENTS: [event(500, "load")]})
    ).read(EVENTS.name)
    yard_service.replace_yard_table(store, EVENTS, replacement_log_df)
    yard_service.apply_requests(store, store.read(REQUESTS.name))
    assert collect_as_dict(store.read(EVENTS.name), "event_id", "event_type") == {
        500: "load",
        501: "shift",
    }


def test_invalid_requests_are_stored_without_normalization(spark, folder_of, tmp_path):
    requests = [
        request(1, "position"),
        request(2, "container", container_number=BOX.lower(), size_feet=21),
        request(3, "container", port_key=-1),
    ]
    validation_df = jobs.request_validation(
        spark, folder_of({REQUESTS: requests}), str(tmp_path)
    )
    assert collect_sorted_tuples(
        validation_df, "request_id", "container_number", "verdict"
    ) == [
        (1, BOX, "valid"),
        (2, BOX, "invalid"),
        (3, BOX, "bad_reference"),
    ]
    invalid_df = TableStore(spark, str(tmp_path)).read(INVALID_REQUESTS)
    assert collect_as_dict(invalid_df, "request_id", "container_number") == {
        2: BOX.lower(),
        3: BOX,
    }


def test_reservation_intake_rejects_on_first_failed_check_and_is_idempotent(
    spark, folder_of, tmp_path
):
    reservations = [
        reservation(1, reason=" "),
        reservation(1, reason=" "),
        reservation(2, block_code="", reason=None),
        reservation(3, end_time=yard_timestamp(0)),
        reservation(4, reason="x" * 256),
        reservation(5, operator=None),
        reservation(6, terminal_key=None),
    ]
    source_dir = folder_of({RESERVATIONS: reservations})
    expected = [
        "accepted",
        "bad_block",
        "bad_window",
        "bad_reason",
        "bad_operator",
        "unknown_terminal",
    ]
    for _ in range(2):
        outcomes = collect_as_dict(
            jobs.maintenance_intake(spark, source_dir, str(tmp_path)),
            "maintenance_id",
            "outcome",
        )
        assert list(outcomes.values()) == expected
    assert TableStore(spark, str(tmp_path)).read(ACCEPTED_RESERVATIONS).count() == 1
