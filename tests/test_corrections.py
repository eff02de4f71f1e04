"""Tests for port call corrections, reservation changes, move validation and the validated yard table load."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from quaymark.duckdb_sql import load_sql
from quaymark.jobs import queries as jobs
from quaymark.jobs.call_updates import MONTHLY_CALL_METRICS, REFUSED_UPDATES
from quaymark.jobs.yard_service import REFUSED_CHANGES, REFUSED_REQUESTS
from quaymark.model import tables
from quaymark.model.tables import (
    CALL_UPDATES,
    CALLS,
    CONTAINERS,
    EVENTS,
    RESERVATION_CHANGES,
    RESERVATIONS,
)
from quaymark.plans.staging import corrections
from quaymark.plans.yard.queries import container_event_history
from quaymark.sources.files import Location
from quaymark.sources.store import TableStore
from tests import building
from tests.building import (
    BOX,
    OTHER_BOX,
    yard_timestamp,
    call,
    call_update,
    quay_local_time,
    container,
    event,
    reservation_change,
)
from tests.comparing import assert_matches_sql, collect_as_dict, collect_sorted_tuples
from tests.stopping import stopped


def test_call_updates_reject_delay_exceeding_stay_and_are_idempotent(
    spark, folder_of, tmp_path
):
    calls = {CALLS: [call(1), call(1), call(2, month=4)]}
    target_dir = str(tmp_path)
    updates = [
        call_update(1, delay_hours=15),
        call_update(2, departure_datetime=quay_local_time(20)),
    ]
    updates += [call_update(3, port_call_id=9), call_update(4, is_delayed=2)]
    source_dir = folder_of({**calls, CALL_UPDATES: updates})
    with stopped():
        jobs.call_updates_apply(spark, source_dir, target_dir)
    jobs.call_updates_apply(spark, source_dir, target_dir)
    extended_source_dir = folder_of(
        {
            **calls,
            CALL_UPDATES: [*updates, call_update(5, delay_hours=15, is_delayed=1)],
        }
    )
    columns = (
        "at_berth_hours",
        "updates_applied",
        "updates_refused",
        "month_delayed_calls",
    )
    merged_df = jobs.call_updates_apply(spark, extended_source_dir, target_dir)
    assert collect_sorted_tuples(merged_df, *columns, "month_avg_turnaround_hours") == [
        (3, 2, 2, 1, 20.0),
        (10, 0, 0, 0, 12.0),
    ]

    snapshot = TableStore(spark, target_dir).snapshot()
    rejection_reasons = collect_as_dict(
        snapshot.read(REFUSED_UPDATES), "update_id", "reason"
    )
    assert rejection_reasons == {
        1: "delay_exceeds_stay",
        3: "unknown_call",
        4: "bad_flag",
    }
    assert collect_sorted_tuples(
        spark.read.parquet(snapshot.tables[MONTHLY_CALL_METRICS].paths[-1]), "month"
    ) == [(3,)]


def test_call_with_many_timestamp_updates_is_merged_in_multiple_passes(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(corrections, "RETIMINGS_PER_PASS", 50)
    assert_matches_sql(
        jobs.call_updates_apply(spark, awkward_dir),
        load_sql("call_updates_apply"),
        awkward_dir,
    )


def test_reservation_changes_apply_incrementally_across_runs(
    spark, folder_of, tmp_path
):
    changes = [
        reservation_change(1, "extend", new_end_time=yard_timestamp(12)),
        reservation_change(2, "cancel", maintenance_id=9),
    ]
    changes += [
        reservation_change(3, "extend", new_end_time=yard_timestamp(12)),
        reservation_change(4, "Cancel"),
    ]
    changes += [
        reservation_change(5, "cancel"),
        reservation_change(6, "extend", new_end_time=yard_timestamp(20)),
    ]
    for count in (2, 6, 6):
        source_dir = folder_of(
            {
                RESERVATIONS: [building.reservation(1)],
                RESERVATION_CHANGES: changes[:count],
            }
        )
        updated_df = jobs.maintenance_cancel_apply(spark, source_dir, str(tmp_path))
    columns = (
        "is_active",
        "end_time",
        "original_end_time",
        "changes_applied",
        "changes_refused",
        "last_change_id",
    )
    assert collect_sorted_tuples(updated_df, *columns) == [
        (False, yard_timestamp(12), yard_timestamp(10), 2, 3, 5)
    ]
    rejection_reasons = collect_as_dict(
        TableStore(spark, str(tmp_path)).read(REFUSED_CHANGES), "change_id", "outcome"
    )
    assert rejection_reasons == {
        2: "unknown_reservation",
        3: "not_later",
        4: "unknown_type",
        6: "not_active",
    }


def test_move_is_validated_against_state_as_of_request_time(spark, folder_of, tmp_path):
    moves = [
        building.request(hour, "position", to_row=hour)
        for hour in (1, 2, 10, 11, 12, 14, 15)
    ]
    yard_tables = {
        CONTAINERS: [container(BOX)],
        tables.YARD_BLOCKS: [building.block(2, is_active=False)],
        RESERVATIONS: [building.reservation(1, created_at=yard_timestamp(2))],
        RESERVATION_CHANGES: [
            reservation_change(12, "extend", new_end_time=yard_timestamp(30)),
            reservation_change(15, "cancel"),
        ],
        tables.REQUESTS: [*moves, building.request(16, "position", to_block="A2")],
    }
    outcomes_df = jobs.closed_block_move_guard(
        spark, folder_of(yard_tables), str(tmp_path)
    )
    assert collect_sorted_tuples(
        outcomes_df, "request_id", "maintenance_id", "from_position"
    ) == [
        *[(1, None, None), (2, 1, None), (10, 1, None), (11, None, "A1:1:1:1")],
        *[(12, 1, None), (14, 1, None), (15, None, "A1:11:1:1"), (16, None, None)],
    ]
    store = TableStore(spark, str(tmp_path))
    assert (
        collect_as_dict(store.read(REFUSED_REQUESTS), "request_id", "outcome")[16]
        == "inactive_block"
    )
    assert (
        collect_sorted_tuples(store.read(CONTAINERS.name), "current_row"),
        store.read(EVENTS.name).count(),
    ) == ([(15,)], 3)


def test_yard_load_is_all_or_nothing_and_uses_standard_parquet_paths(
    spark, folder_of, tmp_path, monkeypatch
):
    yard_tables = {
        tables.PORTS: [building.make_port(1), building.make_port(2, port_code="P1")],
        CONTAINERS: [container(BOX), container(OTHER_BOX, port_key=2)],
        EVENTS: [
            event(1, "shift"),
            event(30, "shift"),
            event(31, "shift", container_number=OTHER_BOX),
        ],
    }
    rejected_df = jobs.yard_tables_load(
        spark, folder_of(yard_tables), str(tmp_path)
    ).filter("outcome != 'loaded'")
    expected = {
        "2": "duplicate_code",
        OTHER_BOX: "missing_parent",
        "31": "missing_parent",
    }
    assert collect_as_dict(rejected_df, "record_key", "outcome") == expected

    def fail_on_staging_move(
        source: Location, destination: Location, original_move_to=Location.move_to
    ) -> None:
        if "_draft" in str(source):
            raise OSError("stopped for the test")
        original_move_to(source, destination)

    monkeypatch.setattr(Location, "move_to", fail_on_staging_move)
    with pytest.raises(OSError, match="stopped"):
        jobs.yard_tables_load(spark, folder_of({}), str(tmp_path))
    second_day_partition = Path(
        tmp_path,
        "yard",
        f"{EVENTS.name}.parquet",
        f"event_date={yard_timestamp(0).date() + timedelta(days=1)}",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(second_day_partition)), "event_id"
    ) == [(30,)]
    assert collect_sorted_tuples(
        container_event_history(spark, str(tmp_path / "yard"), numbers=BOX), "event_id"
    ) == [(1,), (30,)]
