"""Check that streaming queries match the batch result regardless of row order, batch boundaries and restarts."""

from __future__ import annotations

import json
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from quaymark.duckdb_sql import load_sql
from quaymark.model.tables import (
    CALLS,
    CONTAINERS,
    EVENTS,
    MOVEMENTS,
    REQUESTS,
    YARD_BLOCKS,
    Table,
)
from quaymark.sources.store import TableStore
from quaymark.streaming import facts, yard
from quaymark.streaming import queries as streams
from quaymark.streaming.feed import Feed
from tests.building import (
    BOX,
    OTHER_BOX,
    yard_timestamp,
    block,
    call,
    container,
    event,
    movement,
    make_default_dimensions,
    request,
    write_parquet,
)
from tests.comparing import assert_matches_sql, collect_as_dict, collect_sorted_tuples
from tests.stopping import STOP_MESSAGE, stopping

STREAMED_TABLES = {
    streams.stream_hourly_event_counts: [EVENTS],
    streams.stream_delay_alerts: [CALLS],
    streams.stream_monthly_throughput: [CALLS, MOVEMENTS],
    streams.stream_cargo_call_match: [CALLS, MOVEMENTS],
    streams.stream_event_intake: [REQUESTS],
    streams.stream_container_state: [REQUESTS],
    streams.stream_yard_occupancy: [REQUESTS],
    streams.stream_yard_service: [REQUESTS],
}


class IncrementalFileSource:
    """A source folder with static tables written up front and streamed tables added one file at a time."""

    def __init__(self, root: Path, static_tables: dict[Table, list[dict]]) -> None:
        self.source = str(root / "source")
        self.target = str(root / "target")
        self._files = 0
        for table, rows in static_tables.items():
            write_parquet(Path(self.source, f"{table.name}.parquet"), table, rows)

    def add(self, table: Table, rows: list[dict]) -> None:
        self._files += 1
        write_parquet(
            Path(self.source, f"{table.name}.parquet", f"{self._files}.parquet"),
            table,
            rows,
        )


@pytest.fixture(scope="module")
def interrupted(spark, awkward, tmp_path_factory):
    """Run all streams concurrently three times, adding a third of the rows per run. Return the sources and futures."""
    sources = {}
    for stream, streamed_tables in STREAMED_TABLES.items():
        static_tables = {
            table: rows
            for table, rows in awkward.items()
            if table not in streamed_tables
        }
        sources[stream] = IncrementalFileSource(
            tmp_path_factory.mktemp("feed"), static_tables
        )

    def add_batch_and_run(batch_index: int) -> dict:
        for stream, streamed_tables in STREAMED_TABLES.items():
            for table in streamed_tables:
                sources[stream].add(table, awkward[table][batch_index::3])
        with ThreadPoolExecutor() as pool:
            return {
                stream: pool.submit(
                    stream, spark, file_source.source, file_source.target
                )
                for stream, file_source in sources.items()
            }

    with stopping(after_publishing=True):
        first_runs = add_batch_and_run(0)
    with stopping():
        second_runs = add_batch_and_run(1)
    return sources, first_runs, second_runs, add_batch_and_run(2)


@pytest.mark.parametrize("stream", STREAMED_TABLES, ids=lambda stream: stream.__name__)
def test_stream_matches_reference_sql_after_out_of_order_batches_and_restarts(
    interrupted, stream
):
    file_source, first_run, second_run, final_run = (
        by_stream[stream] for by_stream in interrupted
    )
    assert STOP_MESSAGE in str(first_run.exception())
    assert STOP_MESSAGE in str(second_run.exception())
    # Exclude from_position, the only column that may depend on arrival order.
    expected_sql = f"SELECT COLUMNS(lambda name: name != 'from_position') FROM ({load_sql(stream.__name__)})"
    assert_matches_sql(
        final_run.result().drop("from_position"), expected_sql, file_source.source
    )


def test_deduplicates_events_across_restarts(spark, awkward, tmp_path):
    file_source = IncrementalFileSource(tmp_path, {})
    for rows in (awkward[EVENTS][::2], awkward[EVENTS]):
        file_source.add(EVENTS, rows)
        deduplicated = streams.stream_event_dedup(
            spark, file_source.source, file_source.target
        )
        assert_matches_sql(
            deduplicated, load_sql("stream_event_dedup"), file_source.source
        )


def test_skewed_duplicates_are_dropped_per_file_inside_jvm(
    spark_at_scale, tmp_path, capsys
):
    file_source = IncrementalFileSource(tmp_path, {})
    file_source.add(EVENTS, [event(max(i, 0), "shift") for i in range(-100, 200)])
    file_source.add(EVENTS, [event(0, "shift")] * 100)
    feed = Feed(spark_at_scale, file_source.source, file_source.target)
    query = feed.start_landing("once", feed.distinct(EVENTS))
    query.awaitTermination()
    assert collect_sorted_tuples(feed.landed("once", EVENTS.types), "event_id") == [
        (i,) for i in range(200)
    ]
    state_operators = query.lastProgress.stateOperators
    assert [
        operator.customMetrics["numDroppedDuplicateRows"]
        for operator in state_operators
    ] == [1, 199]
    query.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_micro_batch_does_not_rewrite_pending_movements(spark, tmp_path):
    file_source = IncrementalFileSource(tmp_path, {})
    store = TableStore(spark, str(tmp_path / "target"))
    file_source.add(CALLS, [call(1)])
    file_source.add(MOVEMENTS, [movement(i, port_call_id=i) for i in (1, 2, 3)])
    streams.stream_cargo_call_match(spark, file_source.source, file_source.target)
    pending_before = store.snapshot().tables[facts.EARLY_MOVEMENTS]
    file_source.add(CALLS, [call(2), call(1)])
    matches = streams.stream_cargo_call_match(
        spark, file_source.source, file_source.target
    )
    assert collect_sorted_tuples(matches, "cargo_movement_id", "matched") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert store.snapshot().tables[facts.EARLY_MOVEMENTS] == pending_before


def test_from_position_uses_latest_prior_move_already_received(spark, tmp_path):
    initial_tables = {
        CONTAINERS: [container(BOX, ("A1", 99, 1, 1))],
        EVENTS: [event(50, "gate-in")],
        CALLS: [],
    }
    file_source = IncrementalFileSource(
        tmp_path, {**make_default_dimensions(), **initial_tables}
    )
    for request_ids in ([2, 3, 6], [1, 4, 7]):
        moves = [
            request(request_id, "position", to_row=request_id)
            for request_id in request_ids
        ]
        file_source.add(
            REQUESTS, [*moves, request(9, "position", container_number=OTHER_BOX)]
        )
        log_entries = streams.stream_yard_service(
            spark, file_source.source, file_source.target
        )
    from_row_by_request = collect_as_dict(
        log_entries, "request_id", "int(split(from_position, ':')[1])"
    )
    assert from_row_by_request == {1: 99, 2: 99, 3: 2, 4: 3, 6: 3, 7: 6}
    assert set(collect_sorted_tuples(log_entries, "master_row", "log_entries")) == {
        (7, 7)
    }
    assert collect_sorted_tuples(
        yard.get_pending_requests(TableStore(spark, file_source.target).snapshot()),
        "request_id",
    ) == [(9,)]


def test_late_gate_in_applies_subsequent_pending_moves(spark, tmp_path):
    file_source = IncrementalFileSource(
        tmp_path,
        {
            **make_default_dimensions(),
            CONTAINERS: [],
            CALLS: [],
            YARD_BLOCKS: [block(1)],
        },
    )
    columns = ("status", "current_row", "requests_applied")
    file_source.add(
        REQUESTS,
        [
            request(1, "position", to_row=1),
            request(3, "position", to_row=3),
            request(4, "container"),
        ],
    )
    state = streams.stream_container_state(
        spark, file_source.source, file_source.target
    )
    assert collect_sorted_tuples(state, *columns) == [("on-terminal", None, 1)]
    file_source.add(
        REQUESTS, [request(2, "container", size_feet=20), request(4, "container")]
    )
    state = streams.stream_container_state(
        spark, file_source.source, file_source.target
    )
    assert collect_sorted_tuples(state, *columns) == [("on-terminal", 3, 3)]
    container_master = TableStore(spark, file_source.target).read(CONTAINERS.name)
    assert collect_sorted_tuples(container_master, "container_number", "size_feet") == [
        (BOX, 20)
    ]

    assert collect_sorted_tuples(
        streams.stream_yard_occupancy(spark, file_source.source, file_source.target),
        "occupied",
    ) == [(1,)]
    with pytest.raises(ValueError, match="without a log"):
        streams.stream_yard_service(spark, file_source.source, file_source.target)


def test_hourly_window_is_finalized_two_hours_after_it_ends(spark, tmp_path):
    file_source = IncrementalFileSource(tmp_path, {})

    def ingest_and_count(*events: tuple[int, float, float]) -> list[tuple]:
        rows = [
            event(
                event_id,
                "shift",
                event_timestamp=yard_timestamp(event_hour),
                created_at=yard_timestamp(created_hour),
            )
            for event_id, event_hour, created_hour in events
        ]
        file_source.add(EVENTS, rows)
        counts = streams.stream_hourly_counts_with_cutoff(
            spark, file_source.source, file_source.target
        )
        return collect_sorted_tuples(counts, "window_start", "event_count")

    on_time_event = (1, 0.5, 0.5)
    clock_skew_event = (2, 9000, 0.6)
    late_event = (6, 0.3, 3)
    assert ingest_and_count(on_time_event, clock_skew_event, (3, 2.9, 2.9)) == []
    assert ingest_and_count(on_time_event, (4, 0.1, 2.95), (5, 3, 3), late_event) == [
        (yard_timestamp(0), 2)
    ]
    assert ingest_and_count((7, 0.2, 0.2), (8, 5, 5)) == [
        (yard_timestamp(0), 2),
        (yard_timestamp(2), 1),
    ]
    future_dated_event = (9, 6.2, 5.7)
    assert ingest_and_count(future_dated_event, (10, 9, 9)) == [
        (yard_timestamp(0), 2),
        *((yard_timestamp(hour), 1) for hour in (2, 3, 5, 6)),
    ]


def test_feed_reads_json_files_and_compacts_appended_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quaymark.streaming.feed.MAX_APPENDED_PARTS", 2)
    file_source = IncrementalFileSource(tmp_path, make_default_dimensions())
    input_folder = Path(file_source.source, f"{CALLS.name}.json")
    input_folder.mkdir()
    for i in range(4):
        (input_folder / f"{i}.json").write_text(
            json.dumps(call(i, is_delayed=1), default=str)
        )
    feed = Feed(
        spark,
        file_source.source,
        file_source.target,
        files_per_batch=1,
        file_format="json",
    )
    facts.start_delay_alerts(feed, threshold_hours=10).awaitTermination()
    snapshot = feed.store.snapshot()
    assert collect_sorted_tuples(snapshot.read(facts.DELAY_ALERTS), "port_call_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert snapshot.version == 4 and len(snapshot.tables[facts.DELAY_ALERTS].paths) <= 2


def test_feed_requires_source_files_and_separate_target(spark, tmp_path):
    with pytest.raises(ValueError, match="target of its own"):
        Feed(spark, str(tmp_path), f"{tmp_path}/")
    with pytest.raises(FileNotFoundError, match=CALLS.name):
        streams.stream_delay_alerts(spark, str(tmp_path))


def test_feed_with_trigger_interval_keeps_running(spark, tmp_path):
    file_source = IncrementalFileSource(tmp_path, make_default_dimensions())
    file_source.add(CALLS, [call(1, is_delayed=1, turnaround_hours=10)])
    feed = Feed(
        spark, file_source.source, file_source.target, interval="200 milliseconds"
    )
    query = facts.start_delay_alerts(feed, threshold_hours=10)
    try:
        query.processAllAvailable()
        file_source.add(CALLS, [call(2, is_delayed=1, vessel_key=None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        feed.store.read(facts.DELAY_ALERTS), "port_call_id", "vessel_name", "hours_over"
    ) == [(2, None, 2)]
