"""Streaming jobs for yard service requests. They handle duplicate, out-of-order and arbitrarily late requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import upper
from pyspark.sql.streaming import StreamingQuery

from quaymark.functions.containers import MASTER_POSITION, encode_position
from quaymark.jobs.yard_service import (
    ACCEPTED_REQUESTS,
    INVALID_REQUESTS,
    REFUSED_REQUESTS,
    REQUEST_LOG,
    VALID_REQUESTS,
    append_to_log,
)
from quaymark.model.tables import CONTAINERS, REQUESTS
from quaymark.model.vocabulary import EVENT, GATE_IN, MOVE
from quaymark.operators.frames import summarise, union_all
from quaymark.operators.joins import filter_to_key_range, lookup_join
from quaymark.plans.yard import effects, occupancy, requests
from quaymark.plans.yard.maintenance import BLOCK_KEY
from quaymark.session import run_in_parallel
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import Snapshot, Transaction
from quaymark.streaming.feed import Feed

# Tables for the combined effect of applied requests per container, and for requests received before their container existed.
CONTAINER_EFFECTS = "container_effects"
EARLY_REQUESTS = "early_requests"
LIVE_OCCUPANCY = "live_block_occupancy"

_CONTAINER_KEY = "container_number"
_OCCUPANCY_INPUTS_NOTE = "live_occupancy_inputs"
_LOG_ENABLED_NOTE = "request_stream_keeps_log"


@dataclass(frozen=True)
class _BatchResult:
    """A batch's ``admitted`` requests and the state of the containers it affects.

    ``stored`` holds their initial master rows, ``earlier`` their previous effects and ``now`` their updated rows.
    """

    admitted: DataFrame
    stored: DataFrame
    earlier: DataFrame
    now: DataFrame


def start_event_intake(feed: Feed) -> StreamingQuery:
    """Append accepted lifecycle events to the log, and rejected ones with their outcome to ``refused_requests``."""

    def ingest_events(events: DataFrame, txn: Transaction, scratch: Scratch) -> None:
        outcomes = requests.compute_request_outcomes(
            feed.still_tables(), events, scratch
        )
        append_to_log(
            txn,
            txn.append_split(
                outcomes, requests.IS_ACCEPTED, ACCEPTED_REQUESTS, REFUSED_REQUESTS
            ),
        )

    return feed.start(
        "event_intake",
        feed.distinct(REQUESTS, where=f"endpoint = '{EVENT}'"),
        ingest_events,
    )


def start_container_state(feed: Feed) -> StreamingQuery:
    """Maintain the container master as if all requests received so far were applied in ``request_id`` order."""
    return _start_request_stream(feed)


def start_yard_occupancy(feed: Feed) -> StreamingQuery:
    """Maintain the master like ``start_container_state`` and keep ``live_block_occupancy`` in sync with it.

    Occupancy is computed from the full master initially, and again if another job has modified the master. Otherwise
    each batch updates the counts incrementally from the containers it affects.
    """
    with feed.store.transaction() as txn:
        if not _is_occupancy_current(txn.before):
            _write_occupancy(
                feed,
                txn,
                occupancy.count_containers_per_block(txn.before.read(CONTAINERS.name)),
            )
    return _start_request_stream(feed)


def start_yard_service(feed: Feed) -> StreamingQuery:
    """Maintain the master like ``start_container_state`` and log each applied request in the same transaction.

    Log entries are immutable, so a move's origin is the destination of the latest preceding move known when it is logged.
    """
    with feed.store.transaction() as txn:
        if CONTAINER_EFFECTS in txn.before and _LOG_ENABLED_NOTE not in txn.notes:
            raise ValueError(
                f"requests were applied in {feed.target} without a log; the service needs a new target"
            )
        txn.notes[_LOG_ENABLED_NOTE] = True
    return _start_request_stream(feed)


def get_pending_requests(snapshot: Snapshot) -> DataFrame:
    """Return the valid requests still waiting for a gate-in with a lower request ID."""
    registrations = snapshot.read(CONTAINER_EFFECTS).selectExpr(
        _CONTAINER_KEY, "first_gate_in.request_id AS registered_by"
    )
    early_requests = lookup_join(
        snapshot.read(EARLY_REQUESTS),
        registrations,
        _CONTAINER_KEY,
        "left",
        row_id="request_id",
    )
    return early_requests.filter("(registered_by < request_id) IS NOT TRUE").select(
        *REQUESTS.columns
    )


def _start_request_stream(feed: Feed) -> StreamingQuery:
    """Start the request stream shared by all jobs on a target. It maintains every output ever enabled there."""

    def process_batch(batch_df: DataFrame, txn: Transaction, scratch: Scratch) -> None:
        batch_result = _upsert_master(feed, batch_df, txn, scratch)
        if _LOG_ENABLED_NOTE in txn.notes:
            _update_log(batch_result, txn, scratch)
        if LIVE_OCCUPANCY in txn.before:
            _write_occupancy(feed, txn, _update_block_counts(batch_result.now, txn))

    return feed.start("container_state", feed.distinct(REQUESTS), process_batch)


def _upsert_master(
    feed: Feed, batch_df: DataFrame, txn: Transaction, scratch: Scratch
) -> _BatchResult:
    """Merge a batch into the per-container effects and upsert the affected master rows.

    Effects are always applied to the master as of the start of the stream, so batch order doesn't matter.
    """
    spark = feed.spark
    static_tables = feed.still_tables()
    validated = requests.validate_requests(static_tables, batch_df, scratch)
    valid_requests = txn.append_split(
        validated, requests.IS_VALID, VALID_REQUESTS, INVALID_REQUESTS
    )
    new_requests = valid_requests.withColumn(
        _CONTAINER_KEY, upper(_CONTAINER_KEY)
    ).select(*REQUESTS.columns)

    def filter_to_batch_containers(df: DataFrame) -> DataFrame:
        return scratch.keep(
            lookup_join(
                df,
                new_requests.select(_CONTAINER_KEY).distinct(),
                _CONTAINER_KEY,
                "left_semi",
            )
        )

    all_effects = txn.before.read_or_empty(
        CONTAINER_EFFECTS, effects.build_request_effects(new_requests)
    )
    initial_rows, previous_effects = run_in_parallel(
        spark,
        filter_to_batch_containers,
        {"stored": static_tables.table(CONTAINERS), "earlier": all_effects},
    ).values()
    admitted = _admit_requests(
        new_requests,
        scratch.keep(_get_registrations(new_requests, initial_rows, previous_effects)),
        txn,
        scratch,
    )
    combined_effects = txn.write(
        effects.combine_effects(
            union_all([effects.build_request_effects(admitted), previous_effects])
        )
    )
    txn.upsert(CONTAINER_EFFECTS, combined_effects, [_CONTAINER_KEY])
    updated_rows = txn.write(
        effects.apply_effects(
            initial_rows, combined_effects.read(spark), changed_only=True
        )
    )
    txn.upsert(CONTAINERS.name, updated_rows, [_CONTAINER_KEY])
    return _BatchResult(
        admitted, initial_rows, previous_effects, updated_rows.read(spark)
    )


def _get_registrations(
    new_requests: DataFrame, initial_rows: DataFrame, previous_effects: DataFrame
) -> DataFrame:
    """Return each container's ``is_stored`` flag and its first gate-in request ID before and after this batch."""
    inputs = [
        new_requests.filter(f"endpoint = '{GATE_IN}'").select(
            _CONTAINER_KEY, "request_id"
        ),
        previous_effects.selectExpr(
            _CONTAINER_KEY,
            "first_gate_in.request_id",
            "first_gate_in.request_id AS known_before",
        ),
        initial_rows.selectExpr(_CONTAINER_KEY, "true AS is_stored"),
    ]
    first_gate_in_aggs = {
        "registered_by": "min(request_id)",
        "known_before": "min(known_before)",
    }
    return summarise(
        union_all(inputs),
        [_CONTAINER_KEY],
        is_stored="count(is_stored) > 0",
        **first_gate_in_aggs,
    )


def _admit_requests(
    new_requests: DataFrame,
    registrations: DataFrame,
    txn: Transaction,
    scratch: Scratch,
) -> DataFrame:
    """Return the new requests whose container exists, plus early requests unblocked by a gate-in in this batch.

    The remaining new requests go to the append-only ``early_requests`` table. Each is admitted only by the batch that
    first gives its container a gate-in with a lower request ID.
    """
    joined = lookup_join(
        new_requests, registrations, _CONTAINER_KEY, "left", row_id="request_id"
    )
    flagged = joined.selectExpr(
        *new_requests.columns,
        "is_stored OR registered_by <= request_id AS container_exists",
    )
    ready_requests, early_requests = txn.write_split(flagged, "container_exists")
    txn.append(EARLY_REQUESTS, early_requests)
    admitted = [ready_requests.read(new_requests.sparkSession)]
    if EARLY_REQUESTS in txn.before:
        changed_registrations = registrations.filter(
            "NOT is_stored AND registered_by IS DISTINCT FROM known_before"
        )
        candidates = filter_to_key_range(
            txn.before.read(EARLY_REQUESTS), changed_registrations, _CONTAINER_KEY
        )
        is_newly_unblocked = (
            "request_id > registered_by AND (request_id > known_before) IS NOT TRUE"
        )
        admitted.append(
            scratch.keep(
                lookup_join(
                    candidates,
                    changed_registrations,
                    _CONTAINER_KEY,
                    row_id="request_id",
                ).filter(is_newly_unblocked)
            )
        )
    return union_all(admitted).select(*new_requests.columns)


def _update_log(batch_result: _BatchResult, txn: Transaction, scratch: Scratch) -> None:
    """Append log entries for the batch's admitted requests.

    A container's effects include its last move, so the log is only scanned when a move arrives out of order.
    """
    last_moves = batch_result.earlier.filter("last_move IS NOT NULL").select(
        _CONTAINER_KEY, "last_move.*"
    )
    known_moves = last_moves.select(
        _CONTAINER_KEY,
        "request_id",
        encode_position(*MASTER_POSITION).alias("to_position"),
    )
    first_new_moves = summarise(
        batch_result.admitted.filter(f"endpoint = '{MOVE}'"),
        [_CONTAINER_KEY],
        first_new="min(request_id)",
    )
    out_of_order = (
        first_new_moves.join(known_moves, _CONTAINER_KEY)
        .filter("first_new < request_id")
        .select(_CONTAINER_KEY, "first_new")
    )
    if (
        REQUEST_LOG in txn.before
        and not (out_of_order := scratch.keep(out_of_order)).isEmpty()
    ):
        logged_moves = (
            txn.before.read(REQUEST_LOG)
            .filter(f"endpoint = '{MOVE}'")
            .select(*known_moves.columns)
        )
        candidate_moves = lookup_join(
            logged_moves, out_of_order, _CONTAINER_KEY, row_id="request_id"
        ).selectExpr("*", "greatest(request_id, first_new) AS place")
        latest_moves = summarise(
            candidate_moves,
            [_CONTAINER_KEY, "place"],
            move="max(struct(request_id, to_position))",
        )
        known_moves = scratch.keep(
            known_moves.union(latest_moves.select(_CONTAINER_KEY, "move.*"))
        )
    initial_positions = batch_result.stored.select(
        _CONTAINER_KEY, encode_position(*MASTER_POSITION).alias("stored_position")
    )
    requests_with_position = lookup_join(
        batch_result.admitted,
        initial_positions,
        _CONTAINER_KEY,
        "left",
        row_id="request_id",
    )
    append_to_log(txn, scratch.keep(requests_with_position), known_moves)


def _is_occupancy_current(snapshot: Snapshot) -> bool:
    return (
        snapshot.notes.get(_OCCUPANCY_INPUTS_NOTE)
        == snapshot.tables[CONTAINERS.name].paths
    )


def _update_block_counts(updated_rows: DataFrame, txn: Transaction) -> DataFrame:
    if not _is_occupancy_current(txn.before):
        return occupancy.count_containers_per_block(txn.after.read(CONTAINERS.name))
    previous_rows = lookup_join(
        txn.before.read(CONTAINERS.name),
        updated_rows.select(_CONTAINER_KEY),
        _CONTAINER_KEY,
        "left_semi",
    )
    counts_and_deltas = [
        txn.before.read(LIVE_OCCUPANCY).select(*BLOCK_KEY, "occupied").distinct(),
        occupancy.count_containers_per_block(updated_rows),
        occupancy.count_containers_per_block(previous_rows).selectExpr(
            *BLOCK_KEY, "-occupied AS occupied"
        ),
    ]
    return summarise(union_all(counts_and_deltas), BLOCK_KEY, occupied="sum(occupied)")


def _write_occupancy(feed: Feed, txn: Transaction, counts: DataFrame) -> None:
    blocks = occupancy.get_active_blocks(feed.still_tables())
    txn.replace_all({LIVE_OCCUPANCY: occupancy.compute_block_occupancy(blocks, counts)})
    txn.notes[_OCCUPANCY_INPUTS_NOTE] = txn.tables[CONTAINERS.name].paths
