"""Batch processing of yard write requests: gate-ins, moves, lifecycle events and maintenance reservations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from quaymark.jobs.ledgers import filter_unprocessed
from quaymark.model.tables import (
    CONTAINERS,
    EVENTS,
    REQUESTS,
    RESERVATIONS,
    TERMINALS,
    Table,
)
from quaymark.model.vocabulary import MOVE
from quaymark.operators.frames import summarise, union_all, zero_nulls
from quaymark.operators.joins import lookup_join, prune_to_referenced
from quaymark.operators.skew import estimate_size_bytes
from quaymark.plans.yard import effects, requests
from quaymark.plans.yard.maintenance import validate_reservations
from quaymark.plans.yard.reservation_changes import (
    APPLIED,
    changed_reservations,
    check_moves,
    compute_change_outcomes,
    get_valid_reservations,
)
from quaymark.session import run_in_parallel
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import Snapshot, StoredTable, TableStore, Transaction
from quaymark.sources.warehouse import Warehouse

VALID_REQUESTS = "valid_requests"
INVALID_REQUESTS = "invalid_requests"
ACCEPTED_REQUESTS = "accepted_requests"
REFUSED_REQUESTS = "refused_requests"
ACCEPTED_RESERVATIONS = "accepted_reservations"
REFUSED_RESERVATIONS = "refused_reservations"
APPLIED_CHANGES = "applied_reservation_changes"
REFUSED_CHANGES = "refused_reservation_changes"
CHECKED_MOVES = "checked_moves"

# Log entries generated by requests, with the request id and endpoint. The data files are shared with the event log.
REQUEST_LOG = "request_log"

_LAST_EVENT_ID_KEY = "last_event_id"

# Batches below this fraction of the master table's size upsert only the changed rows instead of rewriting the table.
_SMALL_BATCH_RATIO = 0.1


def classify_requests(store: TableStore, feed: DataFrame) -> DataFrame:
    """Append each new request in the deduplicated ``feed`` to the valid or invalid table, adding only ``verdict``.

    Requests are not applied. Returns all requests classified so far.
    """
    with store.transaction() as changes, Scratch(store.spark) as scratch:
        unprocessed = filter_unprocessed(
            feed, "request_id", changes.before, VALID_REQUESTS, INVALID_REQUESTS
        )
        validated = requests.validate_requests(
            Warehouse(changes.before), unprocessed, scratch
        )
        changes.append_split(
            validated, requests.IS_VALID, VALID_REQUESTS, INVALID_REQUESTS
        )
    return union_all(
        changes.after.read(name) for name in (VALID_REQUESTS, INVALID_REQUESTS)
    )


def apply_requests(
    store: TableStore,
    feed: DataFrame,
    endpoint: str | None = None,
    *,
    guard_blocks: bool = False,
) -> Snapshot:
    """Process each new request in ``feed`` exactly once in ``request_id`` order, optionally filtered by ``endpoint``.

    The container master, the event log and the accepted and rejected request tables are updated atomically. Requests
    already in those two tables are never reprocessed. With ``guard_blocks``, moves into inactive or reserved blocks
    are also rejected, and ``checked_moves`` records each move's outcome. Returns the updated snapshot.
    """
    with store.transaction() as changes, Scratch(store.spark) as scratch:
        warehouse = Warehouse(changes.before)
        selected = (
            feed.filter(feed.endpoint == endpoint) if endpoint else feed
        ).select(*REQUESTS.columns)
        unprocessed = filter_unprocessed(
            selected, "request_id", changes.before, ACCEPTED_REQUESTS, REFUSED_REQUESTS
        )
        # A batch of moves references existing containers, so a number of the wrong length is treated as not found.
        outcomes = requests.compute_request_outcomes(
            warehouse,
            unprocessed,
            scratch,
            unchecked=["container_number"] if endpoint == MOVE else [],
        )
        if guard_blocks:
            outcomes = _apply_block_guard(scratch.keep(outcomes), changes, scratch)
        accepted = changes.append_split(
            outcomes, requests.IS_ACCEPTED, ACCEPTED_REQUESTS, REFUSED_REQUESTS
        )
        steps = {"log": append_to_log, "master": _update_master}
        run_in_parallel(store.spark, lambda step: step(changes, accepted), steps)
    return changes.after


def count_request_outcomes(snapshot: Snapshot) -> DataFrame:
    """Count the requests processed so far by endpoint and outcome."""
    processed = union_all(
        snapshot.read(name) for name in (ACCEPTED_REQUESTS, REFUSED_REQUESTS)
    )
    return summarise(processed, ["endpoint", "outcome"], request_count="count(*)")


def append_to_log(
    changes: Transaction, accepted: DataFrame, *logged_moves: DataFrame
) -> None:
    """Append one log entry per accepted request. ``logged_moves`` are earlier moves that new ones may continue from.

    Each event id is the request id plus the smallest offset that puts the batch after all existing entries. Ids
    therefore increase in arrival order, with gaps, and need no global sort or counter.
    """
    min_request_id, max_request_id = accepted.selectExpr(
        "min(request_id)", "max(request_id)"
    ).first()
    with Scratch(changes.before.spark) as scratch:
        entries = effects.log_entries(accepted, scratch, *logged_moves)
        if min_request_id is None:
            stored_entries = StoredTable(
                {"event_id": "bigint", **dict(entries.dtypes)}, []
            )
        else:
            id_offset = max(_get_last_event_id(changes.before) + 1 - min_request_id, 0)
            entries_with_ids = entries.selectExpr(
                f"request_id + {id_offset} AS event_id", "*"
            )
            stored_entries = changes.write(
                entries_with_ids.sortWithinPartitions(*EVENTS.file_order)
            )
            changes.notes[_LAST_EVENT_ID_KEY] = max_request_id + id_offset
    changes.append(REQUEST_LOG, stored_entries)
    changes.append(EVENTS.name, replace(stored_entries, types=EVENTS.types))


def ingest_reservations(
    store: TableStore, submitted: DataFrame, *, are_stored: bool = False
) -> DataFrame:
    """Record each new reservation in the deduplicated input as accepted or rejected, and return all recorded so far.

    Accepted rows are also appended to the reservations table, unless ``are_stored`` indicates they are already in it.
    """
    outcome_tables = (ACCEPTED_RESERVATIONS, REFUSED_RESERVATIONS)
    target_tables = () if are_stored else (RESERVATIONS.name,)
    with store.transaction() as changes:
        unprocessed = filter_unprocessed(
            submitted, "maintenance_id", changes.before, *outcome_tables, *target_tables
        )
        validated = validate_reservations(
            unprocessed, Warehouse(changes.before).table(TERMINALS)
        )
        accepted, rejected = changes.write_split(validated, requests.IS_ACCEPTED)
        changes.append(ACCEPTED_RESERVATIONS, accepted)
        changes.append(REFUSED_RESERVATIONS, rejected)
        if not are_stored:
            changes.append(
                RESERVATIONS.name, replace(accepted, types=RESERVATIONS.types)
            )
    return union_all(changes.after.read(name) for name in outcome_tables)


def apply_reservation_changes(store: TableStore, feed: DataFrame) -> Snapshot:
    """Apply new cancellations and extensions from the deduplicated ``feed`` in ``change_id`` order.

    The reservations and the applied and rejected change tables are updated atomically. Changes already in those two
    tables are never reprocessed. Returns the updated snapshot.
    """
    with store.transaction() as changes, Scratch(store.spark) as scratch:
        warehouse = Warehouse(changes.before)
        unprocessed = filter_unprocessed(
            feed, "change_id", changes.before, APPLIED_CHANGES, REFUSED_CHANGES
        )
        outcomes = compute_change_outcomes(
            get_valid_reservations(warehouse), unprocessed, scratch
        )
        applied = changes.append_split(
            outcomes, f"outcome = '{APPLIED}'", APPLIED_CHANGES, REFUSED_CHANGES
        )
        if not applied.isEmpty():
            changes.replace_all(
                {
                    RESERVATIONS.name: changed_reservations(
                        warehouse.distinct(RESERVATIONS), applied
                    )
                }
            )
    return changes.after


def get_reservations_with_changes(snapshot: Snapshot) -> DataFrame:
    """Return each valid reservation's current state, original end time and counts of applied and rejected changes."""
    is_applied = f"outcome = '{APPLIED}'"
    count_exprs = {
        "changes_applied": f"count_if({is_applied})",
        "changes_refused": f"count_if(NOT {is_applied})",
    }
    change_stats = summarise(
        union_all(snapshot.read(name) for name in (APPLIED_CHANGES, REFUSED_CHANGES)),
        RESERVATIONS.key,
        **count_exprs,
        first_end="min(end_before)",
        last_change_id=f"max(change_id) FILTER (WHERE {is_applied})",
    )
    joined = lookup_join(
        get_valid_reservations(Warehouse(snapshot)),
        change_stats,
        RESERVATIONS.key,
        "left",
    )
    original_end_expr = "coalesce(first_end, end_time) AS original_end_time"
    return zero_nulls(joined, *count_exprs).selectExpr(
        *RESERVATIONS.columns, original_end_expr, *count_exprs, "last_change_id"
    )


def replace_yard_table(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a yard table with ``df``, without validation, and return the new table."""
    with store.transaction() as changes:
        changes.replace(
            table.name,
            changes.write(
                df.select(*table.columns).orderBy(*table.file_order or table.key)
            ),
        )
        if table == EVENTS:
            changes.notes.pop(_LAST_EVENT_ID_KEY, None)
    return changes.after.read(table.name)


def _apply_block_guard(
    outcomes: DataFrame, changes: Transaction, scratch: Scratch
) -> DataFrame:
    checked_moves = changes.write(
        check_moves(
            Warehouse(changes.before), outcomes.filter(requests.IS_ACCEPTED), scratch
        )
    )
    changes.append(CHECKED_MOVES, checked_moves)
    rejected = checked_moves.read(outcomes.sparkSession).filter(
        f"outcome != '{APPLIED}'"
    )
    joined = lookup_join(
        outcomes,
        rejected.selectExpr("request_id", "outcome AS refusal"),
        "request_id",
        "left",
    )
    return joined.withColumn("outcome", coalesce("refusal", "outcome")).select(
        *outcomes.columns
    )


def _update_master(changes: Transaction, accepted: DataFrame) -> None:
    if accepted.isEmpty():
        return
    master = changes.before.read(CONTAINERS.name)
    net_effects = effects.combine_effects(effects.build_request_effects(accepted))
    if estimate_size_bytes(accepted) < _SMALL_BATCH_RATIO * estimate_size_bytes(master):
        updates = effects.apply_effects(
            prune_to_referenced(master, accepted, *CONTAINERS.key),
            net_effects,
            changed_only=True,
        )
        changes.upsert(CONTAINERS.name, changes.write(updates), CONTAINERS.key)
    else:
        changes.replace(
            CONTAINERS.name, changes.write(effects.apply_effects(master, net_effects))
        )


def _get_last_event_id(snapshot: Snapshot) -> int:
    if _LAST_EVENT_ID_KEY in snapshot.notes or EVENTS.name not in snapshot:
        return snapshot.notes.get(_LAST_EVENT_ID_KEY, 0)
    return (
        snapshot.read(EVENTS.name).selectExpr("coalesce(max(event_id), 0)").first()[0]
    )
