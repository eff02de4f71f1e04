"""Cancellation and extension of maintenance reservations, and validation of moves against block closures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, greatest

from quaymark.functions.conditions import case_when
from quaymark.model.tables import (
    RESERVATION_CHANGES,
    RESERVATIONS,
    TERMINALS,
    YARD_BLOCKS,
)
from quaymark.model.vocabulary import CANCEL, EXTEND, GATE_IN, MOVE
from quaymark.operators.frames import create_empty_df, summarise, union_all
from quaymark.operators.intervals import point_in_interval_join
from quaymark.operators.joins import flag_key_exists, lookup_join
from quaymark.operators.ordered import OrderedGroups
from quaymark.plans.yard.maintenance import BLOCK_KEY, validate_reservations
from quaymark.plans.yard.requests import IS_ACCEPTED
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

APPLIED = "applied"

_ID = RESERVATIONS.id_column
_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def get_valid_reservations(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated reservations that pass validation, including cancelled ones."""
    validated = validate_reservations(
        warehouse.distinct(RESERVATIONS), warehouse.table(TERMINALS)
    )
    return validated.filter(IS_ACCEPTED).drop("outcome")


def compute_change_outcomes(
    reservations: DataFrame, changes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``outcome`` and the prior end time (``end_before``) to deduplicated ``changes``, as if applied in id order.

    Running aggregates avoid the need to iterate: a reservation is active until its first cancellation, and until then
    its end time is the maximum requested so far.
    """
    reservation_state = reservations.select(_ID, "is_active", "end_time")
    joined = scratch.keep(
        lookup_join(changes, reservation_state, _ID, "left", row_id="change_id")
    )
    histories = (
        OrderedGroups.of(joined, [_ID], ["change_id"], scratch=scratch)
        .with_max_before("was_cancelled", f"change_type = '{CANCEL}'")
        .with_max_before(
            "extended_to", f"if(change_type = '{EXTEND}', new_end_time, NULL)"
        )
    )
    rejection_rules = {
        "unknown_reservation": "is_active IS NULL",
        "not_active": "NOT is_active OR was_cancelled",
        "unknown_type": f"(change_type IN ('{CANCEL}', '{EXTEND}')) IS NOT TRUE",
        "not_later": f"change_type = '{EXTEND}' AND (new_end_time > end_before) IS NOT TRUE",
    }
    with_prior_end = histories.rows.withColumn(
        "end_before", greatest("end_time", "extended_to")
    )
    return with_prior_end.select(
        *changes.columns,
        "end_before",
        case_when(rejection_rules, otherwise=APPLIED).alias("outcome"),
    )


def changed_reservations(
    reservations: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Return all ``reservations``, updated with ``applied_changes``."""
    updates = summarise(
        applied_changes,
        [_ID],
        is_cancelled=f"any(change_type = '{CANCEL}')",
        extended_to=f"max(new_end_time) FILTER (WHERE change_type = '{EXTEND}')",
    )
    updated_columns = {
        "is_active": expr("is_active AND is_cancelled IS NOT TRUE"),
        "end_time": coalesce("extended_to", "end_time"),
    }
    return (
        lookup_join(reservations, updates, _ID, "left")
        .withColumns(updated_columns)
        .select(*RESERVATIONS.columns)
    )


def check_moves(
    warehouse: Warehouse, accepted_requests: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each move in ``accepted_requests`` with its terminal, ``outcome`` and any conflicting reservation.

    A move is rejected if its target block is inactive, or closed according to the reservations known when the request
    was received.
    """
    placement_requests = accepted_requests.filter(
        f"endpoint IN ('{GATE_IN}', '{MOVE}')"
    ).select(
        "request_id",
        "container_number",
        "endpoint",
        "terminal_key",
        "stored_terminal",
        "to_block",
        "received_at",
    )
    moves = scratch.keep(
        OrderedGroups.of(
            placement_requests, ["container_number"], ["request_id"], scratch=scratch
        )
        .with_max_before(
            "entered",
            f"if(endpoint = '{GATE_IN}', struct(request_id, terminal_key), NULL)",
        )
        .rows.filter(f"endpoint = '{MOVE}'")
        .selectExpr(
            "request_id",
            "container_number",
            "coalesce(entered.terminal_key, stored_terminal) AS terminal_key",
            "to_block AS block_code",
            "received_at",
        )
    )
    closures = scratch.keep(_build_known_closure_intervals(warehouse, scratch))
    conflicts = point_in_interval_join(
        moves,
        closures,
        BLOCK_KEY,
        at="received_at",
        start="since",
        end="until",
        row_id="request_id",
    )
    conflicting_moves = scratch.keep(
        summarise(conflicts, ["request_id"], maintenance_id=f"min({_ID})")
    )
    inactive_blocks = (
        warehouse.table(YARD_BLOCKS)
        .filter("NOT is_active")
        .select(*BLOCK_KEY)
        .distinct()
    )
    flagged = lookup_join(
        flag_key_exists(moves, inactive_blocks, "is_inactive", row_id="request_id"),
        conflicting_moves,
        "request_id",
        "left",
    )
    rejection_rules = {
        "inactive_block": "is_inactive",
        "under_maintenance": f"{_ID} IS NOT NULL",
    }
    return flagged.withColumn(
        "outcome", case_when(rejection_rules, otherwise=APPLIED)
    ).selectExpr(
        "request_id",
        "container_number",
        "terminal_key",
        "block_code AS to_block",
        "outcome",
        f"if(is_inactive, NULL, {_ID}) AS {_ID}",
    )


def _build_known_closure_intervals(warehouse: Warehouse, scratch: Scratch) -> DataFrame:
    """Build the intervals, from ``since`` to ``until``, during which each reservation was both known and in effect.

    The reservation and each extension contribute one interval, starting no earlier than when they were received. The
    first cancellation truncates all of them.
    """
    if RESERVATION_CHANGES.name in warehouse.snapshot:
        changes = warehouse.distinct(RESERVATION_CHANGES)
    else:
        changes = create_empty_df(warehouse.spark, RESERVATION_CHANGES.types)
    cancellations = summarise(
        changes.filter(f"change_type = '{CANCEL}'"),
        [_ID],
        last_active=f"min(received_at) - {_ONE_MICROSECOND}",
    )
    reservations = lookup_join(
        get_valid_reservations(warehouse).filter("is_active"),
        cancellations,
        _ID,
        "left",
    )
    reservations = scratch.keep(
        reservations.withColumn("since", greatest("start_time", "created_at"))
    )
    extensions = scratch.keep(
        changes.filter(f"change_type = '{EXTEND}' AND new_end_time IS NOT NULL")
    )
    histories = OrderedGroups.of(
        extensions, [_ID], ["received_at", "change_id"], scratch=scratch
    )
    extended = lookup_join(
        histories.with_max_before("reach", "new_end_time").rows,
        reservations,
        _ID,
        row_id="change_id",
    )
    extension_start = {
        "since": expr(
            f"greatest(since, received_at, greatest(end_time, reach) + {_ONE_MICROSECOND})"
        )
    }
    intervals = union_all([reservations, extended.withColumns(extension_start)])
    return intervals.selectExpr(
        _ID,
        *BLOCK_KEY,
        "since",
        "least(nvl(new_end_time, end_time), last_active) AS until",
    )
