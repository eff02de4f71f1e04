"""Reservations that close a yard block for maintenance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from quaymark.functions.conditions import case_when
from quaymark.functions.dates import hours_between, timestamp_literal
from quaymark.model.constraints import CHECKS, TEXT_LIMITS
from quaymark.model.tables import CONTAINERS, EVENTS, RESERVATIONS
from quaymark.operators.intervals import point_in_interval_join, merge_overlapping
from quaymark.operators.joins import flag_key_exists
from quaymark.sources.warehouse import Warehouse

BLOCK_KEY = ["terminal_key", "block_code"]

_HAS_WINDOW = CHECKS[RESERVATIONS]["end_time"]


def validate_reservations(reservations: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add each reservation's ``outcome``: the first failed rule, or 'accepted'. The block need not exist yet."""
    length_checks = {
        name: f"length({name}) BETWEEN 1 AND {limit}"
        for name, limit in TEXT_LIMITS[RESERVATIONS].items()
    }
    rules = {
        "bad_block": length_checks["block_code"],
        "bad_window": _HAS_WINDOW,
        "bad_reason": length_checks["reason"],
        "bad_operator": length_checks["operator"],
        "unknown_terminal": "terminal_known",
    }
    outcome = case_when(
        {error: f"({condition}) IS NOT TRUE" for error, condition in rules.items()},
        otherwise="accepted",
    )
    flagged = flag_key_exists(
        reservations,
        terminals.select("terminal_key"),
        "terminal_known",
        row_id="maintenance_id",
    )
    return flagged.select(*reservations.columns, outcome.alias("outcome"))


def get_active_reservations(
    warehouse: Warehouse, as_of: datetime, terminal_key: int | None = None
) -> DataFrame:
    """Return the non-cancelled reservations whose window contains ``as_of``. Both bounds are inclusive."""
    condition = f"is_active AND start_time <= {timestamp_literal(as_of)} AND end_time >= {timestamp_literal(as_of)}"
    if terminal_key is not None:
        condition += f" AND terminal_key = {terminal_key:d}"
    return warehouse.distinct(RESERVATIONS, where=condition)


def get_closed_blocks(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the terminal key and block code of each block closed by a reservation at ``as_of``."""
    return get_active_reservations(warehouse, as_of).select(*BLOCK_KEY).distinct()


def merge_closure_intervals(warehouse: Warehouse) -> DataFrame:
    """Merge overlapping or adjacent reservations into closure intervals per block."""
    reservations = _get_block_reservations(warehouse).filter(_HAS_WINDOW)
    merged = merge_overlapping(
        reservations,
        BLOCK_KEY,
        start="start_time",
        end="end_time",
        row_id="maintenance_id",
    )
    return merged.withColumn(
        "closed_hours", hours_between("start_time", "end_time")
    ).selectExpr(
        *BLOCK_KEY,
        "start_time AS closed_from",
        "end_time AS closed_until",
        "closed_hours",
        "merged_count AS reservation_count",
    )


def find_reservation_conflicts(warehouse: Warehouse) -> DataFrame:
    """Find events that moved a container into a closed block at its terminal, one row per event and reservation."""
    arrivals = warehouse.distinct_joined(
        EVENTS,
        "container_number",
        "substring_index(to_position, ':', 1) AS block_code",
        "event_timestamp",
        to=warehouse.table(CONTAINERS).select("container_number", "terminal_key"),
        where="contains(to_position, ':')",
    )
    return point_in_interval_join(
        arrivals,
        _get_block_reservations(warehouse),
        BLOCK_KEY,
        at="event_timestamp",
        start="start_time",
        end="end_time",
        row_id="event_id",
    ).select(
        "event_id", "maintenance_id", "container_number", *BLOCK_KEY, "event_timestamp"
    )


def _get_block_reservations(warehouse: Warehouse) -> DataFrame:
    condition = "is_active AND terminal_key IS NOT NULL AND block_code IS NOT NULL"
    return warehouse.distinct(
        RESERVATIONS, *BLOCK_KEY, "start_time", "end_time", where=condition
    )
