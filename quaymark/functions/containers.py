"""Expressions for container statuses and yard positions. Positions use the format BLOCK:ROW:BAY:TIER."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from quaymark.functions.conditions import as_list, map_column_values, sql_in
from quaymark.model.vocabulary import (
    ABSENT_STATUSES,
    EXIT_EVENTS,
    MAX_SLOT_NUMBER,
    STATUS_AFTER_EVENT,
)

# SQL predicates for the container master and the event log, respectively.
IS_ON_SITE = f"NOT {sql_in('status', ABSENT_STATUSES)}"
IS_EXIT = sql_in("event_type", EXIT_EVENTS)

POSITION_PARTS = ("block_code", "slot_row", "slot_bay", "slot_tier")
MASTER_POSITION = ("current_block", "current_row", "current_bay", "current_tier")
REQUESTED_POSITION = ("to_block", "to_row", "to_bay", "to_tier")

_POSITION_PATTERN = r"\A[^:]{1,10}(:[0-9]{1,5}){3}\z"


def matches_container_numbers(numbers: str | Collection[str] | None) -> Column:
    """Build a filter for the container ``numbers``, which may be given in any case. None matches all rows."""
    if numbers is None:
        return lit(True)
    return col("container_number").isin([number.upper() for number in as_list(numbers)])


def status_after(event_type: str) -> Column:
    """Map an event type to the resulting container status, or null if the type is unknown."""
    return map_column_values(event_type, STATUS_AFTER_EVENT)


def encode_position(block: str, row: str, bay: str, tier: str) -> Column:
    """Encode a position as a string. Return null if the block is empty or any component is null."""
    return expr(f"concat(nullif({block}, ''), ':', {row}, ':', {bay}, ':', {tier})")


def parse_position(column: str) -> Column:
    """Parse a position into a ``POSITION_PARTS`` struct. Return null if it is malformed or a slot is out of range."""
    indices = range(1, len(POSITION_PARTS) + 1)
    block, *raw_slots = (
        f"substring_index(substring_index({column}, ':', {index}), ':', -1)"
        for index in indices
    )
    slots = [f"int({raw_slot})" for raw_slot in raw_slots]
    in_range = " AND ".join(f"{slot} BETWEEN 1 AND {MAX_SLOT_NUMBER}" for slot in slots)
    fields = ", ".join(
        f"{value} AS {name}"
        for value, name in zip([block, *slots], POSITION_PARTS, strict=True)
    )
    return expr(
        f"if({column} RLIKE r'{_POSITION_PATTERN}', if({in_range}, struct({fields}), NULL), NULL)"
    )
