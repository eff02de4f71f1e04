"""Data integrity constraints, reported by audits and enforced during loads.

Unique code and text length checks are opt-in for warehouse loads.
"""

from __future__ import annotations

from quaymark.functions.conditions import sql_in
from quaymark.model.tables import (
    CALLS,
    CONTAINERS,
    EVENTS,
    LOOKUP,
    MOVEMENTS,
    PORTS,
    RESERVATIONS,
    TERMINALS,
    VESSELS,
    YARD_BLOCKS,
    Table,
)
from quaymark.model.vocabulary import (
    BLOCK_TYPES,
    CONTAINER_SIZES_FEET,
    CONTAINER_STATUSES,
    EVENT_TYPES,
)

# CHECK constraints, keyed by the column that violations are reported against. As in SQL, a null result passes.
CHECKS = {
    CALLS: {
        "berth_datetime": "berth_datetime >= arrival_datetime",
        "departure_datetime": "departure_datetime >= berth_datetime",
        "berth_waiting_hours": "berth_waiting_hours >= 0",
        "at_berth_hours": "at_berth_hours >= 0",
        "is_delayed": "is_delayed IN (0, 1)",
    },
    MOVEMENTS: {
        "teu_count": "teu_count >= 0",
        "weight_tonnes": "weight_tonnes >= 0",
        "cargo_value_usd": "cargo_value_usd >= 0",
        "is_hazardous": "is_hazardous IN (0, 1)",
    },
    YARD_BLOCKS: {
        "row_count": "row_count > 0",
        "bay_count": "bay_count > 0",
        "tier_count": "tier_count > 0",
        "block_type": sql_in("block_type", BLOCK_TYPES),
    },
    CONTAINERS: {
        "size_feet": sql_in("size_feet", CONTAINER_SIZES_FEET),
        "status": sql_in("status", CONTAINER_STATUSES),
        "current_row": "current_row > 0",
        "current_bay": "current_bay > 0",
        "current_tier": "current_tier > 0",
        "cargo_value_usd": "cargo_value_usd >= 0",
    },
    EVENTS: {"event_type": sql_in("event_type", EVENT_TYPES)},
    RESERVATIONS: {"end_time": "end_time > start_time"},
}

# Unique keys in addition to each table's id. In a composite key, the code is unique within the leading column.
UNIQUE_CODES = {
    PORTS: ("port_code",),
    TERMINALS: ("terminal_code",),
    VESSELS: ("imo_number",),
    LOOKUP: ("dimension", "member_code"),
    YARD_BLOCKS: ("terminal_key", "block_code"),
}

# Tables whose columns are all NOT NULL but are not validated upstream.
NOT_NULL_TABLES = (CALLS, MOVEMENTS, RESERVATIONS)

# Maximum length of each text column, in characters.
TEXT_LIMITS = {
    VESSELS: {"vessel_name": 100, "vessel_type": 50, "flag_country": 50},
    YARD_BLOCKS: {"block_code": 10},
    CONTAINERS: {
        "container_number": 11,
        "iso_type_code": 4,
        "status": 20,
        "current_block": 10,
    },
    EVENTS: {
        "container_number": 11,
        "from_position": 50,
        "to_position": 50,
        "operator": 100,
    },
    RESERVATIONS: {"block_code": 10, "reason": 255, "operator": 100},
}

# Maximum text lengths for ports and terminals, which are only checked at load time.
SITE_TEXT_LIMITS = {
    PORTS: {
        "port_code": 10,
        "port_name": 100,
        "country_code": 2,
        "country_name": 100,
        "region": 50,
        "continent": 50,
        "un_locode": 10,
        "port_type": 50,
    },
    TERMINALS: {"terminal_code": 20, "terminal_name": 100, "terminal_type": 30},
}

# Parent table by foreign key column. ``date_key`` references the calendar, and any other key the lookup table.
PARENT_TABLES = {
    table.id_column: table for table in (PORTS, TERMINALS, VESSELS, CALLS, CONTAINERS)
}


def foreign_keys(table: Table) -> list[str]:
    """Return the foreign key columns of ``table``."""
    return [
        name
        for name in table.columns[table.key_length :]
        if name.endswith("_key") or name in PARENT_TABLES
    ]


def check_violation_conditions(table: Table) -> dict[str, str]:
    """Return SQL predicates, keyed by column, that match rows violating a CHECK constraint."""
    return {
        column: f"NOT ({condition})"
        for column, condition in CHECKS.get(table, {}).items()
    }


def length_violation_conditions(table: Table) -> dict[str, str]:
    """Return SQL predicates, keyed by column, that match values exceeding the maximum length."""
    limits = (TEXT_LIMITS | SITE_TEXT_LIMITS).get(table, {})
    return {column: f"length({column}) > {limit}" for column, limit in limits.items()}
