"""Explicit schemas for the warehouse, the yard tables and the input feeds. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table's name and schema, as an ordered mapping of column names to Spark SQL types.

    The first ``key_length`` columns form the primary key. ``measures`` default to 0 when an input file omits them.
    Loaded files are sorted by ``file_order``, so filters on those columns can skip Parquet pages.
    """

    name: str
    types: Mapping[str, str] = field(compare=False, repr=False)
    key_length: int = field(default=1, repr=False)
    measures: tuple[str, ...] = field(default=(), repr=False)
    file_order: tuple[str, ...] = field(default=(), repr=False)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_length]

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def text_columns(self) -> list[str]:
        return [
            column for column, data_type in self.types.items() if data_type == "string"
        ]


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"`{column}` {data_type}" for column, data_type in column_types.items()
    )


PORTS = Table(
    "dim_port",
    {
        "port_key": "bigint",
        "port_code": "string",
        "port_name": "string",
        "country_code": "string",
        "country_name": "string",
        "region": "string",
        "continent": "string",
        "un_locode": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "port_type": "string",
        "annual_capacity_teu": "int",
    },
)

TERMINALS = Table(
    "dim_terminal",
    {
        "terminal_key": "bigint",
        "port_key": "bigint",
        "terminal_code": "string",
        "terminal_name": "string",
        "terminal_type": "string",
        "berths": "smallint",
        "max_draft_m": "decimal(5,2)",
        "crane_count": "smallint",
        "annual_capacity_teu": "int",
    },
)

LOOKUP = Table(
    "dim_lookup",
    {
        "dimension": "string",
        "member_key": "bigint",
        "member_code": "string",
        "member_name": "string",
        "alliance": "string",
        "hq_country": "string",
        "trade_lane": "string",
        "origin_region": "string",
        "destination_region": "string",
        "avg_transit_days": "smallint",
        "cargo_category": "string",
        "region": "string",
        "freight_responsibility": "string",
        "holiday_month": "smallint",
        "holiday_day": "smallint",
        "holiday_weekday": "smallint",
        "holiday_nth": "smallint",
    },
    key_length=2,
)

# The small dimensions that share the lookup table, and the columns that each one populates.
LOOKUP_ATTRIBUTES = {
    "carrier": ("alliance", "hq_country"),
    "route": ("trade_lane", "origin_region", "destination_region", "avg_transit_days"),
    "cargo_type": ("cargo_category",),
    "country": ("region",),
    "incoterm": ("freight_responsibility",),
    "ship_size_class": (),
    "direction": (),
    "holiday": ("holiday_month", "holiday_day", "holiday_weekday", "holiday_nth"),
}

# Optional descriptive columns of a small dimension that is delivered as a separate file. No report depends on them.
LOOKUP_DETAILS = {
    "cargo_type": {"unit": "string", "is_hazmat_capable": "boolean"},
    "country": {"continent": "string"},
    "incoterm": {"risk_transfer": "string", "insurance_responsibility": "string"},
    "ship_size_class": {
        "class_name": "string",
        "min_teu": "int",
        "max_teu": "int",
        "min_dwt": "int",
        "max_dwt": "int",
        "description": "string",
    },
    "direction": {"description": "string"},
}

VESSELS = Table(
    "dim_vessel",
    {
        "vessel_key": "bigint",
        "imo_number": "bigint",
        "vessel_name": "string",
        "vessel_type": "string",
        "flag_country": "string",
        "built_year": "smallint",
        "gross_tonnage": "int",
        "deadweight_tonnes": "int",
        "teu_capacity": "int",
        "loa_meters": "smallint",
        "ship_size_class_key": "bigint",
    },
)

CALLS = Table(
    "fact_port_calls",
    {
        "port_call_id": "bigint",
        "date_key": "int",
        "port_key": "bigint",
        "terminal_key": "bigint",
        "vessel_key": "bigint",
        "carrier_key": "bigint",
        "ship_size_class_key": "bigint",
        "route_key": "bigint",
        "arrival_datetime": "timestamp_ntz",
        "berth_datetime": "timestamp_ntz",
        "departure_datetime": "timestamp_ntz",
        "berth_waiting_hours": "decimal(8,2)",
        "at_berth_hours": "decimal(8,2)",
        "turnaround_hours": "decimal(8,2)",
        "crane_moves_total": "int",
        "is_delayed": "smallint",
        "delay_hours": "decimal(8,2)",
        "year": "smallint",
        "month": "smallint",
    },
    measures=(
        "berth_waiting_hours",
        "at_berth_hours",
        "turnaround_hours",
        "crane_moves_total",
        "is_delayed",
        "delay_hours",
    ),
    file_order=("date_key", "port_key"),
)

MOVEMENTS = Table(
    "fact_cargo_movements",
    {
        "cargo_movement_id": "bigint",
        "port_call_id": "bigint",
        "date_key": "int",
        "port_key": "bigint",
        "terminal_key": "bigint",
        "vessel_key": "bigint",
        "carrier_key": "bigint",
        "cargo_type_key": "bigint",
        "direction_key": "bigint",
        "country_key": "bigint",
        "route_key": "bigint",
        "incoterm_key": "bigint",
        "ship_size_class_key": "bigint",
        "teu_count": "int",
        "weight_tonnes": "decimal(12,2)",
        "unit_count": "int",
        "cargo_value_usd": "decimal(15,2)",
        "is_hazardous": "smallint",
    },
    measures=(
        "teu_count",
        "weight_tonnes",
        "unit_count",
        "cargo_value_usd",
        "is_hazardous",
    ),
    file_order=("date_key", "port_key"),
)

YARD_BLOCKS = Table(
    "ops_yard_block",
    {
        "yard_block_id": "bigint",
        "port_key": "bigint",
        "terminal_key": "bigint",
        "block_code": "string",
        "row_count": "smallint",
        "bay_count": "smallint",
        "tier_count": "smallint",
        "block_type": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
    },
)

CONTAINERS = Table(
    "ops_container",
    {
        "container_number": "string",
        "iso_type_code": "string",
        "size_feet": "smallint",
        "status": "string",
        "current_block": "string",
        "current_row": "smallint",
        "current_bay": "smallint",
        "current_tier": "smallint",
        "port_key": "bigint",
        "terminal_key": "bigint",
        "vessel_key": "bigint",
        "carrier_key": "bigint",
        "is_hazardous": "boolean",
        "is_reefer": "boolean",
        "cargo_value_usd": "decimal(15,2)",
        "created_at": "timestamp",
    },
    file_order=("container_number",),
)

EVENTS = Table(
    "ops_container_event",
    {
        "event_id": "bigint",
        "container_number": "string",
        "port_call_id": "bigint",
        "event_type": "string",
        "from_position": "string",
        "to_position": "string",
        "operator": "string",
        "event_timestamp": "timestamp",
        "created_at": "timestamp",
    },
    file_order=("container_number", "event_id"),
)

RESERVATIONS = Table(
    "ops_maintenance_block",
    {
        "maintenance_id": "bigint",
        "block_code": "string",
        "terminal_key": "bigint",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "reason": "string",
        "operator": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
    },
)

REQUESTS = Table(
    "container_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "endpoint": "string",
        "container_number": "string",
        "operator": "string",
        "iso_type_code": "string",
        "size_feet": "int",
        "port_key": "bigint",
        "terminal_key": "bigint",
        "carrier_key": "bigint",
        "is_hazardous": "boolean",
        "is_reefer": "boolean",
        "cargo_value_usd": "decimal(15,2)",
        "to_block": "string",
        "to_row": "int",
        "to_bay": "int",
        "to_tier": "int",
        "event_type": "string",
        "from_position": "string",
        "to_position": "string",
        "event_timestamp": "timestamp",
        "port_call_id": "bigint",
    },
)

CALL_UPDATES = Table(
    "port_call_updates",
    {
        "update_id": "bigint",
        "port_call_id": "bigint",
        "received_at": "timestamp",
        "berth_datetime": "timestamp_ntz",
        "departure_datetime": "timestamp_ntz",
        "crane_moves_total": "int",
        "is_delayed": "smallint",
        "delay_hours": "decimal(8,2)",
    },
)

RESERVATION_CHANGES = Table(
    "maintenance_changes",
    {
        "change_id": "bigint",
        "maintenance_id": "bigint",
        "received_at": "timestamp",
        "change_type": "string",
        "new_end_time": "timestamp",
    },
)

DELIVERY_LINES = Table(
    "csv_lines",
    {
        "delivery_id": "bigint",
        "file_stem": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    key_length=3,
)

DIMENSIONS = (PORTS, TERMINALS, LOOKUP, VESSELS)
FACTS = (CALLS, MOVEMENTS)
YARD_TABLES = (YARD_BLOCKS, CONTAINERS, EVENTS, RESERVATIONS)
FEEDS = (REQUESTS, CALL_UPDATES, RESERVATION_CHANGES)
ALL_TABLES = (*DIMENSIONS, *FACTS, *YARD_TABLES, *FEEDS, DELIVERY_LINES)

# Tables with at-least-once delivery: rows with the same id are exact duplicates and count as one.
TABLES_WITH_DUPLICATES = (CALLS, MOVEMENTS, EVENTS, RESERVATIONS, *FEEDS)
