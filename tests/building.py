"""Factories for valid synthetic rows of every table. Tests override only the fields they care about."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quaymark.model.tables import (
    ALL_TABLES,
    LOOKUP,
    LOOKUP_ATTRIBUTES,
    PORTS,
    TERMINALS,
    VESSELS,
    Table,
)

BOX, OTHER_BOX = "TESU0000001", "TESU0000002"

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def yard_timestamp(hours: float) -> datetime:
    """Return a UTC yard timestamp, ``hours`` after midnight on 2024-10-01."""
    return datetime(2024, 10, 1, tzinfo=UTC) + timedelta(hours=hours)


def quay_local_time(hours: float) -> datetime:
    """Return a naive local time at the quay, ``hours`` after midnight on 2023-03-15."""
    return datetime(2023, 3, 15) + timedelta(hours=hours)


def make_port(key: int, **overrides) -> dict:
    geography = {
        "country_code": "XX",
        "country_name": "Testland",
        "region": "North",
        "continent": "Atlantis",
    }
    site = {
        "un_locode": "XX TST",
        "latitude": "1.5",
        "longitude": "-2.25",
        "port_type": "Hub",
    }
    identifiers = {"port_key": key, "port_code": f"P{key}", "port_name": f"Port {key}"}
    return {
        **identifiers,
        **geography,
        **site,
        "annual_capacity_teu": 1000,
        **overrides,
    }


def make_terminal(key: int, **overrides) -> dict:
    identifiers = {
        "terminal_key": key,
        "port_key": 1,
        "terminal_code": f"T{key}",
        "terminal_name": f"Terminal {key}",
    }
    facilities = {
        "terminal_type": "Container",
        "berths": 2,
        "max_draft_m": 12,
        "crane_count": 2,
        "annual_capacity_teu": 500,
    }
    return {**identifiers, **facilities, **overrides}


def make_member(dimension: str, key: int, **overrides) -> dict:
    identifiers = {"member_code": f"M{key}", "member_name": f"{dimension} {key}"}
    return {"dimension": dimension, "member_key": key, **identifiers, **overrides}


def make_vessel(key: int, **overrides) -> dict:
    identifiers = {
        "vessel_key": key,
        "imo_number": key,
        "vessel_name": f"Ship {key}",
        "vessel_type": "Container Ship",
    }
    size = {
        "gross_tonnage": 900,
        "deadweight_tonnes": 1000,
        "teu_capacity": 100,
        "loa_meters": 90,
    }
    return {
        **identifiers,
        "flag_country": "Testland",
        "built_year": 2010,
        **size,
        "ship_size_class_key": 1,
        **overrides,
    }


def call(row_id: int, **overrides) -> dict:
    foreign_keys = {
        f"{dimension}_key": 1
        for dimension in "port terminal vessel carrier ship_size_class route".split()
    }
    times = {
        "arrival_datetime": quay_local_time(0),
        "berth_datetime": quay_local_time(2),
        "departure_datetime": quay_local_time(12),
    }
    durations = {"berth_waiting_hours": 2, "at_berth_hours": 10, "turnaround_hours": 12}
    details = {
        "crane_moves_total": 100,
        "is_delayed": 0,
        "delay_hours": 0,
        "year": 2023,
        "month": 3,
    }
    return {
        "port_call_id": row_id,
        "date_key": 20230315,
        **foreign_keys,
        **times,
        **durations,
        **details,
        **overrides,
    }


def movement(row_id: int, **overrides) -> dict:
    dimensions = "port terminal vessel carrier cargo_type direction country route incoterm ship_size_class".split()
    ids = {"cargo_movement_id": row_id, "port_call_id": 1, "date_key": 20230315}
    measures = {
        "teu_count": 10,
        "weight_tonnes": 120,
        "unit_count": 10,
        "cargo_value_usd": 5000,
        "is_hazardous": 0,
    }
    return {
        **ids,
        **{f"{dimension}_key": 1 for dimension in dimensions},
        **measures,
        **overrides,
    }


def block(row_id: int, **overrides) -> dict:
    identifiers = {
        "yard_block_id": row_id,
        "port_key": 1,
        "terminal_key": 1,
        "block_code": f"A{row_id}",
    }
    grid = {"row_count": 2, "bay_count": 2, "tier_count": 2}
    return {
        **identifiers,
        **grid,
        "block_type": "import",
        "is_active": True,
        "created_at": yard_timestamp(0),
        **overrides,
    }


def container(
    container_no: str, position: tuple = (None, None, None, None), **overrides
) -> dict:
    attributes = {
        "container_number": container_no,
        "iso_type_code": "22G1",
        "size_feet": 20,
        "status": "in-yard",
    }
    location = dict(
        zip(
            ("current_block", "current_row", "current_bay", "current_tier"),
            position,
            strict=True,
        )
    )
    cargo = {
        "is_hazardous": False,
        "is_reefer": False,
        "cargo_value_usd": 100,
        "created_at": yard_timestamp(0),
    }
    return {
        **attributes,
        **location,
        "port_key": 1,
        "terminal_key": 1,
        "carrier_key": 1,
        **cargo,
        **overrides,
    }


def event(row_id: int, event_type: str, **overrides) -> dict:
    attributes = {
        "event_id": row_id,
        "container_number": BOX,
        "event_type": event_type,
        "operator": "tester",
    }
    return {
        **attributes,
        "event_timestamp": yard_timestamp(row_id),
        "created_at": yard_timestamp(row_id),
        **overrides,
    }


def reservation(row_id: int, **overrides) -> dict:
    window = {
        "maintenance_id": row_id,
        "block_code": "A1",
        "terminal_key": 1,
        "start_time": yard_timestamp(0),
        "end_time": yard_timestamp(10),
    }
    return {
        **window,
        "reason": "paving",
        "operator": "tester",
        "is_active": True,
        "created_at": yard_timestamp(0),
        **overrides,
    }


def request(row_id: int, endpoint_name: str, **overrides) -> dict:
    fields_by_endpoint = {
        "container": {
            "iso_type_code": "45R1",
            "size_feet": 45,
            "port_key": 1,
            "terminal_key": 1,
            "carrier_key": 1,
        },
        "position": {"to_block": "A1", "to_row": 1, "to_bay": 1, "to_tier": 1},
        "event": {"event_type": "gate-out", "event_timestamp": yard_timestamp(0)},
    }
    common = {
        "request_id": row_id,
        "received_at": yard_timestamp(row_id),
        "endpoint": endpoint_name,
        "container_number": BOX,
    }
    return {
        **common,
        "operator": "tester",
        **fields_by_endpoint[endpoint_name],
        **overrides,
    }


def call_update(row_id: int, **overrides) -> dict:
    return {
        "update_id": row_id,
        "port_call_id": 1,
        "received_at": yard_timestamp(row_id),
        **overrides,
    }


def reservation_change(row_id: int, change_type: str | None, **overrides) -> dict:
    return {
        "change_id": row_id,
        "maintenance_id": 1,
        "received_at": yard_timestamp(row_id),
        "change_type": change_type,
        **overrides,
    }


def to_csv_lines(rows: Sequence[dict]) -> list[str]:
    """Return a CSV header and one line per row. Values must not require quoting."""
    lines = (
        ",".join("" if value is None else str(value) for value in row.values())
        for row in rows
    )
    return [",".join(rows[0]), *lines]


def make_delivery_lines(
    delivery_id: int, table: Table, lines: Sequence[str], first_line: int = 1
) -> list[dict]:
    return [
        {
            "delivery_id": delivery_id,
            "file_stem": table.name,
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, first_line)
    ]


def make_default_dimensions() -> dict[Table, list[dict]]:
    members = [
        make_member(dimension, 1)
        for dimension in LOOKUP_ATTRIBUTES
        if dimension != "holiday"
    ]
    return {
        PORTS: [make_port(1)],
        TERMINALS: [make_terminal(1)],
        VESSELS: [make_vessel(1)],
        LOOKUP: members,
    }


def write_tables(
    output_dir: Path, rows_by_table: Mapping[Table, Sequence[dict]]
) -> str:
    tables = {**make_default_dimensions(), **rows_by_table}
    for table in ALL_TABLES:
        write_parquet(
            output_dir / f"{table.name}.parquet", table, tables.get(table, [])
        )
    return str(output_dir)


def write_parquet(path: Path, table: Table, rows: Sequence[dict]) -> None:
    assert all(row.keys() <= table.types.keys() for row in rows)
    columns = {}
    for name, data_type in table.types.items():
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            decimal_type = pa.decimal128(
                *map(
                    int, data_type.removeprefix("decimal(").removesuffix(")").split(",")
                )
            )
            columns[name] = pa.array(
                [None if value is None else Decimal(str(value)) for value in values],
                decimal_type,
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
