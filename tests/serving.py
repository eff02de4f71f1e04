"""Row-by-row reference implementation of the yard service, used to verify the set-based jobs."""

from __future__ import annotations

from decimal import Decimal

from quaymark.model.tables import CALLS, CONTAINERS, LOOKUP, PORTS, REQUESTS, TERMINALS
from quaymark.model.vocabulary import STATUS_AFTER_EVENT

_POSITION_FIELDS = ("block", "row", "bay", "tier")


def process_requests_sequentially(tables: dict) -> tuple[list[tuple], list[tuple]]:
    """Return the final container master rows and the event log (request ID, event type, from and to positions)."""
    containers = {row["container_number"]: dict(row) for row in tables[CONTAINERS]}
    event_log = []
    for request_id, raw_request in sorted(
        {row["request_id"]: row for row in tables[REQUESTS]}.items()
    ):
        request = {name: raw_request.get(name) for name in REQUESTS.columns}
        container_number = (request["container_number"] or "").upper()
        if len(container_number) != 11 or not _is_valid(request, tables):
            continue
        if request["endpoint"] == "container":
            record = containers.setdefault(
                container_number, _new_container(container_number, request)
            )
            record.update(
                port_key=request["port_key"], terminal_key=request["terminal_key"]
            )
            event = ("gate-in", None, None)
        elif container_number not in containers:
            continue
        elif request["endpoint"] == "position":
            from_position = _format_position(containers[container_number])
            containers[container_number].update(
                {
                    f"current_{field}": request[f"to_{field}"]
                    for field in _POSITION_FIELDS
                }
            )
            event = (
                "shift",
                from_position,
                _format_position(containers[container_number]),
            )
        else:
            event = (
                request["event_type"],
                request["from_position"],
                request["to_position"],
            )
        containers[container_number]["status"] = STATUS_AFTER_EVENT[event[0]]
        event_log.append((request_id, *event))
    return [
        tuple(containers[container_number].get(name) for name in CONTAINERS.columns)
        for container_number in sorted(containers)
    ], event_log


def _is_valid(request: dict, tables: dict) -> bool:
    def field_length(name: str) -> int:
        return len(request[name] or "")

    def key_exists(table) -> bool:
        return any(
            row[table.id_column] == request[table.id_column] for row in tables[table]
        )

    carrier_keys = {
        row["member_key"] for row in tables[LOOKUP] if row["dimension"] == "carrier"
    }
    is_call_valid = request["port_call_id"] is None or key_exists(CALLS)
    checks_by_endpoint = {
        "container": [
            field_length("iso_type_code") == 4,
            request["size_feet"] in (20, 40, 45, 48),
            Decimal(request["cargo_value_usd"] or 0) >= 0,
            key_exists(PORTS)
            and key_exists(TERMINALS)
            and request["carrier_key"] in carrier_keys,
        ],
        "position": [
            1 <= field_length("to_block") <= 10,
            all(
                1 <= (request[f"to_{field}"] or 0) <= 32767
                for field in _POSITION_FIELDS[1:]
            ),
            is_call_valid,
        ],
        "event": [
            request["event_type"] in STATUS_AFTER_EVENT
            and request["event_timestamp"] is not None,
            field_length("from_position") <= 50 and field_length("to_position") <= 50,
            is_call_valid,
        ],
    }
    return 1 <= field_length("operator") <= 100 and all(
        checks_by_endpoint.get(request["endpoint"], [False])
    )


def _new_container(container_number: str, request: dict) -> dict:
    return {
        "container_number": container_number,
        **{
            name: request[name]
            for name in ("iso_type_code", "size_feet", "carrier_key")
        },
        **{name: bool(request[name]) for name in ("is_hazardous", "is_reefer")},
        "cargo_value_usd": Decimal(request["cargo_value_usd"] or 0),
        "created_at": request["received_at"],
    }


def _format_position(record: dict) -> str | None:
    parts = [record.get(f"current_{field}") for field in _POSITION_FIELDS]
    return None if None in parts or not parts[0] else ":".join(map(str, parts))
