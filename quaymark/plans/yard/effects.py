"""Derive container master updates and event log entries from accepted requests.

The result of applying a container's requests sequentially depends on only four of them: the first gate-in sets a new
container's attributes, the last gate-in its port and terminal, the last move its position and the last request its
status. A simple, order-independent aggregation finds these, so Spark can merge partial results, even across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from quaymark.functions.containers import (
    MASTER_POSITION,
    REQUESTED_POSITION,
    encode_position,
    status_after,
)
from quaymark.model.tables import CONTAINERS, EVENTS
from quaymark.model.vocabulary import EVENT, GATE_IN, MOVE
from quaymark.operators.frames import alias_columns, summarise, union_all
from quaymark.operators.ordered import OrderedGroups
from quaymark.sources.scratch import Scratch

LOG_ENTRY_COLUMNS = ["request_id", *EVENTS.columns[1:]]

_LOGGED_TYPE = f"CASE endpoint WHEN '{GATE_IN}' THEN 'gate-in' WHEN '{MOVE}' THEN 'shift' ELSE event_type END"

# Master columns that are set only by a container's first gate-in.
_REGISTRATION = {
    "iso_type_code": "iso_type_code",
    "size_feet": "size_feet",
    "carrier_key": "carrier_key",
    "is_hazardous": "coalesce(is_hazardous, false)",
    "is_reefer": "coalesce(is_reefer, false)",
    "cargo_value_usd": "coalesce(cargo_value_usd, 0)",
    "created_at": "received_at",
}


def build_request_effects(accepted_df: DataFrame) -> DataFrame:
    """Convert each accepted request to an effect (a container change record) for ``combine_effects``."""
    registration_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in _REGISTRATION.items()
    )
    position_fields = ", ".join(
        f"{source} AS {target}"
        for source, target in zip(REQUESTED_POSITION, MASTER_POSITION, strict=True)
    )
    effect_exprs = {
        "first_gate_in": f"if(endpoint = '{GATE_IN}', struct(request_id, {registration_fields}), NULL)",
        "last_gate_in": f"if(endpoint = '{GATE_IN}', struct(request_id, port_key, terminal_key), NULL)",
        "last_move": f"if(endpoint = '{MOVE}', struct(request_id, {position_fields}), NULL)",
        "last_request": struct(
            "request_id", status_after(_LOGGED_TYPE).alias("status")
        ),
        "requests_applied": "1L",
    }
    return accepted_df.select("container_number", *alias_columns(effect_exprs))


def combine_effects(effects_df: DataFrame) -> DataFrame:
    """Aggregate effects to one row per container. The result can be combined again with further effects."""
    return summarise(
        effects_df,
        ["container_number"],
        first_gate_in="min(first_gate_in)",
        last_gate_in="max(last_gate_in)",
        last_move="max(last_move)",
        last_request="max(last_request)",
        requests_applied="sum(requests_applied)",
    )


def apply_effects(
    master_df: DataFrame, effects_df: DataFrame, *, changed_only: bool = False
) -> DataFrame:
    """Upsert combined effects into the master and cast to its schema. ``changed_only`` omits unaffected containers."""
    merge_exprs = {
        **{name: f"coalesce({name}, first_gate_in.{name})" for name in _REGISTRATION},
        **{
            name: f"coalesce(last_gate_in.{name}, {name})"
            for name in ("port_key", "terminal_key")
        },
        **{name: f"coalesce(last_move.{name}, {name})" for name in MASTER_POSITION},
        "status": "coalesce(last_request.status, status)",
    }
    return effects_df.join(
        master_df, "container_number", "left" if changed_only else "full"
    ).selectExpr(
        *(
            f"cast({merge_exprs.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in CONTAINERS.types.items()
        )
    )


def log_entries(
    accepted_df: DataFrame, scratch: Scratch, *logged_move_dfs: DataFrame
) -> DataFrame:
    """Build a log entry for each validated, accepted request. A move starts where the container's previous move ended.

    The previous move may come from ``logged_move_dfs``, which have a container number, request id and ``to_position``.
    """
    moves_df = accepted_df.filter(f"endpoint = '{MOVE}'").select(
        "request_id",
        "endpoint",
        "container_number",
        "port_call_id",
        "operator",
        "received_at",
        "stored_position",
        encode_position(*REQUESTED_POSITION).alias("to_position"),
    )
    histories = OrderedGroups.of(
        union_all([moves_df, *logged_move_dfs]),
        ["container_number"],
        ["request_id"],
        scratch=scratch,
    )
    moves_with_previous_df = histories.with_previous(
        "previous", "to_position"
    ).rows.filter("endpoint IS NOT NULL")
    common_columns = (
        "request_id",
        "endpoint",
        "container_number",
        "operator",
        "received_at AS created_at",
    )
    event_timestamp_expr = "received_at AS event_timestamp"
    entry_dfs = [
        accepted_df.filter(f"endpoint = '{GATE_IN}'").selectExpr(
            *common_columns, event_timestamp_expr, "'gate-in' AS event_type"
        ),
        moves_with_previous_df.selectExpr(
            *common_columns,
            event_timestamp_expr,
            "'shift' AS event_type",
            "port_call_id",
            "coalesce(previous.to_position, stored_position) AS from_position",
            "to_position",
        ),
        accepted_df.filter(f"endpoint = '{EVENT}'").selectExpr(
            *common_columns,
            "event_timestamp",
            "event_type",
            "port_call_id",
            "from_position",
            "to_position",
        ),
    ]
    return union_all(entry_dfs).select(*LOG_ENTRY_COLUMNS, "endpoint")
