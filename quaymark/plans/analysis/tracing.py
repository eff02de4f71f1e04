"""Trace each cargo movement to the vessel, carrier and terminal that handled it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.functions.conditions import case_when
from quaymark.model.tables import CALLS, MOVEMENTS, PORTS, TERMINALS, VESSELS
from quaymark.operators.joins import join_dimensions
from quaymark.sources.warehouse import Warehouse

_MOVEMENT_DIMENSIONS = ("route", "direction", "cargo_type")

# References in the order they are checked, each mapped to a joined column that is null if the lookup fails.
_LINKS = {
    "call": "arrival_datetime",
    **{
        link: f"{link}_name"
        for link in ("port", "terminal", "vessel", "carrier", *_MOVEMENT_DIMENSIONS)
    },
}


def trace_cargo(warehouse: Warehouse, port_call_id: int | None = None) -> DataFrame:
    """Return one row per movement, enriched with dimension names and optionally filtered to one call.

    Port, terminal, vessel and carrier come from the call, not the movement's denormalised keys. Unmatched movements
    are kept: an unresolved reference yields a null, and ``broken_link`` names the first such reference.
    """
    call_filter = "true" if port_call_id is None else f"port_call_id = {port_call_id:d}"
    call_columns = (
        "arrival_datetime",
        "port_key",
        "terminal_key",
        "vessel_key",
        "carrier_key",
    )
    vessels = warehouse.table(VESSELS).select("vessel_key", "vessel_name")
    calls = warehouse.distinct_joined(
        CALLS, *call_columns, to=vessels, how="left", where=call_filter
    )
    call_details = calls.select("port_call_id", *call_columns, "vessel_name")
    movement_columns = (
        "port_call_id",
        *(f"{dimension}_key" for dimension in _MOVEMENT_DIMENSIONS),
        *MOVEMENTS.measures,
    )
    broken_link = case_when(
        {link: f"{column} IS NULL" for link, column in _LINKS.items()}
    ).alias("broken_link")
    return join_dimensions(
        warehouse.distinct_joined(
            MOVEMENTS, *movement_columns, to=call_details, how="left", where=call_filter
        ),
        warehouse.table(PORTS).select("port_key", "port_name"),
        warehouse.table(TERMINALS).select("terminal_key", "terminal_name"),
        *(
            warehouse.members(dimension)
            for dimension in ("carrier", *_MOVEMENT_DIMENSIONS)
        ),
        how="left",
    ).select(
        "cargo_movement_id",
        "port_call_id",
        *_LINKS.values(),
        *MOVEMENTS.measures,
        broken_link,
    )
