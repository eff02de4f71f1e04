"""Alerts for delayed vessels that exceed the turnaround threshold, shared by the batch and streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.model.tables import CALLS, PORTS, VESSELS
from quaymark.operators.joins import lookup_join, join_dimensions
from quaymark.sources.warehouse import Warehouse

THRESHOLD_HOURS = 72


def build_overdue_condition(threshold_hours: int) -> str:
    """Build the SQL predicate for port calls that trigger an alert."""
    return f"is_delayed = 1 AND turnaround_hours > {threshold_hours}"


def build_alerts(
    warehouse: Warehouse, overdue_calls: DataFrame, threshold_hours: int
) -> DataFrame:
    """Build one alert per overdue call. An unmatched port or vessel gets a null name but never suppresses the alert."""
    vessels = warehouse.table(VESSELS).select("vessel_key", "vessel_name")
    with_vessel = lookup_join(
        overdue_calls, vessels, "vessel_key", "left", row_id="port_call_id"
    )
    return join_dimensions(
        with_vessel, warehouse.table(PORTS).select("port_key", "port_name"), how="left"
    ).selectExpr(
        "port_call_id",
        "port_name",
        "vessel_name",
        "terminal_key",
        "arrival_datetime",
        "turnaround_hours",
        f"cast(turnaround_hours - {threshold_hours} AS {CALLS.types['turnaround_hours']}) AS hours_over",
    )
