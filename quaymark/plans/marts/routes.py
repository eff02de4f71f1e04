"""Trade route and cargo flow marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quaymark.functions.exact import as_decimal, percent
from quaymark.model.tables import LOOKUP_ATTRIBUTES, PORTS
from quaymark.operators.frames import summarise, zero_nulls
from quaymark.operators.joins import join_dimensions
from quaymark.plans.marts.cargo import FLOW_QUARTER, ROUTE_QUARTER, aggregate_by_grain
from quaymark.plans.marts.figures import aggregate_call_metrics
from quaymark.sources.warehouse import Warehouse

# Aggregations that roll cargo flow metrics up to a coarser grain.
FLOW_TOTALS = {
    "movement_count": "sum(movement_count)",
    "total_teu": "sum(total_teu)",
    "total_weight_tonnes": "cast(sum(total_weight_tonnes) AS decimal(22,2))",
    "total_cargo_value_usd": "cast(sum(unrounded_value_usd) AS decimal(25,2))",
    "hazardous_movement_count": "sum(hazardous_movements)",
}


def aggregate_cargo_flows(warehouse: Warehouse) -> DataFrame:
    """Return cargo totals per known port, route, direction, cargo type and quarter, with dimension attributes.

    Movements are aggregated by their numeric keys first, so the dimensions are joined to a small result.
    """
    return join_dimensions(
        aggregate_by_grain(warehouse, FLOW_QUARTER),
        warehouse.table(PORTS).select("port_key", "port_name", "country_name"),
        *(
            warehouse.members(dimension)
            for dimension in ("route", "direction", "cargo_type")
        ),
    )


def cargo_by_route_and_direction(warehouse: Warehouse) -> DataFrame:
    """Aggregate quarterly cargo by port, route, direction and cargo type names, with value in whole dollars."""
    name_columns = [
        "port_name",
        "country_name",
        "route_name",
        "trade_lane",
        "direction_name",
        "cargo_type_name",
    ]
    totals = summarise(
        aggregate_cargo_flows(warehouse),
        [*name_columns, "cargo_category", "year", "quarter"],
        **FLOW_TOTALS,
    )
    return totals.withColumn(
        "total_cargo_value_usd", col("total_cargo_value_usd").cast("decimal(25,0)")
    )


def route_analysis(warehouse: Warehouse, *, legacy_quarters: bool = False) -> DataFrame:
    """Return cargo per route, port, direction and quarter, with waiting times for the route's calls at the port.

    The congestion index is the mean waiting time as a percentage of transit time. ``legacy_quarters`` reproduces
    older reports, which assigned calls in March, June, September and December to the following quarter.
    """
    join_keys = ["route_key", "port_key", "year", "quarter"]
    calls = warehouse.calls()
    if legacy_quarters:
        calls = calls.withColumn("quarter", expr("int(month div 3) + 1"))
    flows = aggregate_by_grain(warehouse, ROUTE_QUARTER).join(
        aggregate_call_metrics(calls, join_keys), join_keys, "left"
    )
    return join_dimensions(
        zero_nulls(
            flows, "avg_waiting_hours", "avg_turnaround_hours", "delay_flags_pct"
        ),
        warehouse.members("route"),
        warehouse.members("direction"),
        warehouse.table(PORTS).select("port_key", "port_name"),
    ).select(
        "route_key",
        "port_key",
        "direction_key",
        "route_name",
        *LOOKUP_ATTRIBUTES["route"],
        "port_name",
        "direction_name",
        "year",
        "quarter",
        "movement_count",
        "total_teu",
        "total_weight_tonnes",
        col("total_cargo_value_usd").alias("total_value_usd"),
        "avg_waiting_hours",
        "avg_turnaround_hours",
        col("delay_flags_pct").alias("delay_rate_pct"),
        percent(as_decimal("avg_waiting_hours"), "24 * avg_transit_days", 2).alias(
            "congestion_index_pct"
        ),
    )
