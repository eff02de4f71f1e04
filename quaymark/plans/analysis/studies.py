"""Analyses computed from the fact tables because no mart has the required grain."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.functions.conditions import case_when
from quaymark.functions.percentiles import percentile_aggregates
from quaymark.model.tables import PORTS
from quaymark.model.vocabulary import DIRECTION_KEYS
from quaymark.operators.frames import alias_columns, summarise, union_all, zero_nulls
from quaymark.operators.joins import join_dimensions
from quaymark.plans.marts.figures import DELAYED_CALLS
from quaymark.plans.staging.calendar import date_dimension
from quaymark.sources.warehouse import Warehouse

_DAY_TYPES = {
    "holiday": "is_public_holiday = 1",
    "weekend": "is_weekend = 1",
    "workday": "true",
}


def compute_day_type_effect(warehouse: Warehouse) -> DataFrame:
    """Compute unrounded efficiency metrics and daily TEU per port on holidays, weekends and working days."""
    keys = ["port_key", "day_type"]
    days = date_dimension(warehouse).select(
        "date_key", case_when(_DAY_TYPES).alias("day_type")
    )
    calls = summarise(
        join_dimensions(warehouse.calls(), days),
        keys,
        total_calls="count(*)",
        delay_rate_pct=f"100 * {DELAYED_CALLS} / count(*)",
        avg_waiting_hours="double(sum(berth_waiting_hours)) / nullif(count(berth_waiting_hours), 0)",
        avg_turnaround_hours="double(sum(turnaround_hours)) / nullif(count(turnaround_hours), 0)",
    )
    cargo = summarise(
        join_dimensions(warehouse.dated_movements(), days), keys, teu="sum(teu_count)"
    )
    ports = warehouse.table(PORTS)
    spine = join_dimensions(
        union_all(
            ports.selectExpr("port_key", f"'{day_type}' AS day_type")
            for day_type in _DAY_TYPES
        ),
        summarise(days, ["day_type"], day_count="int(count(*))"),
    )
    return zero_nulls(
        spine.join(calls, keys, "left").join(cargo, keys, "left"), "total_calls", "teu"
    ).selectExpr(
        *keys,
        "day_count",
        "total_calls",
        "delay_rate_pct",
        "avg_waiting_hours",
        "avg_turnaround_hours",
        "teu / day_count AS teu_per_day",
    )


def compute_partner_trade(warehouse: Warehouse) -> DataFrame:
    """Compute annual trade value by partner country and freight responsibility (buyer or seller)."""
    metrics = {
        "total_value_usd": "sum(cargo_value_usd)",
        "import_value_usd": f"sum(cargo_value_usd) FILTER (WHERE direction_key = {DIRECTION_KEYS['import']})",
        "export_value_usd": f"sum(cargo_value_usd) FILTER (WHERE direction_key = {DIRECTION_KEYS['export']})",
    }
    trade = summarise(
        join_dimensions(warehouse.dated_movements(), warehouse.members("incoterm")),
        ["country_key", "freight_responsibility", "year"],
        movement_count="count(*)",
        **metrics,
    )
    return join_dimensions(
        zero_nulls(trade, *metrics), warehouse.members("country")
    ).select(
        "country_key",
        "country_name",
        "region",
        "freight_responsibility",
        "year",
        "movement_count",
        *metrics,
    )


def compute_turnaround_percentiles(warehouse: Warehouse) -> DataFrame:
    """Compute turnaround percentiles per port and size class, plus a port-level rollup with a null size class."""
    keys = ["port_key", "ship_size_class_key"]
    calls = join_dimensions(
        warehouse.calls(where="turnaround_hours IS NOT NULL"),
        warehouse.table(PORTS).select("port_key"),
        warehouse.members("ship_size_class"),
    )
    metrics = {
        "call_count": "count(*)",
        **percentile_aggregates("double(turnaround_hours)", "hours"),
    }
    return calls.groupingSets([keys, ["port_key"]], *keys).agg(*alias_columns(metrics))
