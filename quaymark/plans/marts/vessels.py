"""Vessel and carrier marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaymark.functions.bands import turnaround_band
from quaymark.functions.dates import is_calendar_day
from quaymark.functions.exact import percent, ratio, row_ratio
from quaymark.model.tables import CALLS, PORTS, TERMINALS, VESSELS
from quaymark.operators.frames import summarise
from quaymark.operators.joins import join_dimensions
from quaymark.plans.marts.cargo import CALL, FLEET_YEAR, aggregate_by_grain
from quaymark.plans.marts.figures import aggregate_call_metrics, with_cargo_metrics
from quaymark.plans.staging.calendar import date_dimension
from quaymark.sources.warehouse import Warehouse

_VESSEL_COLUMNS = ("vessel_name", "vessel_type", "teu_capacity", "deadweight_tonnes")
_DAY_COLUMNS = (
    "year",
    "quarter",
    "month",
    "month_name",
    "season_name",
    "is_public_holiday",
)


def enrich_calls(warehouse: Warehouse, where: str = "true") -> DataFrame:
    """Join calls to their dimensions, dropping unmatched calls. Period columns are derived from ``date_key``."""
    vessels = warehouse.table(VESSELS).select("vessel_key", *_VESSEL_COLUMNS)
    predicate = f"{is_calendar_day(warehouse.period)} AND ({where})"
    return join_dimensions(
        warehouse.distinct_joined(CALLS, to=vessels, where=predicate).drop(
            "year", "month"
        ),
        date_dimension(warehouse).select("date_key", *_DAY_COLUMNS),
        warehouse.table(PORTS).select("port_key", "port_name"),
        warehouse.table(TERMINALS).select(
            "terminal_key", "terminal_name", "terminal_type"
        ),
        *(
            warehouse.members(dimension)
            for dimension in ("ship_size_class", "carrier", "route")
        ),
    )


def dwell_analysis(warehouse: Warehouse) -> DataFrame:
    """Return one denormalised row per call that matches every dimension, for slicing dwell times in dashboards."""
    return enrich_calls(warehouse).select(
        "port_call_id",
        "arrival_datetime",
        "departure_datetime",
        "port_name",
        "terminal_name",
        "terminal_type",
        *_VESSEL_COLUMNS,
        col("ship_size_class_name").alias("ship_size_class"),
        "carrier_name",
        "alliance",
        "route_name",
        "trade_lane",
        *_DAY_COLUMNS,
        *CALLS.measures,
        row_ratio("crane_moves_total", "at_berth_hours", 1).alias(
            "crane_moves_per_hour"
        ),
        turnaround_band().alias("turnaround_band"),
    )


def vessel_performance(warehouse: Warehouse) -> DataFrame:
    """Return dwell times, delays and cargo for each carrier, ship size class, port and year with calls."""
    return join_dimensions(
        with_cargo_metrics(
            aggregate_call_metrics(warehouse.calls(), FLEET_YEAR),
            aggregate_by_grain(warehouse, FLEET_YEAR),
        ),
        warehouse.members("carrier"),
        warehouse.members("ship_size_class"),
        warehouse.table(PORTS).select("port_key", "port_name"),
    ).select(
        "carrier_key",
        "ship_size_class_key",
        "port_key",
        "carrier_name",
        "alliance",
        "hq_country",
        col("ship_size_class_name").alias("ship_size_class"),
        "port_name",
        "year",
        "total_calls",
        col("delay_flags").alias("delayed_calls"),
        col("delay_flags_pct").alias("delay_rate_pct"),
        "avg_waiting_hours",
        "avg_berth_hours",
        "avg_turnaround_hours",
        "avg_delay_hours",
        "avg_crane_moves",
        "total_teu",
        "total_weight_tonnes",
        ratio("total_teu", "total_calls", 0).alias("avg_teu_per_call"),
    )


def carrier_market_share(warehouse: Warehouse) -> DataFrame:
    """Return each carrier's share of TEU and of calls with cargo, per port and year.

    Cargo is attributed to the port, carrier and date of its call. Pre-aggregating it per call makes the join
    one-to-one, however many movements a call has, and replaces a distinct count of calls with a plain count.
    """
    calls = join_dimensions(
        warehouse.dated_calls().join(
            aggregate_by_grain(warehouse, CALL), "port_call_id"
        ),
        warehouse.table(PORTS).select("port_key", "port_name"),
        warehouse.members("carrier"),
    )
    carrier_metrics = summarise(
        calls,
        ["port_name", "carrier_name", "alliance", "year"],
        carrier_teu="sum(total_teu)",
        carrier_weight_tonnes="cast(sum(total_weight_tonnes) AS decimal(22,2))",
        carrier_calls="count(*)",
    )
    window = "OVER (PARTITION BY port_name, year)"
    totals = carrier_metrics.selectExpr(
        "*",
        f"sum(carrier_teu) {window} AS teu",
        f"sum(carrier_calls) {window} AS calls",
    )
    return totals.select(
        *carrier_metrics.columns,
        percent("carrier_teu", "teu", 2).alias("teu_share_pct"),
        percent("carrier_calls", "calls", 2).alias("call_share_pct"),
    )
