"""Port and terminal marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.functions.dates import date_key_periods, month_name, quarter_of
from quaymark.functions.exact import as_decimal, positive_or_null, mean, percent, ratio
from quaymark.model.tables import PORTS, TERMINALS
from quaymark.operators.frames import zero_nulls
from quaymark.operators.joins import join_dimensions
from quaymark.plans.marts.cargo import (
    PORT_MONTH,
    PORT_YEAR,
    TERMINAL_QUARTER,
    aggregate_by_grain,
)
from quaymark.plans.marts.figures import (
    CARGO_SUMS,
    aggregate_call_metrics,
    aggregate_cargo_metrics,
    with_cargo_metrics,
)
from quaymark.plans.staging.calendar import expand_by_month
from quaymark.plans.staging.facts import staged_calls, staged_movements
from quaymark.sources.warehouse import Warehouse

_PORT_COLUMNS = ("port_key", "port_name", "country_name", "continent", "port_type")
_TERMINAL_COLUMNS = ("terminal_name", "terminal_type", "crane_count")
_STAY_TIMES = ("avg_waiting_hours", "avg_berth_hours", "avg_turnaround_hours")
_BAND_COUNTS = ("fast_calls", "normal_calls", "slow_calls", "very_slow_calls")


def monthly_throughput(warehouse: Warehouse) -> DataFrame:
    """Return calls, delays, dwell times and cargo for every port and month of the period, including idle months."""
    call_metrics = aggregate_call_metrics(warehouse.calls(), PORT_MONTH)
    monthly = _densify_port_months(
        warehouse,
        call_metrics,
        ["avg_crane_moves"],
        aggregate_by_grain(warehouse, PORT_MONTH),
    )
    return monthly.withColumnRenamed("total_calls", "total_port_calls")


def staged_monthly_throughput(warehouse: Warehouse) -> DataFrame:
    """Return monthly throughput from the staged facts, with the crane rate and call counts per turnaround band."""
    extra_metrics = {
        "avg_crane_moves_per_hour": mean(as_decimal("crane_moves_per_hour"), 1),
        **{
            name: f"count_if(turnaround_band_id = {band_id})"
            for band_id, name in enumerate(_BAND_COUNTS, start=1)
        },
    }
    call_metrics = aggregate_call_metrics(
        staged_calls(warehouse, day_columns=()), PORT_MONTH, **extra_metrics
    )
    cargo_metrics = aggregate_cargo_metrics(
        staged_movements(warehouse, day_columns=()).withColumns(date_key_periods()),
        PORT_MONTH,
    )
    return _densify_port_months(
        warehouse, call_metrics, list(extra_metrics), cargo_metrics
    )


def annual_comparison(warehouse: Warehouse) -> DataFrame:
    """Return traffic, cargo, dwell times, delays and capacity utilisation for each port and year with calls."""
    yearly = with_cargo_metrics(
        aggregate_call_metrics(warehouse.calls(), PORT_YEAR),
        aggregate_by_grain(warehouse, PORT_YEAR),
    )
    return join_dimensions(yearly, warehouse.table(PORTS)).select(
        *_PORT_COLUMNS,
        "year",
        "total_calls",
        "total_teu",
        "total_weight_tonnes",
        "total_cargo_value_usd",
        "avg_waiting_hours",
        "avg_turnaround_hours",
        "avg_crane_moves",
        "delay_rate_pct",
        percent("total_teu", "annual_capacity_teu", 1).alias(
            "capacity_utilisation_pct"
        ),
    )


def terminal_performance(warehouse: Warehouse) -> DataFrame:
    """Return dwell times, cargo, delays and crane productivity for each terminal and quarter with calls.

    Productivity is derived from the rounded averages so that it can be verified from the output row alone.
    """
    call_metrics = aggregate_call_metrics(
        warehouse.calls(where="month BETWEEN 1 AND 12"), ["port_key", *TERMINAL_QUARTER]
    )
    quarterly = join_dimensions(
        with_cargo_metrics(
            call_metrics, aggregate_by_grain(warehouse, TERMINAL_QUARTER)
        ),
        warehouse.table(PORTS).select("port_key", "port_name"),
        warehouse.table(TERMINALS).select("terminal_key", *_TERMINAL_COLUMNS),
    )
    crane_hours = f"{positive_or_null('crane_count')} * {positive_or_null(as_decimal('avg_berth_hours'))}"
    return quarterly.select(
        "port_key",
        "terminal_key",
        "port_name",
        *_TERMINAL_COLUMNS,
        "year",
        "quarter",
        "total_calls",
        "total_teu",
        "total_weight_tonnes",
        *_STAY_TIMES,
        "avg_crane_moves",
        ratio("avg_crane_moves", crane_hours, 2).alias(
            "crane_moves_per_crane_per_hour"
        ),
        "delay_rate_pct",
    )


def _densify_port_months(
    warehouse: Warehouse,
    call_metrics: DataFrame,
    extra_columns: list[str],
    cargo_metrics: DataFrame,
) -> DataFrame:
    """Join monthly metrics to a port-month spine. Idle months get zeros, but the delay rate and ratio stay null."""
    spine = expand_by_month(
        warehouse.table(PORTS).select(*_PORT_COLUMNS), warehouse.period
    )
    monthly = with_cargo_metrics(
        spine.join(call_metrics, list(PORT_MONTH), "left"), cargo_metrics
    )
    return zero_nulls(
        monthly, "total_calls", "delayed_calls", *_STAY_TIMES, *extra_columns
    ).select(
        *_PORT_COLUMNS,
        "year",
        "month",
        month_name("month").alias("month_name"),
        quarter_of("month").alias("quarter"),
        "total_calls",
        "delayed_calls",
        "delay_rate_pct",
        *_STAY_TIMES,
        *extra_columns,
        *CARGO_SUMS,
        ratio("import_teu", positive_or_null("export_teu"), 2).alias(
            "import_export_ratio"
        ),
    )
