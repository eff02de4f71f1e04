"""Datasets for the port manager page."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.functions.dates import is_booked_in
from quaymark.functions.exact import percent, ratio
from quaymark.model.tables import CALLS, PORTS
from quaymark.operators.frames import alias_columns, summarise, union_all
from quaymark.operators.joins import join_dimensions
from quaymark.plans.dashboards.slicers import SlicerValue, chosen_years, apply_slicers
from quaymark.plans.marts import catalog
from quaymark.plans.marts.figures import DELAYED_CALLS
from quaymark.sources.warehouse import Warehouse

_MONTH_NUMBER = "year * 12 + month - 1"


def build_kpi_cards(warehouse: Warehouse, **slicers: SlicerValue) -> DataFrame:
    """Build a KPI cube over port, year and quarter, where a null key means all selected values.

    Rates and means are recomputed from additive measures for each grouping, so every call has equal weight. The cube
    runs on quarterly pre-aggregates to avoid expanding the fact rows eightfold.
    """
    keys = ["port_key", "year", "quarter"]
    warehouse = warehouse.during(chosen_years(slicers))
    calls = summarise(
        warehouse.calls(where=is_booked_in(warehouse.period)),
        keys,
        calls="count(*)",
        delayed=DELAYED_CALLS,
        hours="sum(turnaround_hours)",
        timed="count(turnaround_hours)",
    )
    cargo = summarise(warehouse.dated_movements(), keys, teu="sum(teu_count)")
    metrics = {
        "total_calls": "coalesce(sum(calls), 0)",
        "total_teu": "coalesce(sum(teu), 0)",
        "delay_rate_pct": percent("sum(delayed)", "sum(calls)", 1),
        "avg_turnaround_hours": ratio("sum(hours)", "sum(timed)", 2),
    }
    quarterly = join_dimensions(
        union_all([calls, cargo]),
        warehouse.table(PORTS).select("port_key", "port_name"),
    )
    return apply_slicers(quarterly, **slicers).cube(*keys).agg(*alias_columns(metrics))


def pivot_annual_teu_and_capacity(
    warehouse: Warehouse, **slicers: SlicerValue
) -> DataFrame:
    """Pivot each port's TEU and capacity utilisation into columns per selected year. Years without calls are null."""
    years = chosen_years({"year": slicers.pop("year", None)}) or warehouse.period.years
    columns = {
        f"{prefix}_{year}": f"max({metric}) FILTER (WHERE year = {year})"
        for prefix, metric in (
            ("teu", "total_teu"),
            ("utilisation_pct", "capacity_utilisation_pct"),
        )
        for year in years
    }
    pivoted = summarise(
        catalog.ANNUAL_COMPARISON.of(warehouse, years), ["port_key"], **columns
    )
    ports = apply_slicers(
        warehouse.table(PORTS).select("port_key", "port_name"), **slicers
    )
    return ports.join(pivoted, "port_key", "left")


def compute_monthly_trend(
    warehouse: Warehouse, months: int = 12, **slicers: SlicerValue
) -> DataFrame:
    """Return calls, turnaround and TEU per port and month.

    Covers the selected years or, by default, the trailing ``months`` up to the latest month with a call at any port.
    """
    years = chosen_years(slicers)
    month_filter = "true"
    if years is None:
        end = _get_latest_month(warehouse)
        start = max(end - months + 1, warehouse.period.first_year * 12)
        years = range(start // 12, end // 12 + 1)
        month_filter = f"{_MONTH_NUMBER} BETWEEN {start} AND {end}"
    return apply_slicers(
        catalog.MONTHLY_THROUGHPUT.of(warehouse, years).filter(month_filter), **slicers
    ).selectExpr(
        "port_key",
        "port_name",
        "year",
        "month",
        "total_port_calls AS total_calls",
        "avg_turnaround_hours",
        "total_teu",
    )


def build_delay_heatmap(warehouse: Warehouse, **slicers: SlicerValue) -> DataFrame:
    """Pivot delay rates to one row per port and year and one column per month. Months without calls are null."""
    columns = {
        f"month_{month:02d}": f"max(delay_rate_pct) FILTER (WHERE month = {month})"
        for month in range(1, 13)
    }
    monthly = apply_slicers(
        catalog.MONTHLY_THROUGHPUT.of(warehouse, chosen_years(slicers)), **slicers
    )
    return summarise(monthly, ["port_key", "port_name", "year"], **columns)


def _get_latest_month(warehouse: Warehouse) -> int:
    """Return the index of the latest month with a call at a known port, or 0. The maximum needs no deduplication."""
    if catalog.MONTHLY_THROUGHPUT.is_current(warehouse):
        active = catalog.MONTHLY_THROUGHPUT.of(warehouse).filter("total_port_calls > 0")
    else:
        period_calls = warehouse.table(CALLS).filter(is_booked_in(warehouse.period))
        active = join_dimensions(
            period_calls, warehouse.table(PORTS).select("port_key")
        )
    return active.selectExpr(f"coalesce(max({_MONTH_NUMBER}), 0)").first()[0]
