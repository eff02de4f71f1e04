"""Period-over-period comparisons."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from quaymark.functions.dates import is_calendar_day
from quaymark.functions.exact import as_decimal, positive_or_null, mean, percent, ratio
from quaymark.model.tables import CALLS, PORTS
from quaymark.operators.frames import summarise, union_all
from quaymark.operators.joins import join_dimensions
from quaymark.plans.staging.calendar import date_dimension
from quaymark.sources.warehouse import Warehouse


def compare_recent_carrier_performance(
    warehouse: Warehouse, days: int, last_day: date | None = None
) -> DataFrame:
    """Compare call metrics per carrier and route for the ``days`` ending on ``last_day`` and the preceding ``days``.

    ``last_day`` defaults to the latest calendar day with a call. Only calls within the two periods are shuffled.
    """
    last_day = last_day or _get_latest_date(warehouse)
    end, cutoff, start = (
        f"{last_day - timedelta(days * offset):%Y%m%d}" for offset in range(3)
    )
    metrics = {}
    for prefix, in_period in {
        "recent": f"date_key > {cutoff}",
        "earlier": f"date_key <= {cutoff}",
    }.items():
        metrics |= {
            f"{prefix}_calls": f"count_if({in_period})",
            f"{prefix}_delay_rate_pct": percent(
                f"count_if({in_period} AND is_delayed = 1)", f"count_if({in_period})", 1
            ),
            f"{prefix}_waiting_hours": mean(
                f"if({in_period}, berth_waiting_hours, NULL)", 2
            ),
            f"{prefix}_turnaround_hours": mean(
                f"if({in_period}, turnaround_hours, NULL)", 2
            ),
        }
    keys = ["carrier_key", "route_key"]
    carrier_routes = summarise(
        warehouse.dated_calls(f"date_key > {start} AND date_key <= {end}"),
        keys,
        **metrics,
    )
    return join_dimensions(
        carrier_routes, warehouse.members("carrier"), warehouse.members("route")
    ).selectExpr(
        *keys, "carrier_name", "route_name", f"DATE '{last_day}' AS last_day", *metrics
    )


def compute_fiscal_year_throughput(warehouse: Warehouse) -> DataFrame:
    """Compute calls and TEU per port and fiscal year, assigning each fact row by its own ``date_key``.

    The calendar only partly covers its first and last fiscal years, so growth is based on rounded TEU per day.
    """
    keys = ["port_key", "fiscal_year"]
    period = warehouse.period
    days = date_dimension(warehouse).select("date_key", "fiscal_year")
    calls = warehouse.dated_calls().selectExpr("port_key", "date_key", "1 AS calls")
    cargo = warehouse.dated_movements().select("port_key", "date_key", "teu_count")
    ports = warehouse.table(PORTS).select("port_key", "port_name")
    explode_years = (
        f"explode(sequence({period.first_year}, {period.last_year + 1})) AS fiscal_year"
    )
    totals = summarise(
        union_all(
            [
                join_dimensions(union_all([calls, cargo]), days),
                ports.selectExpr("port_key", explode_years),
            ]
        ),
        keys,
        total_calls="count(calls)",
        total_teu="coalesce(sum(teu_count), 0)",
    )
    yearly = join_dimensions(
        totals, ports, summarise(days, ["fiscal_year"], day_count="int(count(*))")
    ).select(
        "port_key",
        "port_name",
        "fiscal_year",
        "day_count",
        "total_calls",
        "total_teu",
        ratio("total_teu", "day_count", 2).alias("teu_per_day"),
    )
    daily_teu = as_decimal("teu_per_day")
    lagged = yearly.selectExpr(
        "*",
        f"lag({daily_teu}) OVER (PARTITION BY port_key ORDER BY fiscal_year) AS before",
    )
    return lagged.select(
        *yearly.columns,
        percent(f"{daily_teu} - before", positive_or_null("before"), 1).alias(
            "growth_pct"
        ),
    )


def _get_latest_date(warehouse: Warehouse) -> date:
    (date_key,) = (
        warehouse.table(CALLS)
        .filter(is_calendar_day(warehouse.period))
        .selectExpr("max(date_key)")
        .first()
    )
    return date.fromisoformat(str(date_key)) if date_key else warehouse.period.last_day
