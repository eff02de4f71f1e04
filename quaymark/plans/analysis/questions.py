"""The seven standard business queries. Each reads one mart and returns its rows in report order.

Averages over mart rows are unweighted: each quarter contributes equally, regardless of its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, rank

from quaymark.functions.exact import as_decimal, mean, percent, ratio
from quaymark.operators.frames import summarise
from quaymark.plans.marts import catalog
from quaymark.sources.warehouse import Warehouse

MARTS = (
    catalog.ANNUAL_COMPARISON,
    catalog.TERMINAL_PERFORMANCE,
    catalog.VESSEL_PERFORMANCE,
    catalog.ROUTE_ANALYSIS,
    catalog.MONTHLY_THROUGHPUT,
    catalog.MARKET_SHARE,
)


def compare_annual_throughput(warehouse: Warehouse) -> DataFrame:
    """Return annual throughput per port in thousands of TEU, millions of tonnes and billions of dollars."""
    return (
        catalog.ANNUAL_COMPARISON.of(warehouse)
        .select(
            "port_key",
            "port_name",
            "year",
            "total_calls",
            "total_teu",
            ratio("total_teu", "1000", 1).alias("total_teu_k"),
            ratio("total_weight_tonnes", "1000000", 2).alias("total_weight_mt"),
            ratio("total_cargo_value_usd", "1000000000", 2).alias(
                "total_value_bln_usd"
            ),
            "delay_rate_pct",
            "avg_turnaround_hours",
        )
        .orderBy("year", desc("total_teu"))
    )


def rank_terminals(warehouse: Warehouse) -> DataFrame:
    """Rank the terminals within each port by the unrounded mean of their quarterly turnaround times."""
    terminals = summarise(
        catalog.TERMINAL_PERFORMANCE.of(warehouse),
        [
            "port_key",
            "terminal_key",
            "port_name",
            "terminal_name",
            "terminal_type",
            "crane_count",
        ],
        total_calls="sum(total_calls)",
        **_build_mean_aggregates(
            "avg_turnaround_hours", "avg_waiting_hours", "avg_berth_hours"
        ),
        avg_crane_productivity=mean(as_decimal("crane_moves_per_crane_per_hour"), 2),
        avg_delay_rate_pct=mean(as_decimal("delay_rate_pct"), 1),
        # Average integer hundredths to avoid floating-point summation error, so equal means get the same rank.
        hundredths=f"avg(bigint({as_decimal('avg_turnaround_hours')} * 100))",
    )
    rank_window = Window.partitionBy("port_key").orderBy(asc_nulls_last("hundredths"))
    ranked = terminals.withColumn("efficiency_rank", rank().over(rank_window)).drop(
        "hundredths"
    )
    return ranked.orderBy("port_name", "efficiency_rank")


def compare_dwell_by_size_and_alliance(warehouse: Warehouse) -> DataFrame:
    """Return dwell time by ship size class and alliance. ``group_count`` counts mart rows, not calls."""
    return summarise(
        catalog.VESSEL_PERFORMANCE.of(warehouse),
        ["ship_size_class", "alliance"],
        group_count="count(*)",
        **_build_mean_aggregates(
            "avg_berth_hours", "avg_turnaround_hours", "avg_waiting_hours"
        ),
        avg_delay_rate_pct=mean(as_decimal("delay_rate_pct"), 1),
        avg_teu_per_call=mean("avg_teu_per_call", 0),
    ).orderBy(asc_nulls_last("avg_turnaround_hours"))


def most_congested_routes(warehouse: Warehouse, top: int = 10) -> DataFrame:
    """Return the top route-port pairs by waiting-to-voyage time ratio. Routes without a voyage time sort first."""
    route_ports = summarise(
        catalog.ROUTE_ANALYSIS.of(warehouse),
        ["port_key", "route_key", "port_name", "route_name", "trade_lane"],
        total_movements="sum(movement_count)",
        total_teu="sum(total_teu)",
        **_build_mean_aggregates("avg_waiting_hours", "avg_turnaround_hours"),
        avg_delay_rate_pct=mean(as_decimal("delay_rate_pct"), 1),
        avg_congestion_index=mean(as_decimal("congestion_index_pct"), 2),
    )
    return route_ports.orderBy(
        desc_nulls_first("avg_congestion_index"), "port_key", "route_key"
    ).limit(top)


def seasonality(warehouse: Warehouse) -> DataFrame:
    """Return monthly TEU as a percentage of the port's monthly average that year, using only months with calls."""
    port_year_window = "OVER (PARTITION BY port_key, year)"
    return (
        _get_active_months(warehouse)
        .selectExpr(
            "*",
            f"sum(total_teu) {port_year_window} AS year_teu",
            f"count(*) {port_year_window} AS months",
        )
        .select(
            "port_key",
            "port_name",
            "year",
            "month",
            "month_name",
            "quarter",
            "total_teu",
            col("total_port_calls").alias("total_calls"),
            percent("total_teu * months", "year_teu", 1).alias("seasonality_index"),
        )
        .orderBy("port_name", "year", "month")
    )


def carrier_shares(warehouse: Warehouse, year: int | None = None) -> DataFrame:
    """Return carrier market shares per port for ``year``, which defaults to the last year of the period."""
    return (
        catalog.MARKET_SHARE.of(warehouse, [year or warehouse.period.last_year])
        .drop("year", "carrier_weight_tonnes")
        .orderBy("port_name", desc_nulls_first("teu_share_pct"))
    )


def imports_against_exports(warehouse: Warehouse) -> DataFrame:
    """Sum import, export and transshipment TEU per port and year, using only months with calls."""
    return summarise(
        _get_active_months(warehouse),
        ["port_key", "port_name", "year"],
        annual_import_teu="sum(import_teu)",
        annual_export_teu="sum(export_teu)",
        annual_transshipment_teu="sum(transshipment_teu)",
        import_export_ratio=ratio("sum(import_teu)", "sum(export_teu)", 2),
    ).orderBy("port_name", "year")


def _get_active_months(warehouse: Warehouse) -> DataFrame:
    return catalog.MONTHLY_THROUGHPUT.of(warehouse).filter("total_port_calls > 0")


def _build_mean_aggregates(*columns: str) -> dict[str, Column]:
    return {name: mean(as_decimal(name), 1) for name in columns}
