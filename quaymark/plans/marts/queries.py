"""Entry points that compute the marts from the warehouse in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymark.plans.marts import ports, routes, vessels
from quaymark.sources.warehouse import Warehouse


def mart_port_monthly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls, delays, dwell times and cargo for every port and month, including idle months."""
    return ports.monthly_throughput(Warehouse.open(spark, data_dir))


def mart_port_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly throughput from the staged facts, with the crane rate and call counts per turnaround band."""
    return ports.staged_monthly_throughput(Warehouse.open(spark, data_dir))


def mart_port_comparison_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's annual scorecard: traffic, cargo, dwell times, delays and capacity utilisation."""
    return ports.annual_comparison(Warehouse.open(spark, data_dir))


def mart_terminal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell times, cargo, delays and crane productivity per terminal and quarter."""
    return ports.terminal_performance(Warehouse.open(spark, data_dir))


def mart_vessel_dwell_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalised row per call, with its dimension attributes."""
    return vessels.dwell_analysis(Warehouse.open(spark, data_dir))


def mart_vessel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell times, delays and cargo per carrier, ship size class, port and year."""
    return vessels.vessel_performance(Warehouse.open(spark, data_dir))


def mart_carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's share of TEU and calls per port and year."""
    return vessels.carrier_market_share(Warehouse.open(spark, data_dir))


def mart_cargo_by_route_and_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cargo totals per port, route, direction, cargo type and quarter."""
    return routes.cargo_by_route_and_direction(Warehouse.open(spark, data_dir))


def mart_route_analysis(
    spark: SparkSession, data_dir: str, *, legacy_quarters: bool = False
) -> DataFrame:
    """Return cargo flow and congestion metrics per route, port, direction and quarter."""
    return routes.route_analysis(
        Warehouse.open(spark, data_dir), legacy_quarters=legacy_quarters
    )
