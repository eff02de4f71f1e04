"""Dashboard queries against the warehouse or the published marts in ``data_dir``. Keyword arguments set slicers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymark.plans.dashboards import cargo_page, carrier_page, port_page
from quaymark.plans.dashboards.slicers import SlicerValue
from quaymark.sources.warehouse import Warehouse


def dash_kpi_cards(
    spark: SparkSession, data_dir: str, **slicers: SlicerValue
) -> DataFrame:
    """Return TEU, calls, delay rate and turnaround per port, year and quarter, including rollups."""
    return port_page.build_kpi_cards(Warehouse.open(spark, data_dir), **slicers)


def dash_annual_teu_and_capacity(
    spark: SparkSession, data_dir: str, **slicers: SlicerValue
) -> DataFrame:
    """Return TEU and capacity utilisation per port, pivoted by year."""
    return port_page.pivot_annual_teu_and_capacity(
        Warehouse.open(spark, data_dir), **slicers
    )


def dash_monthly_trend(
    spark: SparkSession, data_dir: str, *, months: int = 12, **slicers: SlicerValue
) -> DataFrame:
    """Return calls, turnaround and TEU per port over the latest months."""
    return port_page.compute_monthly_trend(
        Warehouse.open(spark, data_dir), months, **slicers
    )


def dash_delay_heatmap(
    spark: SparkSession, data_dir: str, **slicers: SlicerValue
) -> DataFrame:
    """Return delay rates per port and year, pivoted by month."""
    return port_page.build_delay_heatmap(Warehouse.open(spark, data_dir), **slicers)


def dash_cargo_page(
    spark: SparkSession, data_dir: str, **slicers: SlicerValue
) -> DataFrame:
    """Return TEU by direction, cargo mix, value versus weight and the hazardous cargo trend in one DataFrame."""
    return cargo_page.build_cargo_visuals(Warehouse.open(spark, data_dir), **slicers)


def dash_top_routes(
    spark: SparkSession, data_dir: str, *, top: int = 10, **slicers: SlicerValue
) -> DataFrame:
    """Return the top routes by TEU per port and year, including rollups."""
    return cargo_page.get_top_routes(Warehouse.open(spark, data_dir), top, **slicers)


def dash_latest_year_shares(
    spark: SparkSession, data_dir: str, **slicers: SlicerValue
) -> DataFrame:
    """Return carrier and alliance shares of total TEU in the latest year."""
    return carrier_page.compute_latest_year_shares(
        Warehouse.open(spark, data_dir), **slicers
    )


def dash_carrier_benchmark(
    spark: SparkSession, data_dir: str, **slicers: SlicerValue
) -> DataFrame:
    """Compare carriers by mean turnaround and delay rate."""
    return carrier_page.compute_carrier_benchmark(
        Warehouse.open(spark, data_dir), **slicers
    )


def dash_top_carrier_share_change(
    spark: SparkSession, data_dir: str, *, top: int = 5, **slicers: SlicerValue
) -> DataFrame:
    """Return the year-over-year change in market share for the top carriers."""
    return carrier_page.compute_top_carrier_share_change(
        Warehouse.open(spark, data_dir), top, **slicers
    )


def dash_size_class_by_carrier(
    spark: SparkSession, data_dir: str, **slicers: SlicerValue
) -> DataFrame:
    """Return calls and TEU by carrier and ship size class."""
    return carrier_page.summarise_carrier_size_classes(
        Warehouse.open(spark, data_dir), **slicers
    )


def dash_slowest_calls(
    spark: SparkSession, data_dir: str, *, top: int = 100, **slicers: SlicerValue
) -> DataFrame:
    """Return the calls with the longest turnaround in the latest twelve months."""
    return carrier_page.get_slowest_calls(
        Warehouse.open(spark, data_dir), top, **slicers
    )
