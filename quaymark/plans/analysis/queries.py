"""Entry points for analytical queries against the warehouse in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaymark.plans.analysis import alerts, berths, questions, studies, tracing, trends
from quaymark.sources.warehouse import Warehouse


def annual_throughput_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual container and cargo throughput per port in reporting units, by year and descending TEU."""
    return questions.compare_annual_throughput(Warehouse.open(spark, data_dir))


def terminal_efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terminals within each port by mean turnaround time, fastest first."""
    return questions.rank_terminals(Warehouse.open(spark, data_dir))


def dwell_by_size_and_alliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell time by ship size class and carrier alliance."""
    return questions.compare_dwell_by_size_and_alliance(Warehouse.open(spark, data_dir))


def top_congested_routes(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the route-port pairs with the highest waiting time relative to voyage time."""
    return questions.most_congested_routes(Warehouse.open(spark, data_dir), top)


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly TEU as a percentage of the port's monthly average for the same year."""
    return questions.seasonality(Warehouse.open(spark, data_dir))


def carrier_share_for_year(
    spark: SparkSession, data_dir: str, *, year: int | None = None
) -> DataFrame:
    """Return carrier market shares per port for ``year``, which defaults to the last year in the calendar."""
    return questions.carrier_shares(Warehouse.open(spark, data_dir), year)


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare import and export TEU per port and year."""
    return questions.imports_against_exports(Warehouse.open(spark, data_dir))


def holiday_and_weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's delay rate, dwell times and daily TEU on holidays, weekends and working days."""
    return studies.compute_day_type_effect(Warehouse.open(spark, data_dir))


def partner_trade_by_incoterm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual trade value by partner country and freight responsibility."""
    return studies.compute_partner_trade(Warehouse.open(spark, data_dir))


def turnaround_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail turnaround percentiles per port and ship size class, for tuning alert thresholds."""
    return studies.compute_turnaround_percentiles(Warehouse.open(spark, data_dir))


def berth_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied berth hours and peak concurrent vessels per terminal and month."""
    return berths.compute_monthly_berth_utilisation(Warehouse.open(spark, data_dir))


def delay_alerts(
    spark: SparkSession, data_dir: str, *, threshold_hours: int = alerts.THRESHOLD_HOURS
) -> DataFrame:
    """Return all delayed calls whose turnaround exceeded the threshold, for backtesting it on historical data."""
    warehouse = Warehouse.open(spark, data_dir)
    return alerts.build_alerts(
        warehouse,
        warehouse.calls(where=alerts.build_overdue_condition(threshold_hours)),
        threshold_hours,
    )


def cargo_trace(
    spark: SparkSession, data_dir: str, *, port_call_id: int | None = None
) -> DataFrame:
    """Trace each cargo movement to its call, vessel, carrier, terminal and route, flagging unresolved references."""
    return tracing.trace_cargo(Warehouse.open(spark, data_dir), port_call_id)


def carrier_route_snapshot(
    spark: SparkSession, data_dir: str, *, days: int = 90, last_day: date | None = None
) -> DataFrame:
    """Compare each carrier's recent performance per route with the preceding period of the same length."""
    return trends.compare_recent_carrier_performance(
        Warehouse.open(spark, data_dir), days, last_day
    )


def fiscal_year_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls, TEU and growth per port and fiscal year. Fiscal years start in October."""
    return trends.compute_fiscal_year_throughput(Warehouse.open(spark, data_dir))
