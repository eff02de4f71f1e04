"""Predictions for the warehouse in ``data_dir``. The target year defaults to the calendar's last year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymark.plans.predictions import arrivals, throughput
from quaymark.sources.warehouse import Warehouse


def delay_risk_model(
    spark: SparkSession, data_dir: str, *, from_year: int | None = None
) -> DataFrame:
    """Predict each call's delay probability using only features known at arrival."""
    warehouse = Warehouse.open(spark, data_dir)
    return arrivals.predict_delay_risk(
        warehouse, from_year or warehouse.period.last_year
    )


def berth_hours_model(
    spark: SparkSession, data_dir: str, *, from_year: int | None = None
) -> DataFrame:
    """Predict each call's berth hours using only features known at arrival."""
    warehouse = Warehouse.open(spark, data_dir)
    return arrivals.predict_berth_hours(
        warehouse, from_year or warehouse.period.last_year
    )


def monthly_teu_forecast(
    spark: SparkSession, data_dir: str, *, year: int | None = None
) -> DataFrame:
    """Forecast each port's monthly TEU for ``year`` from the preceding years."""
    warehouse = Warehouse.open(spark, data_dir)
    return throughput.forecast_teu(warehouse, year or warehouse.period.last_year)
