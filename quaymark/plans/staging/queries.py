"""Staging table queries for the warehouse in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymark.plans.staging.facts import staged_calls, staged_movements
from quaymark.sources.warehouse import Warehouse


def stg_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port calls with null-safe measures, turnaround and waiting bands, calendar flags and port region."""
    return staged_calls(Warehouse.open(spark, data_dir))


def stg_cargo_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cargo movements with value tier, cargo family, calendar flags and the call's turnaround band."""
    return staged_movements(Warehouse.open(spark, data_dir))
