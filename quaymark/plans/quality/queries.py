"""Data quality queries for the tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quaymark.plans.quality import columns, consistency, keys
from quaymark.sources.warehouse import Warehouse


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids and unique codes that appear in more than one row."""
    return keys.duplicate_keys(Warehouse.open(spark, data_dir))


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the unvalidated tables."""
    return columns.null_counts(Warehouse.open(spark, data_dir))


def dq_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the longest, over-length and empty values of each text column with a length limit."""
    return columns.text_lengths(Warehouse.open(spark, data_dir))


def dq_request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request fields that are missing, too long or short, out of range or not an allowed value."""
    return columns.request_field_errors(Warehouse.open(spark, data_dir))


def dq_cargo_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements with an implausible weight per TEU, or with TEU and units inconsistent with their cargo type."""
    return consistency.implausible_cargo(Warehouse.open(spark, data_dir))


def dq_cargo_call_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find denormalised movement keys that no longer match the parent call."""
    return consistency.cargo_call_mismatches(Warehouse.open(spark, data_dir))


def dq_call_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored dates, periods and hours that are inconsistent with the call's timestamps."""
    return consistency.contradicted_call_columns(Warehouse.open(spark, data_dir))


def dq_master_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find containers whose stored status differs from the status derived from the event log."""
    return consistency.master_log_drift(Warehouse.open(spark, data_dir))


def dq_position_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged moves that do not start where the previous move ended."""
    return consistency.position_chain_breaks(Warehouse.open(spark, data_dir))


def dq_dimension_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose port differs from their terminal's, or whose size class differs from their vessel's."""
    return consistency.dimension_mismatches(Warehouse.open(spark, data_dir))


def dq_vessel_overlaps(
    spark: SparkSession, data_dir: str, *, pooled_vessels: int | Collection[int] = ()
) -> DataFrame:
    """Find overlapping calls by the same vessel, flagging pooled vessels (one key representing many ships)."""
    return consistency.vessel_overlaps(Warehouse.open(spark, data_dir), pooled_vessels)
