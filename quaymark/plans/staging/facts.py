"""Row-level enrichment of the fact tables. Rows with no matching calendar date or port are dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quaymark.functions import bands
from quaymark.functions.dates import is_calendar_day
from quaymark.functions.exact import positive_or_null, row_ratio
from quaymark.model.tables import CALLS, MOVEMENTS, PORTS
from quaymark.operators.frames import zero_nulls
from quaymark.operators.joins import join_dimensions
from quaymark.plans.staging.calendar import date_dimension
from quaymark.sources.warehouse import Warehouse

_DAY_COLUMNS = ("is_weekend", "is_public_holiday", "season_name")


def staged_calls(
    warehouse: Warehouse, day_columns: Sequence[str] = _DAY_COLUMNS
) -> DataFrame:
    """Enrich port calls with performance bands, calendar flags and port region, filling null measures with 0."""
    calls_df = warehouse.distinct(CALLS, where=is_calendar_day(warehouse.period))
    return _with_day_and_region(
        warehouse, zero_nulls(calls_df, *CALLS.measures), day_columns
    ).select(
        *CALLS.columns,
        bands.turnaround_band_id().alias("turnaround_band_id"),
        bands.turnaround_band().alias("turnaround_band"),
        row_ratio("crane_moves_total", positive_or_null("at_berth_hours"), 2).alias(
            "crane_moves_per_hour"
        ),
        bands.waiting_band().alias("waiting_band"),
        *day_columns,
        "port_region",
    )


def staged_movements(
    warehouse: Warehouse, day_columns: Sequence[str] = _DAY_COLUMNS
) -> DataFrame:
    """Enrich movements of known calls with value tier, cargo family and turnaround band, filling null measures with 0."""
    calls_df = warehouse.distinct(CALLS, "turnaround_hours")
    movements_df = warehouse.distinct_joined(
        MOVEMENTS, to=calls_df, where=is_calendar_day(warehouse.period)
    )
    filled_df = zero_nulls(movements_df, *MOVEMENTS.measures, "turnaround_hours")
    return _with_day_and_region(warehouse, filled_df, day_columns).select(
        *MOVEMENTS.columns,
        row_ratio("weight_tonnes", positive_or_null("teu_count"), 2).alias(
            "tonnes_per_teu"
        ),
        bands.cargo_value_tier().alias("cargo_value_tier"),
        bands.cargo_family().alias("cargo_family"),
        *day_columns,
        bands.turnaround_band().alias("turnaround_band"),
        "port_region",
    )


def _with_day_and_region(
    warehouse: Warehouse, facts_df: DataFrame, day_columns: Sequence[str]
) -> DataFrame:
    date_dfs = (
        [date_dimension(warehouse).select("date_key", *day_columns)]
        if day_columns
        else []
    )
    return join_dimensions(
        facts_df,
        *date_dfs,
        warehouse.table(PORTS).selectExpr("port_key", "region AS port_region"),
    )
