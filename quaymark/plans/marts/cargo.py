"""Cargo aggregates at the grains the marts need, computed individually or in a single pass over the movements."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quaymark.functions.conditions import literal
from quaymark.functions.dates import date_key_periods, is_calendar_day
from quaymark.model.tables import CALLS, MOVEMENTS
from quaymark.operators.frames import alias_columns
from quaymark.plans.marts.figures import CARGO_METRICS, aggregate_cargo_metrics
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

Grain = tuple[str, ...]

# Grains that include the year only count movements whose date is in the calendar.
PORT_YEAR = ("port_key", "year")
PORT_MONTH = ("port_key", "year", "month")
TERMINAL_QUARTER = ("terminal_key", "year", "quarter")
FLEET_YEAR = ("carrier_key", "ship_size_class_key", "port_key", "year")
ROUTE_QUARTER = ("route_key", "port_key", "direction_key", "year", "quarter")
FLOW_QUARTER = (*ROUTE_QUARTER, "cargo_type_key")
CALL = ("port_call_id",)


def aggregate_by_grain(warehouse: Warehouse, grain: Grain) -> DataFrame:
    """Return ``CARGO_METRICS`` for the deduplicated movements, grouped by ``grain``."""
    if grain in warehouse.cargo_totals:
        return warehouse.cargo_totals[grain]
    return aggregate_cargo_metrics(
        (
            warehouse.dated_movements()
            if "year" in grain
            else _prune_movements_by_call_years(warehouse)
        ),
        grain,
    )


def aggregate_by_grains(
    warehouse: Warehouse, grains: Collection[Grain], scratch: Scratch
) -> dict[Grain, DataFrame]:
    """Aggregate cargo at several grains, reading and deduplicating movements once and materialising only totals."""
    keys = sorted({key for grain in grains for key in grain})
    valid_date_key = expr(f"if({is_calendar_day(warehouse.period)}, date_key, NULL)")
    movements = (
        warehouse.distinct(MOVEMENTS)
        .withColumn("date_key", valid_date_key)
        .withColumns(date_key_periods())
    )
    grouped = movements.groupingSets([list(grain) for grain in grains], *keys)
    totals = scratch.keep(
        grouped.agg(*alias_columns({"keys_left_out": "grouping_id()", **CARGO_METRICS}))
    )

    def select_grain(grain: Grain) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        grain_totals = totals.filter(f"keys_left_out = {grouping_id}").select(
            *grain, *CARGO_METRICS
        )
        return (
            grain_totals.filter("year IS NOT NULL") if "year" in grain else grain_totals
        )

    return {grain: select_grain(grain) for grain in grains}


def _prune_movements_by_call_years(warehouse: Warehouse) -> DataFrame:
    """Prune movements to the ID range of the selected years' calls, regardless of movement date.

    Call IDs increase only roughly with time, so the result may include movements of other calls.
    """
    if not warehouse.chosen_years:
        return warehouse.distinct(MOVEMENTS)
    calls = warehouse.table(CALLS).filter(is_calendar_day(warehouse.period))
    min_id, max_id = map(
        literal, calls.selectExpr("min(port_call_id)", "max(port_call_id)").first()
    )
    return warehouse.distinct(
        MOVEMENTS, where=f"port_call_id >= {min_id} AND port_call_id <= {max_id}"
    )
