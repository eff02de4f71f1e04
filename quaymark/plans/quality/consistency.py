"""Consistency audits for values that are individually valid but conflict with other values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quaymark.functions.conditions import sql_or, as_list, explode_matching_labels
from quaymark.functions.dates import MICROS_PER_HOUR, rounded_hours, wall_clock_micros
from quaymark.functions.exact import positive_or_null, row_ratio
from quaymark.model.tables import (
    CALLS,
    CONTAINERS,
    EVENTS,
    FACTS,
    MOVEMENTS,
    TERMINALS,
    VESSELS,
    YARD_BLOCKS,
)
from quaymark.operators.frames import union_all, zero_nulls
from quaymark.operators.joins import lookup_join, join_dimensions
from quaymark.operators.ordered import OrderedGroups
from quaymark.plans.yard.log import get_container_histories, get_latest_status
from quaymark.sources.warehouse import Warehouse

PLAUSIBLE_TONNES_PER_TEU = (8, 25)
HOURS_TOLERANCE = "0.02"

# Keys that a cargo movement copies from its call. The route is excluded because it is set per movement.
DENORMALISED_KEYS = (
    "date_key",
    "port_key",
    "terminal_key",
    "vessel_key",
    "carrier_key",
    "ship_size_class_key",
)

# Keys determined by a dimension (a terminal's port, a vessel's size class), with the tables that denormalise them.
IMPLIED_KEYS = {
    "port_key": (TERMINALS, (*FACTS, YARD_BLOCKS, CONTAINERS)),
    "ship_size_class_key": (VESSELS, FACTS),
}


def implausible_cargo(warehouse: Warehouse) -> DataFrame:
    """Find movements with an implausible weight per TEU, or TEU and unit counts invalid for their cargo category."""
    min_tonnes, max_tonnes = PLAUSIBLE_TONNES_PER_TEU
    rules = {
        "weight_per_teu": f"tonnes_per_teu NOT BETWEEN {min_tonnes} AND {max_tonnes}",
        "units_differ": "cargo_category = 'Container' AND unit_count != teu_count",
        "teu_without_containers": "cargo_category IN ('Bulk', 'RoRo') AND teu_count != 0",
    }
    measures = ("teu_count", "unit_count", "weight_tonnes")
    return (
        join_dimensions(
            zero_nulls(warehouse.table(MOVEMENTS), *measures),
            warehouse.members("cargo_type"),
            how="left",
        )
        .withColumn(
            "tonnes_per_teu",
            row_ratio("weight_tonnes", positive_or_null("teu_count"), 2),
        )
        .select(
            "cargo_movement_id",
            explode_matching_labels(rules).alias("rule_name"),
            *measures,
            "tonnes_per_teu",
        )
        .distinct()
    )


def cargo_call_mismatches(warehouse: Warehouse) -> DataFrame:
    """Find denormalised keys that differ between a movement and its call, using null-safe comparison."""
    calls = warehouse.calls().selectExpr(
        "port_call_id", *(f"{key} AS call_{key}" for key in DENORMALISED_KEYS)
    )
    stack_args = ", ".join(
        f"'{key}', bigint({key}), bigint(call_{key})" for key in DENORMALISED_KEYS
    )
    return (
        lookup_join(
            warehouse.with_few_copies(MOVEMENTS),
            calls,
            "port_call_id",
            row_id="cargo_movement_id",
        )
        .filter(
            sql_or(f"{key} IS DISTINCT FROM call_{key}" for key in DENORMALISED_KEYS)
        )
        .selectExpr(
            "cargo_movement_id",
            "port_call_id",
            f"stack({len(DENORMALISED_KEYS)}, {stack_args}) AS (column_name, movement_value, call_value)",
        )
        .filter("movement_value IS DISTINCT FROM call_value")
        .distinct()
    )


def dimension_mismatches(warehouse: Warehouse) -> DataFrame:
    """Find rows whose port differs from their terminal's, or size class from their vessel's. Nulls are ignored."""
    mismatch_dfs = []
    for column, (dimension, tables) in IMPLIED_KEYS.items():
        join_key = dimension.id_column
        lookup_df = warehouse.table(dimension).selectExpr(
            join_key, f"{column} AS dimension_value"
        )
        for table in tables:
            df = warehouse.with_few_copies(table).selectExpr(
                table.id_column, join_key, f"{column} AS row_value"
            )
            mismatches = lookup_join(
                df, lookup_df, join_key, row_id=table.id_column
            ).filter("row_value != dimension_value")
            mismatch_dfs.append(
                mismatches.selectExpr(
                    f"'{table.name}' AS table_name",
                    f"string({table.id_column}) AS record_key",
                    f"'{column}' AS column_name",
                    "row_value",
                    "dimension_value",
                )
            )
    return union_all(mismatch_dfs).distinct()


def vessel_overlaps(
    warehouse: Warehouse, pooled_vessels: int | Collection[int] = ()
) -> DataFrame:
    """Find calls that overlap an earlier call by the same vessel, each paired with the earlier call that ends last.

    A vessel record that represents many ships, such as all unlisted barges, is expected to produce overlaps. Results
    for these ``pooled_vessels`` are flagged with ``is_pooled``.
    """
    is_valid = "vessel_key IS NOT NULL AND departure_datetime > arrival_datetime"
    columns = ("port_call_id", "vessel_key", "arrival_datetime", "departure_datetime")
    intervals = warehouse.table(CALLS).filter(is_valid).select(*columns)
    return (
        OrderedGroups.of(
            intervals,
            ["vessel_key"],
            ["arrival_datetime", "port_call_id"],
            may_flood=True,
        )
        .without_copies()
        .with_max_before("earlier", "struct(departure_datetime, port_call_id)")
        .rows.filter("arrival_datetime < earlier.departure_datetime")
        .selectExpr(
            "port_call_id",
            "vessel_key",
            "earlier.port_call_id AS earlier_call_id",
            "arrival_datetime AS overlap_from",
            "least(departure_datetime, earlier.departure_datetime) AS overlap_until",
        )
        .withColumn("is_pooled", col("vessel_key").isin(as_list(pooled_vessels)))
    )


def contradicted_call_columns(warehouse: Warehouse) -> DataFrame:
    """Find stored call dates, periods and durations that differ from the values derived from the timestamps."""
    expected_exprs = {
        "date_key": "year(arrival_datetime) * 10000 + month(arrival_datetime) * 100 + day(arrival_datetime)",
        "year": "year(arrival_datetime)",
        "month": "month(arrival_datetime)",
        "berth_waiting_hours": rounded_hours("berth - arrival"),
        "turnaround_hours": rounded_hours("departure - arrival"),
        "at_berth_hours": rounded_hours(
            f"departure - berth - bigint(delay_hours * {MICROS_PER_HOUR})"
        ),
    }
    stack_args = ", ".join(
        f"'{column}', cast({column} AS decimal(14,2)), cast({expr} AS decimal(14,2))"
        for column, expr in expected_exprs.items()
    )
    timestamp_micros = {
        name: F.expr(wall_clock_micros(f"{name}_datetime"))
        for name in ("arrival", "berth", "departure")
    }
    return (
        warehouse.table(CALLS)
        .withColumns(timestamp_micros)
        .selectExpr(
            "port_call_id",
            f"stack({len(expected_exprs)}, {stack_args}) AS (column_name, stored, expected)",
        )
        .filter(f"abs(stored - expected) > {HOURS_TOLERANCE}")
        .selectExpr(
            "port_call_id",
            "column_name",
            "double(stored) AS stored_value",
            "double(expected) AS expected_value",
        )
        .distinct()
    )


def master_log_drift(warehouse: Warehouse) -> DataFrame:
    """Find containers whose master record is missing or disagrees with the status from their latest event."""
    master = warehouse.table(CONTAINERS).selectExpr(
        "container_number", "status AS master_status"
    )
    return (
        get_latest_status(warehouse.table(EVENTS))
        .join(master, "container_number", "left")
        .filter("master_status IS DISTINCT FROM status")
        .selectExpr(
            "container_number", "master_status", "status AS log_status", "last_event_id"
        )
    )


def position_chain_breaks(warehouse: Warehouse) -> DataFrame:
    """Find logged moves that don't start where the container's previous move ended."""
    moves = get_container_histories(
        warehouse,
        "from_position",
        "to_position",
        where="event_type IN ('shift', 'maintenance-block') AND to_position IS NOT NULL",
    )
    return (
        moves.with_previous("previous", "event_id", "to_position")
        .rows.filter(
            "previous IS NOT NULL AND from_position IS DISTINCT FROM previous.to_position"
        )
        .selectExpr(
            "event_id",
            "container_number",
            "previous.event_id AS previous_event_id",
            "previous.to_position AS expected_position",
            "from_position",
        )
    )
