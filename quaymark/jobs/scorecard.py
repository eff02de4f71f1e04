"""End-to-end batch pipeline from CSV files through the warehouse and staging tables to the annual port scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymark.functions.dates import date_key_periods
from quaymark.functions.exact import percent
from quaymark.jobs.load import LoadOptions, replace_tables
from quaymark.model.tables import PORTS
from quaymark.operators.joins import join_dimensions
from quaymark.plans.marts.cargo import PORT_YEAR
from quaymark.plans.marts.figures import (
    aggregate_call_metrics,
    aggregate_cargo_metrics,
    with_cargo_metrics,
)
from quaymark.plans.staging.facts import staged_calls, staged_movements
from quaymark.sources.store import TableStore
from quaymark.sources.warehouse import Warehouse

STAGED_CALLS = "stg_port_calls"
STAGED_MOVEMENTS = "stg_cargo_movements"
SCORECARD = "port_scorecard"


def load_to_scorecard(
    spark: SparkSession, csv_dir: str, target: str, options: LoadOptions | None = None
) -> DataFrame:
    """Load ``csv_dir``, stage the facts and build the port scorecard in one transaction, then return the scorecard."""
    with TableStore(spark, target).transaction() as changes:
        replace_tables(changes, csv_dir, options or LoadOptions())
        warehouse = Warehouse(changes.after)
        changes.replace_all(
            {
                STAGED_CALLS: staged_calls(warehouse),
                STAGED_MOVEMENTS: staged_movements(warehouse),
            }
        )
        calls = changes.after.read(STAGED_CALLS)
        movements = changes.after.read(STAGED_MOVEMENTS)
        changes.replace_all(
            {SCORECARD: _build_scorecard(calls, movements, warehouse.table(PORTS))}
        )
    return changes.after.read(SCORECARD)


def _build_scorecard(
    calls: DataFrame, movements: DataFrame, ports: DataFrame
) -> DataFrame:
    cargo_metrics = aggregate_cargo_metrics(
        movements.withColumns(date_key_periods()), PORT_YEAR
    )
    return join_dimensions(
        with_cargo_metrics(aggregate_call_metrics(calls, PORT_YEAR), cargo_metrics),
        ports,
    ).select(
        "port_key",
        "port_name",
        "year",
        "total_calls",
        "delay_rate_pct",
        "avg_turnaround_hours",
        "movement_count",
        "total_teu",
        "total_cargo_value_usd",
        percent("total_teu", "annual_capacity_teu", 1).alias(
            "capacity_utilisation_pct"
        ),
    )
