"""Container yard queries over the tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quaymark.functions.conditions import as_list
from quaymark.model.tables import CONTAINERS, EVENTS, REQUESTS
from quaymark.plans.yard import flow, log, maintenance, master, occupancy, slots
from quaymark.sources.warehouse import Warehouse

# Default dates for the standard year-end reports: the master snapshot time, the start of that quarter and the event
# log's date range. The CLI uses the current time instead.
MASTER_SNAPSHOT_TIME = datetime(2024, 12, 1, tzinfo=timezone.utc)
QUARTER_START = datetime(2024, 10, 1, tzinfo=timezone.utc)
FIRST_LOG_DAY = date(2024, 6, 1)
LAST_LOG_DAY = date(2024, 11, 30)


def container_lookup(
    spark: SparkSession, data_dir: str, *, numbers: str | Collection[str] | None = None
) -> DataFrame:
    """Look up master records by container number, case-insensitively. Defaults to all numbers in the request feed."""
    warehouse = Warehouse.open(spark, data_dir)
    if numbers is None:
        requests = warehouse.table(REQUESTS)
    else:
        requests = spark.createDataFrame(
            pa.table({"container_number": pa.array(as_list(numbers), pa.string())})
        )
    return master.find_containers(requests, warehouse.table(CONTAINERS))


def container_event_history(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 50,
    numbers: str | Collection[str] | None = None,
) -> DataFrame:
    """Return the latest ``limit`` events per container, optionally filtered by container number."""
    return log.get_recent_events(Warehouse.open(spark, data_dir), limit, numbers)


def container_current_state(
    spark: SparkSession, data_dir: str, *, by_event_time: bool = False
) -> DataFrame:
    """Derive each container's latest status from the event log alone, by recording order or by event time."""
    return log.get_latest_status(
        Warehouse.open(spark, data_dir).table(EVENTS), by_event_time=by_event_time
    )


def container_status_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = QUARTER_START
) -> DataFrame:
    """Return each container's status at ``moment``, both as recorded then and including late-arriving events."""
    return log.get_status_as_of(Warehouse.open(spark, data_dir).table(EVENTS), moment)


def event_position_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged position into block, row, bay and tier, flagging malformed values."""
    return log.parse_logged_positions(Warehouse.open(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late events per type and hour over the full log, to validate or backfill the streaming counts."""
    warehouse = Warehouse.open(spark, data_dir)
    return log.count_hourly_events(
        warehouse.distinct(EVENTS, "event_type", "event_timestamp", "created_at")
    )


def recording_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recording lag statistics per event type and month."""
    return log.compute_recording_lag(Warehouse.open(spark, data_dir))


def distinct_containers_handled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct containers handled per port and month, with totals."""
    return log.estimate_distinct_containers(Warehouse.open(spark, data_dir))


def container_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's terminal visits with their dwell time and number of yard moves."""
    return flow.sessionise_visits(Warehouse.open(spark, data_dir))


def container_overstays(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = MASTER_SNAPSHOT_TIME,
    free_days: int = 7,
) -> DataFrame:
    """Return containers whose dwell time at a terminal exceeds ``free_days``, with the number of excess days."""
    return flow.find_overstays(Warehouse.open(spark, data_dir), moment, free_days)


def customs_clearance_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discharged containers that are released, collected or still waiting, per terminal and month."""
    return flow.compute_customs_funnel(Warehouse.open(spark, data_dir))


def yard_daily_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_LOG_DAY,
    last_day: date = LAST_LOG_DAY,
) -> DataFrame:
    """Return end-of-day counts of total, reefer and hazardous containers per terminal."""
    return flow.compute_daily_stock(
        Warehouse.open(spark, data_dir), first_day, last_day
    )


def call_lift_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged lifts with the crane moves and berth times reported for each port call."""
    return flow.reconcile_lifts(Warehouse.open(spark, data_dir))


def yard_block_occupancy(
    spark: SparkSession, data_dir: str, *, terminal_key: int | None = None
) -> DataFrame:
    """Compute the occupancy of each active block."""
    warehouse = Warehouse.open(spark, data_dir)
    container_counts = occupancy.count_containers_per_block(warehouse.table(CONTAINERS))
    return occupancy.compute_block_occupancy(
        occupancy.get_active_blocks(warehouse, terminal_key), container_counts
    )


def yard_bay_occupancy(
    spark: SparkSession, data_dir: str, *, terminal_key: int | None = None
) -> DataFrame:
    """Compute the occupancy of each bay in the active blocks."""
    warehouse = Warehouse.open(spark, data_dir)
    return occupancy.compute_bay_occupancy(
        occupancy.get_active_blocks(warehouse, terminal_key),
        warehouse.table(CONTAINERS),
    )


def yard_usable_capacity(
    spark: SparkSession, data_dir: str, *, moment: datetime = MASTER_SNAPSHOT_TIME
) -> DataFrame:
    """Compute the available capacity per terminal and block type, net of maintenance closures."""
    return occupancy.compute_usable_capacity(Warehouse.open(spark, data_dir), moment)


def yard_placement_violations(
    spark: SparkSession, data_dir: str, *, moment: datetime = MASTER_SNAPSHOT_TIME
) -> DataFrame:
    """Find containers that are in an unknown, closed or unsuitable block, outside its grid, or sharing a slot."""
    return occupancy.find_placement_violations(Warehouse.open(spark, data_dir), moment)


def yard_slot_assignment(
    spark: SparkSession, data_dir: str, *, moment: datetime = MASTER_SNAPSHOT_TIME
) -> DataFrame:
    """Assign each waiting container a free slot in a suitable, open block."""
    return slots.assign_slots(Warehouse.open(spark, data_dir), moment)


def active_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = MASTER_SNAPSHOT_TIME,
    terminal_key: int | None = None,
) -> DataFrame:
    """Return the reservations active at ``moment``, optionally filtered by terminal."""
    return maintenance.get_active_reservations(
        Warehouse.open(spark, data_dir), moment, terminal_key
    )


def maintenance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that moved a container into a block while it was closed."""
    return maintenance.find_reservation_conflicts(Warehouse.open(spark, data_dir))


def maintenance_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous closure intervals for each block."""
    return maintenance.merge_closure_intervals(Warehouse.open(spark, data_dir))
