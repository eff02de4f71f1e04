"""Entry points that run each job on the tables in ``data_dir`` and return its result.

``data_dir`` is read-only. Jobs write to ``target``, which also exposes the unmodified tables from ``data_dir``.
Without a ``target``, the job is a dry run that writes to shared scratch space.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from quaymark.jobs import (
    append,
    audit,
    call_updates,
    export,
    monthly_totals,
    publish,
    yard_load,
    yard_service,
)
from quaymark.jobs.yard_service import (
    ACCEPTED_REQUESTS,
    CHECKED_MOVES,
    REFUSED_REQUESTS,
    REQUEST_LOG,
)
from quaymark.model.tables import (
    CALL_UPDATES,
    CALLS,
    CONTAINERS,
    DELIVERY_LINES,
    FACTS,
    REQUESTS,
    RESERVATION_CHANGES,
    RESERVATIONS,
    VESSELS,
)
from quaymark.model.vocabulary import EVENT, GATE_IN, MOVE
from quaymark.operators.frames import summarise, union_all, widen_smallints
from quaymark.plans.yard.effects import LOG_ENTRY_COLUMNS
from quaymark.plans.yard.master import RECORD_COLUMNS
from quaymark.plans.yard.requests import ACCEPTED
from quaymark.sources import deliveries
from quaymark.sources.scratch import create_temporary_target
from quaymark.sources.store import Snapshot, TableStore
from quaymark.sources.warehouse import Warehouse


def calendar_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension, with fiscal periods, seasons and holidays, and return it."""
    return publish.publish_calendar(*_open_warehouse_and_store(spark, data_dir, target))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files of each pending delivery with their row counts and header errors. Nothing is written."""
    return deliveries.describe_files(
        Warehouse.open(spark, data_dir).table(DELIVERY_LINES)
    )


def csv_scan_port_calls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the delivered port-call files into typed rows and store the raw text of malformed lines."""
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    return widen_smallints(
        append.scan_deliveries(store, warehouse.table(DELIVERY_LINES), CALLS).drop(
            "line_text"
        )
    )


def csv_export_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the vessels and both fact tables as CSV files, and return every record."""
    return export.export_csv(
        Warehouse.open(spark, data_dir),
        target or create_temporary_target(spark),
        (VESSELS, *FACTS),
    )


def warehouse_append_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append pending deliveries to the fact tables and return each one's commit status or failure reason."""
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    ledger = append.append_deliveries(store, warehouse.table(DELIVERY_LINES))
    return ledger.select("delivery_id", "outcome", "calls_loaded", "movements_loaded")


def mart_refresh_after_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build monthly totals if missing, append and merge pending deliveries, and return the affected months."""
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    if monthly_totals.MONTHLY_TOTALS not in store.snapshot():
        monthly_totals.refresh_monthly_totals(store)
    append.append_deliveries(store, warehouse.table(DELIVERY_LINES))
    return monthly_totals.refresh_monthly_totals(store)


def publish_bi_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the six dashboard marts, and return their row counts, TEU and calls per year."""
    return publish.publish_marts(*_open_warehouse_and_store(spark, data_dir, target))


def analysis_report_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the results of the seven report queries and return a row count and control total for each."""
    return publish.publish_report(*_open_warehouse_and_store(spark, data_dir, target))


def dq_orphan_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the rows with orphaned foreign keys and return their counts per key."""
    return audit.audit_foreign_keys(*_open_warehouse_and_store(spark, data_dir, target))


def dq_check_violations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the rows that fail a time-order, sign or domain check, and write violation counts per check."""
    return audit.audit_checks(*_open_warehouse_and_store(spark, data_dir, target))


def dq_audit_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    pooled_vessels: int | Collection[int] = (),
) -> DataFrame:
    """Write the findings of all audits and return the number of findings per audit."""
    return audit.run_all_audits(
        *_open_warehouse_and_store(spark, data_dir, target), pooled_vessels
    )


def request_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split requests into valid and invalid tables and return each one's validation result."""
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    validated = yard_service.classify_requests(store, warehouse.distinct(REQUESTS))
    return validated.selectExpr(
        "request_id",
        "endpoint",
        "upper(container_number) AS container_number",
        "verdict",
    )


def container_state_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process all requests in arrival order and return the full container master table."""
    return _read_container_master(_process_requests(spark, data_dir, target))


def container_log_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process all requests in arrival order and return the resulting log entries."""
    return (
        _process_requests(spark, data_dir, target)
        .read(REQUEST_LOG)
        .select(*LOG_ENTRY_COLUMNS)
    )


def container_gate_in_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert and return the containers from gate-in requests. Existing containers change only status and location."""
    snapshot = _process_requests(spark, data_dir, target, GATE_IN)
    gate_ins = _read_for_endpoint(snapshot, ACCEPTED_REQUESTS, GATE_IN)
    gate_in_stats = summarise(
        gate_ins,
        ["container_number"],
        is_new="any(stored_status IS NULL)",
        gate_ins="count(*)",
    )
    return _read_container_master(snapshot).join(gate_in_stats, "container_number")


def container_move_apply(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process yard moves and return each one's outcome with its source and destination positions."""
    snapshot = _process_requests(spark, data_dir, target, MOVE)
    keys = ("request_id", "container_number")
    log_entries, rejected = (
        _read_for_endpoint(snapshot, name, MOVE)
        for name in (REQUEST_LOG, REFUSED_REQUESTS)
    )
    accepted = log_entries.selectExpr(
        *keys, f"'{ACCEPTED}' AS outcome", "from_position", "to_position"
    )
    return union_all([accepted, rejected.select(*keys, "outcome")])


def container_event_apply(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process lifecycle events and return the previous and current status of each affected container."""
    snapshot = _process_requests(spark, data_dir, target, EVENT)
    event_stats = summarise(
        _read_for_endpoint(snapshot, ACCEPTED_REQUESTS, EVENT),
        ["container_number"],
        previous_status="min_by(stored_status, request_id)",
        last_request_id="max(request_id)",
        events_applied="count(*)",
    )
    statuses = event_stats.join(_read_container_master(snapshot), "container_number")
    return statuses.select(
        "container_number",
        "previous_status",
        "status",
        "last_request_id",
        "events_applied",
    )


def maintenance_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split submitted reservations into accepted and rejected tables and return each one's outcome."""
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    validated = yard_service.ingest_reservations(
        store, warehouse.distinct(RESERVATIONS), are_stored=True
    )
    return validated.select("maintenance_id", "terminal_key", "block_code", "outcome")


def maintenance_cancel_apply(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply cancellations and extensions in arrival order and return the current state of every valid reservation."""
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    snapshot = yard_service.apply_reservation_changes(
        store, warehouse.distinct(RESERVATION_CHANGES)
    )
    return yard_service.get_reservations_with_changes(snapshot)


def closed_block_move_guard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process all requests, rejecting moves into inactive or reserved blocks, and return each move's outcome."""
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    snapshot = yard_service.apply_requests(
        store, warehouse.with_few_copies(REQUESTS), guard_blocks=True
    )
    source_positions = _read_for_endpoint(snapshot, REQUEST_LOG, MOVE).select(
        "request_id", "from_position"
    )
    return snapshot.read(CHECKED_MOVES).join(source_positions, "request_id", "left")


def call_updates_apply(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge late-arriving corrections into the calls and their monthly metrics, and return each call's latest state."""
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    return call_updates.get_calls_with_monthly_metrics(
        call_updates.apply_call_updates(store, warehouse.distinct(CALL_UPDATES))
    )


def yard_tables_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the yard tables and their dimensions with all constraints enforced, and return each record's outcome."""
    return yard_load.load_yard(
        Warehouse.open(spark, data_dir), target or create_temporary_target(spark)
    )


def _open_warehouse_and_store(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Warehouse, TableStore]:
    return Warehouse.open(spark, data_dir), TableStore(
        spark, target or create_temporary_target(spark), origin=data_dir
    )


def _process_requests(
    spark: SparkSession, data_dir: str, target: str | None, endpoint: str | None = None
) -> Snapshot:
    warehouse, store = _open_warehouse_and_store(spark, data_dir, target)
    return yard_service.apply_requests(
        store, warehouse.with_few_copies(REQUESTS), endpoint
    )


def _read_for_endpoint(snapshot: Snapshot, name: str, endpoint: str) -> DataFrame:
    return snapshot.read(name).filter(f"endpoint = '{endpoint}'")


def _read_container_master(snapshot: Snapshot) -> DataFrame:
    return Warehouse(snapshot).table(CONTAINERS).select(*RECORD_COLUMNS)
