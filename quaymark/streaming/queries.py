"""Entry points that run a streaming job over the files currently in ``data_dir`` and return its output table.

Rerunning with the same ``target`` resumes the job and reads only new files. Without a target, it is a trial run that
writes to shared scratch space. To keep a job running, call its ``start_`` function with a ``Feed`` that has an interval.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaymark.functions.containers import MASTER_POSITION
from quaymark.jobs.yard_service import ACCEPTED_REQUESTS, REFUSED_REQUESTS, REQUEST_LOG
from quaymark.model.tables import CONTAINERS, EVENTS
from quaymark.operators.frames import summarise, union_all
from quaymark.operators.joins import lookup_join
from quaymark.plans.yard.effects import LOG_ENTRY_COLUMNS
from quaymark.sources.scratch import create_temporary_target
from quaymark.sources.warehouse import Warehouse
from quaymark.streaming import events, facts, yard
from quaymark.streaming.feed import Feed


def stream_event_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate and land the exported event log, then return the landed events."""
    feed = _run_until_caught_up(events.start_event_landing, spark, data_dir, target)
    return feed.landed(events.LANDED_EVENTS, events.LANDED_SCHEMA)


def stream_hourly_event_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return event counts per type and hour, updated as late events arrive."""
    return _run_until_caught_up(
        events.start_hourly_counts, spark, data_dir, target
    ).store.read(events.HOURLY_COUNTS)


def stream_hourly_counts_with_cutoff(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return event counts per type and hour, finalised by a two-hour watermark. The latest windows remain open."""
    feed = _run_until_caught_up(
        events.start_final_hourly_counts, spark, data_dir, target
    )
    return feed.landed(events.FINAL_HOURLY_COUNTS, events.FINAL_COUNTS_SCHEMA)


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return one alert for each delayed call whose turnaround exceeded the threshold."""
    return _run_until_caught_up(
        facts.start_delay_alerts, spark, data_dir, target
    ).store.read(facts.DELAY_ALERTS)


def stream_monthly_throughput(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current call, delay, turnaround and cargo metrics per port and month."""
    return _run_until_caught_up(
        facts.start_monthly_throughput, spark, data_dir, target
    ).store.read(facts.LIVE_THROUGHPUT)


def stream_cargo_call_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return every movement, enriched with its call's terminal, arrival time and turnaround band where matched."""
    snapshot = _run_until_caught_up(
        facts.start_cargo_matching, spark, data_dir, target
    ).store.snapshot()
    return union_all(
        [snapshot.read(facts.MATCHED_MOVEMENTS), facts.get_pending_movements(snapshot)]
    ).select(
        "cargo_movement_id",
        "port_call_id",
        "teu_count",
        "matched",
        "call_terminal_key",
        "arrival_datetime",
        "turnaround_band",
    )


def stream_event_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return every posted lifecycle event with its outcome: accepted into the log, or the rejection reason."""
    snapshot = _run_until_caught_up(
        yard.start_event_intake, spark, data_dir, target
    ).store.snapshot()
    outcomes = union_all(
        snapshot.read(name) for name in (ACCEPTED_REQUESTS, REFUSED_REQUESTS)
    )
    return outcomes.select(
        "request_id", "container_number", "event_type", "event_timestamp", "outcome"
    )


def stream_container_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the status, location and applied request count of each container changed by requests."""
    snapshot = _run_until_caught_up(
        yard.start_container_state, spark, data_dir, target
    ).store.snapshot()
    changed_containers = (
        Warehouse(snapshot)
        .table(CONTAINERS)
        .join(snapshot.read(yard.CONTAINER_EFFECTS), "container_number")
    )
    return changed_containers.selectExpr(
        "container_number",
        "status",
        "port_key",
        "terminal_key",
        *MASTER_POSITION,
        "requests_applied",
        "last_request.request_id AS last_request_id",
    )


def stream_yard_occupancy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current occupancy of each active yard block."""
    blocks = _run_until_caught_up(
        yard.start_yard_occupancy, spark, data_dir, target
    ).store.read(yard.LIVE_OCCUPANCY)
    return blocks.select(
        "yard_block_id",
        "terminal_key",
        "block_code",
        "capacity",
        "occupied",
        "occupancy_pct",
    )


def stream_yard_service(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each log entry added by the streaming yard service, with its container's state and log entry count."""
    snapshot = _run_until_caught_up(
        yard.start_yard_service, spark, data_dir, target
    ).store.snapshot()
    warehouse = Warehouse(snapshot)
    state_columns = ("status", "terminal_key", *MASTER_POSITION)
    state_exprs = (
        f"{name} AS master_{name.removeprefix('current_')}" for name in state_columns
    )
    entry_counts = summarise(
        warehouse.table(EVENTS), CONTAINERS.key, log_entries="count(DISTINCT event_id)"
    )
    containers = (
        warehouse.table(CONTAINERS)
        .selectExpr(*CONTAINERS.key, *state_exprs)
        .join(entry_counts, CONTAINERS.key)
    )
    added_entries = lookup_join(
        snapshot.read(REQUEST_LOG), containers, CONTAINERS.key, row_id="request_id"
    )
    return added_entries.select(*LOG_ENTRY_COLUMNS, *containers.columns[1:])


def _run_until_caught_up(
    start: Callable[[Feed], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    target: str | None,
) -> Feed:
    feed = Feed(spark, data_dir, target or create_temporary_target(spark))
    start(feed).awaitTermination()
    return feed
