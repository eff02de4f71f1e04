"""Streaming jobs for port calls and cargo movements. Rows are deduplicated by ID and late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quaymark.functions.bands import turnaround_band
from quaymark.functions.dates import date_key_periods, is_booked_in, is_calendar_day
from quaymark.functions.exact import mean
from quaymark.model.tables import CALLS, MOVEMENTS, PORTS
from quaymark.operators.frames import summarise, union_all, zero_nulls
from quaymark.operators.joins import filter_to_key_range, lookup_join, join_dimensions
from quaymark.plans.analysis import alerts
from quaymark.plans.marts.cargo import PORT_MONTH
from quaymark.plans.marts.figures import DELAYED_CALLS
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import Snapshot, Transaction
from quaymark.streaming.feed import Feed

DELAY_ALERTS = "delay_alerts"
LIVE_THROUGHPUT = "live_monthly_throughput"
ARRIVED_CALLS = "arrived_calls"
MATCHED_MOVEMENTS = "matched_movements"
EARLY_MOVEMENTS = "early_movements"


def start_delay_alerts(
    feed: Feed, threshold_hours: int = alerts.THRESHOLD_HOURS
) -> StreamingQuery:
    """Append one row to ``delay_alerts`` per delayed call over the threshold. Only their IDs are kept in state."""

    def append_alerts(calls: DataFrame, txn: Transaction, _: Scratch) -> None:
        txn.append(
            DELAY_ALERTS,
            txn.write(alerts.build_alerts(feed.still_tables(), calls, threshold_hours)),
        )

    return feed.start(
        DELAY_ALERTS,
        feed.distinct(CALLS, where=alerts.build_overdue_condition(threshold_hours)),
        append_alerts,
    )


def start_monthly_throughput(feed: Feed) -> StreamingQuery:
    """Upsert call, delay, turnaround and cargo metrics per port and month into ``live_monthly_throughput``."""
    warehouse = feed.still_tables()
    period = warehouse.period
    calls = feed.distinct(
        CALLS, *PORT_MONTH, "is_delayed", "turnaround_hours", where=is_booked_in(period)
    )
    movements = feed.distinct(
        MOVEMENTS, "port_key", "date_key", "teu_count", where=is_calendar_day(period)
    )
    facts = union_all([calls, movements.withColumns(date_key_periods())])
    monthly_metrics = summarise(
        join_dimensions(facts, warehouse.table(PORTS).select("port_key")),
        PORT_MONTH,
        total_calls="count(port_call_id)",
        delayed_calls=DELAYED_CALLS,
        avg_turnaround_hours=mean("turnaround_hours", 2),
        movement_count="count(cargo_movement_id)",
        total_teu="sum(teu_count)",
    )
    return feed.start_upserting(
        LIVE_THROUGHPUT,
        zero_nulls(monthly_metrics, "avg_turnaround_hours", "total_teu"),
        PORT_MONTH,
    )


def start_cargo_matching(feed: Feed) -> StreamingQuery:
    """Append each movement to ``matched_movements`` once its port call has been received.

    An unbounded stream-stream join would keep every movement in state indefinitely and send all movements of a hot
    call to one task. Instead, a movement received before its call is appended to ``early_movements``. That table is
    append-only: each call arrives once, so a batch only looks up the movements that match its own new calls.
    """

    def match_movements(batch_df: DataFrame, txn: Transaction, _: Scratch) -> None:
        new_calls = zero_nulls(
            batch_df.filter("call IS NOT NULL").select("call.*"), "turnaround_hours"
        ).select(
            "port_call_id",
            col("terminal_key").alias("call_terminal_key"),
            "arrival_datetime",
            turnaround_band().alias("turnaround_band"),
        )
        written_calls = txn.write(new_calls)
        txn.append(ARRIVED_CALLS, written_calls)
        new_movements = batch_df.filter("movement IS NOT NULL").select("movement.*")
        joined = _join_calls(new_movements, txn.after.read(ARRIVED_CALLS), "left")
        txn.append_split(joined, "matched", MATCHED_MOVEMENTS, EARLY_MOVEMENTS)
        if EARLY_MOVEMENTS in txn.before:
            batch_calls = written_calls.read(feed.spark)
            early_movements = filter_to_key_range(
                txn.before.read(EARLY_MOVEMENTS), batch_calls, "port_call_id"
            )
            txn.append(
                MATCHED_MOVEMENTS,
                txn.write(_join_calls(early_movements, batch_calls, "inner")),
            )

    calls = feed.distinct(
        CALLS, "terminal_key", "arrival_datetime", "turnaround_hours"
    ).selectExpr("struct(*) AS call")
    movements = feed.distinct(MOVEMENTS).selectExpr("struct(*) AS movement")
    return feed.start(MATCHED_MOVEMENTS, union_all([calls, movements]), match_movements)


def get_pending_movements(snapshot: Snapshot) -> DataFrame:
    """Return the movements whose port call has not been received yet."""
    calls = snapshot.read(ARRIVED_CALLS).select("port_call_id")
    return lookup_join(
        snapshot.read(EARLY_MOVEMENTS),
        calls,
        "port_call_id",
        "left_anti",
        row_id="cargo_movement_id",
    )


def _join_calls(movements: DataFrame, calls: DataFrame, how: str) -> DataFrame:
    joined = lookup_join(
        movements.select(*MOVEMENTS.columns),
        calls,
        "port_call_id",
        how,
        row_id="cargo_movement_id",
    )
    return joined.selectExpr("*", "turnaround_band IS NOT NULL AS matched")
