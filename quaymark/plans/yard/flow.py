"""Container flow through the terminals, reconstructed from the event log."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from quaymark.functions.conditions import case_when
from quaymark.functions.containers import IS_EXIT, IS_ON_SITE
from quaymark.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hours_between,
    timestamp_literal,
    utc_date,
    wall_clock_micros,
)
from quaymark.model.tables import CONTAINERS, EVENTS, TERMINALS
from quaymark.operators.frames import alias_columns, summarise
from quaymark.operators.joins import lookup_join
from quaymark.plans.yard.log import get_container_histories
from quaymark.sources.warehouse import Warehouse

_MAX_PLAUSIBLE_DAYS = 365


def sessionise_visits(warehouse: Warehouse, until: datetime | None = None) -> DataFrame:
    """Sessionise each container's events, optionally up to ``until``, into visits ending with a gate-out or load.

    Events after the last exit form an open visit.
    """
    time_filter = (
        "true" if until is None else f"event_timestamp <= {timestamp_literal(until)}"
    )
    histories = get_container_histories(warehouse, "event_type", where=time_filter)
    visits_df = summarise(
        histories.with_sum_before("earlier_exits", f"int({IS_EXIT})").rows,
        ["container_number", "earlier_exits"],
        entry="min(struct(event_timestamp, event_id, event_type))",
        exit_type=f"max(event_type) FILTER (WHERE {IS_EXIT})",
        ended_at=f"max(event_timestamp) FILTER (WHERE {IS_EXIT})",
        event_count="count(*)",
        shift_count="count_if(event_type = 'shift')",
    )
    visit_start_exprs = {
        "visit_number": "earlier_exits + 1",
        "entry_type": "entry.event_type",
        "started_at": "entry.event_timestamp",
    }
    return visits_df.select(
        "container_number",
        *alias_columns(visit_start_exprs),
        "exit_type",
        "ended_at",
        hours_between("entry.event_timestamp", "ended_at").alias("dwell_hours"),
        "event_count",
        "shift_count",
    )


def find_overstays(warehouse: Warehouse, as_of: datetime, free_days: int) -> DataFrame:
    """Find containers in the master with a visit open for more than ``free_days`` at ``as_of``. Partial days round up.

    ``doubt`` flags unreliable results: either the master's ``status`` shows the container has left, so the log is
    probably missing its exit event, or the visit's start is implausible because it is more than a year old.
    """
    open_visits_df = sessionise_visits(warehouse, until=as_of).filter(
        "ended_at IS NULL"
    )
    dwell_days = f"(unix_micros({timestamp_literal(as_of)}) - unix_micros(started_at) + {MICROS_PER_DAY - 1}) div {MICROS_PER_DAY}"
    overdue_df = open_visits_df.selectExpr(
        "*", f"{dwell_days} - {free_days:d} AS days_over"
    ).filter("days_over > 0")
    warning_conditions = {
        "left_by_master": f"NOT ({IS_ON_SITE})",
        "implausible_start": f"{dwell_days} > {_MAX_PLAUSIBLE_DAYS}",
    }
    master_columns = (
        "container_number",
        "terminal_key",
        "carrier_key",
        "is_reefer",
        "is_hazardous",
    )
    joined_df = lookup_join(overdue_df, warehouse.table(CONTAINERS), "container_number")
    return joined_df.select(
        *master_columns,
        "started_at",
        "days_over",
        "status",
        case_when(warning_conditions).alias("doubt"),
    )


def compute_customs_funnel(warehouse: Warehouse) -> DataFrame:
    """Count containers discharged, released by customs and collected, per terminal and UTC month of discharge.

    A stay lasts from a discharge to the container's next discharge, gate-in, load or gate-out. Each event is assigned
    to the stay in progress when it occurs, and a discharge also starts a new stay.
    """
    event_filter = (
        "event_type IN ('discharge', 'release', 'gate-in', 'load', 'gate-out')"
    )
    event_struct = "struct(event_timestamp, event_id, event_type)"
    histories = get_container_histories(warehouse, "event_type", where=event_filter)
    stay_events_df = histories.with_max_before(
        "opened", f"if(event_type = 'release', NULL, {event_struct})"
    ).rows.selectExpr(
        "container_number",
        "event_timestamp",
        f"stack(2, opened, event_type, {event_struct}, NULL) AS (start, step)",
    )
    stays_df = summarise(
        stay_events_df.filter("start.event_type = 'discharge'").selectExpr(
            "*", "start.event_id AS stay"
        ),
        ["container_number", "stay"],
        discharged_at="min(start.event_timestamp)",
        released_at="min(event_timestamp) FILTER (WHERE step = 'release')",
        collected_at="min(event_timestamp) FILTER (WHERE step = 'gate-out')",
        is_open="count_if(step != 'release') = 0",
    )
    count_exprs = {
        "discharged": "count(*)",
        "released": "count(released_at)",
        "collected": "count(collected_at)",
        "collected_unreleased": "count_if(collected_at IS NOT NULL AND released_at IS NULL)",
        "awaiting_release": "count_if(is_open AND released_at IS NULL)",
        "awaiting_collection": "count_if(is_open AND released_at IS NOT NULL)",
    }
    wait_intervals = {
        "release": ("discharged_at", "released_at"),
        "collect": ("released_at", "collected_at"),
    }
    # Pre-aggregate by container and month before joining to the master, so hot keys contribute few rows.
    monthly_df = summarise(
        stays_df.selectExpr(
            "*", f"trunc({utc_date('discharged_at')}, 'month') AS month_start"
        ),
        ["container_number", "month_start"],
        **count_exprs,
        **{
            f"micros_to_{name}": f"sum(cast(unix_micros({end}) - unix_micros({start}) AS decimal(19)))"
            for name, (start, end) in wait_intervals.items()
        },
    )
    container_terminals_df = warehouse.table(CONTAINERS).select(
        "container_number", "terminal_key"
    )
    return summarise(
        lookup_join(monthly_df, container_terminals_df, "container_number", "left"),
        ["terminal_key", "month_start"],
        **{name: f"sum({name})" for name in count_exprs},
        avg_hours_to_release=f"try_divide(double(sum(micros_to_release)) / {MICROS_PER_HOUR}, sum(released))",
        avg_hours_to_collect=(
            f"try_divide(double(sum(micros_to_collect)) / {MICROS_PER_HOUR}, sum(collected - collected_unreleased))"
        ),
    )


def compute_daily_stock(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Count the containers in stock at each terminal at the end of every UTC day.

    The log is first reduced to each container's latest event per day, limiting even hot keys to one row per day.
    Only days on which a container enters or leaves are aggregated, and running totals fill in the rest.
    """
    cutoff = timestamp_literal(datetime.combine(last_day + timedelta(days=1), time()))
    events_df = warehouse.table(EVENTS).filter(f"event_timestamp < {cutoff}")
    end_of_day_df = summarise(
        events_df.selectExpr(
            "*",
            f"greatest({utc_date('event_timestamp')}, DATE '{first_day}') AS stock_date",
        ),
        ["container_number", "stock_date"],
        in_stock=f"max_by(int(NOT {IS_EXIT}), struct(event_timestamp, event_id))",
    )
    change_expr = "in_stock - lag(in_stock, 1, 0) OVER (PARTITION BY container_number ORDER BY stock_date)"
    master_df = warehouse.table(CONTAINERS).select(
        "container_number", "terminal_key", "is_reefer", "is_hazardous"
    )
    count_filters = {
        "container_count": "true",
        "reefer_count": "is_reefer",
        "hazardous_count": "is_hazardous",
    }
    keys = ["terminal_key", "stock_date"]
    changes_df = summarise(
        lookup_join(
            end_of_day_df.selectExpr("*", f"{change_expr} AS change").filter(
                "change != 0"
            ),
            master_df,
            "container_number",
        ),
        keys,
        **{
            name: f"sum(change) FILTER (WHERE {condition})"
            for name, condition in count_filters.items()
        },
    )
    date_spine_expr = (
        f"explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS stock_date"
    )
    running_window = "OVER (PARTITION BY terminal_key ORDER BY stock_date)"
    return (
        warehouse.table(TERMINALS)
        .selectExpr("terminal_key", date_spine_expr)
        .join(changes_df, keys, "left")
        .selectExpr(
            *keys,
            *(
                f"coalesce(sum({name}) {running_window}, 0) AS {name}"
                for name in count_filters
            ),
        )
    )


def reconcile_lifts(warehouse: Warehouse) -> DataFrame:
    """Reconcile the lifts in the yard log with each call's reported crane moves and berth-to-departure interval."""
    calls_df = warehouse.calls().selectExpr(
        "port_call_id",
        "true AS call_known",
        "crane_moves_total",
        f"{wall_clock_micros('berth_datetime')} AS berthed",
        f"{wall_clock_micros('departure_datetime')} AS departed",
    )
    lifts_df = warehouse.distinct_joined(
        EVENTS,
        "port_call_id",
        "container_number",
        "event_type = 'load' AS is_load",
        "unix_micros(event_timestamp) AS lifted",
        to=calls_df,
        how="left",
        where="event_type IN ('discharge', 'load') AND port_call_id IS NOT NULL",
    )
    return summarise(
        lifts_df,
        ["port_call_id"],
        call_known="count(call_known) > 0",
        discharge_count="count_if(NOT is_load)",
        load_count="count_if(is_load)",
        container_count="count(DISTINCT container_number)",
        crane_moves_total="max(crane_moves_total)",
        unlogged_moves="max(crane_moves_total) - count(*)",
        # Unlike logical OR, bitwise OR returns null whenever the berth or departure time is null.
        lifts_outside_stay="sum(int(lifted < berthed) | int(lifted > departed))",
    )
