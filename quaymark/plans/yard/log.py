"""Queries over the container event log.

Events have two orderings: ``event_id`` gives the recording order and ``event_timestamp`` the event-time order. The log
is heavily skewed on one key, the placeholder for unreadable container numbers.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from quaymark.functions.conditions import map_column_values, sql_in
from quaymark.functions.containers import (
    POSITION_PARTS,
    encode_position,
    matches_container_numbers,
    parse_position,
    status_after,
)
from quaymark.functions.dates import (
    MICROS_PER_SECOND,
    timestamp_literal,
    utc_date,
    utc_hour,
)
from quaymark.functions.percentiles import percentile_aggregates
from quaymark.model.tables import CONTAINERS, EVENTS
from quaymark.model.vocabulary import EVENT_TYPES, STATUS_AFTER_EVENT
from quaymark.operators.frames import alias_columns, summarise
from quaymark.operators.joins import lookup_join
from quaymark.operators.ordered import OrderedGroups
from quaymark.sources.warehouse import Warehouse

# An event is late if its recording lag exceeds this threshold.
LATENESS_THRESHOLD = timedelta(hours=2)

# HyperLogLog sketches use 2 ** 14 registers, for a standard error under 1%.
_SKETCH_BITS = 14

_LAG_MICROS = "(unix_micros(created_at) - unix_micros(event_timestamp))"
_IS_LATE = f"{_LAG_MICROS} > {LATENESS_THRESHOLD // timedelta(microseconds=1)}"
_HAS_KNOWN_TYPE = sql_in("event_type", EVENT_TYPES)


def get_container_histories(
    warehouse: Warehouse, *columns: str, where: str = "true"
) -> OrderedGroups:
    """Return each container's deduplicated events in event-time order, with the given ``columns``."""
    order_columns = ["event_timestamp", "event_id"]
    events = (
        warehouse.table(EVENTS)
        .filter(where)
        .select("container_number", *order_columns, *columns)
    )
    return OrderedGroups.of(
        events, ["container_number"], order_columns, may_flood=True
    ).without_copies()


def get_recent_events(
    warehouse: Warehouse,
    limit: int = 50,
    container_numbers: str | Collection[str] | None = None,
) -> DataFrame:
    """Return the latest ``limit`` events per container, ranked from 1 and optionally filtered by ``container_numbers``.

    Spark's window group limit keeps only the top ``limit`` rows per container in each task before the shuffle, which
    mitigates skew. If ``limit`` exceeds the threshold for that optimisation, hot keys are ranked in slices instead.
    """
    events = (
        warehouse.with_few_copies(EVENTS)
        if container_numbers is None
        else warehouse.distinct(EVENTS)
    )
    events = events.filter(matches_container_numbers(container_numbers))
    if limit <= int(
        warehouse.spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        recency_window = "OVER (PARTITION BY container_number ORDER BY event_timestamp DESC, event_id DESC)"
        ranked = events.selectExpr(
            "*",
            f"dense_rank() {recency_window} AS recency_rank",
            f"row_number() {recency_window} > rank() {recency_window} AS is_copy",
        ).filter("NOT is_copy")
    else:
        with_sort_keys = events.selectExpr(
            "*", "~unix_micros(event_timestamp) AS age", "~event_id AS id_age"
        )
        histories = OrderedGroups.of(
            with_sort_keys, ["container_number"], ["age", "id_age"]
        ).without_copies()
        ranked = histories.with_sum_before("newer", "1").rows.selectExpr(
            "*", "newer + 1 AS recency_rank"
        )
    return ranked.filter(f"recency_rank <= {limit:d}").selectExpr(
        *EVENTS.columns, "int(recency_rank) AS recency_rank"
    )


def get_latest_status(events: DataFrame, *, by_event_time: bool = False) -> DataFrame:
    """Return each container's latest ``status`` and event id, by recording order unless ``by_event_time`` is set.

    Event types are encoded as integers so that Spark can use hash aggregation and avoid a sort.
    """
    order_expr = "struct(event_timestamp, event_id)" if by_event_time else "event_id"
    type_number = map_column_values(
        "event_type",
        {event_type: index for index, event_type in enumerate(EVENT_TYPES)},
    )
    latest = summarise(
        events.filter(_HAS_KNOWN_TYPE).withColumn("type_number", type_number),
        ["container_number"],
        type_number=f"max_by(type_number, {order_expr})",
        last_event_id=f"max_by(event_id, {order_expr})",
    )
    status = map_column_values(
        "type_number", dict(enumerate(STATUS_AFTER_EVENT.values()))
    )
    return latest.select("container_number", status.alias("status"), "last_event_id")


def get_status_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each container's status at ``as_of``, both by recording time (recorded) and by event time (actual)."""
    recorded_filter = f"created_at <= {timestamp_literal(as_of)}"
    actual_filter = f"event_timestamp <= {timestamp_literal(as_of)}"
    latest = summarise(
        events.filter(f"{_HAS_KNOWN_TYPE} AND ({recorded_filter} OR {actual_filter})"),
        ["container_number"],
        recorded=f"max(struct(event_id, event_type)) FILTER (WHERE {recorded_filter})",
        actual=f"max(struct(event_timestamp, event_id, event_type)) FILTER (WHERE {actual_filter})",
    )
    columns = {
        "recorded_event_id": "recorded.event_id",
        "recorded_status": status_after("recorded.event_type"),
        "actual_event_id": "actual.event_id",
        "actual_status": status_after("actual.event_type"),
    }
    return latest.select("container_number", *alias_columns(columns))


def parse_logged_positions(warehouse: Warehouse) -> DataFrame:
    """Return one row per logged position with its parts and canonical form (no leading zeros), or nulls if malformed."""
    events = warehouse.distinct(
        EVENTS,
        "from_position",
        "to_position",
        where="from_position IS NOT NULL OR to_position IS NOT NULL",
    )
    return (
        events.selectExpr(
            "event_id",
            "stack(2, 'from', from_position, 'to', to_position) AS (side, position_text)",
        )
        .filter("position_text IS NOT NULL")
        .withColumn("parts", parse_position("position_text"))
        .selectExpr(
            "event_id",
            "side",
            "position_text",
            "parts IS NOT NULL AS well_formed",
            "parts.*",
        )
        .withColumn("canonical_position", encode_position(*POSITION_PARTS))
    )


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count total and late events per type and UTC hour. ``events`` must be deduplicated and may be a stream."""
    windowed = events.selectExpr("*", f"{utc_hour('event_timestamp')} AS window_start")
    return summarise(
        windowed,
        ["window_start", "event_type"],
        event_count="count(*)",
        late_count=f"count_if({_IS_LATE})",
    )


def compute_recording_lag(warehouse: Warehouse) -> DataFrame:
    """Compute recording lag statistics in seconds, per event type and UTC month of recording."""
    events = warehouse.distinct(
        EVENTS,
        "event_type",
        f"trunc({utc_date('created_at')}, 'month') AS month_start",
        f"{_LAG_MICROS} / {MICROS_PER_SECOND} AS lag_seconds",
    )
    return summarise(
        events,
        ["event_type", "month_start"],
        event_count="count(*)",
        late_count=f"count_if(lag_seconds > {LATENESS_THRESHOLD.total_seconds()})",
        min_lag_seconds="min(lag_seconds)",
        max_lag_seconds="max(lag_seconds)",
        **percentile_aggregates("lag_seconds", "lag_seconds"),
    )


def estimate_distinct_containers(warehouse: Warehouse) -> DataFrame:
    """Estimate the distinct count of containers with events, cubed by port and UTC month. Null keys denote totals.

    One HyperLogLog sketch is built per port and month. Totals merge those sketches to avoid rescanning the events.
    """
    group_keys = ["port_key", "month_start"]
    time_range_aggs = {
        "first_event_at": "min(first_event_at)",
        "last_event_at": "max(last_event_at)",
    }
    container_months = summarise(
        warehouse.table(EVENTS).selectExpr(
            "*", f"trunc({utc_date('event_timestamp')}, 'month') AS month_start"
        ),
        ["container_number", "month_start"],
        first_event_at="min(event_timestamp)",
        last_event_at="max(event_timestamp)",
    )
    container_ports = warehouse.table(CONTAINERS).select("container_number", "port_key")
    with_ports = lookup_join(container_months, container_ports, "container_number")
    sketches = summarise(
        with_ports,
        group_keys,
        sketch=f"hll_sketch_agg(xxhash64(container_number), {_SKETCH_BITS})",
        **time_range_aggs,
    )
    cube_aggs = {
        "approx_containers": "hll_sketch_estimate(hll_union_agg(sketch))",
        **time_range_aggs,
    }
    return sketches.cube(*group_keys).agg(*alias_columns(cube_aggs))
