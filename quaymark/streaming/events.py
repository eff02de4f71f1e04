"""Streaming queries over the exported container event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quaymark.functions.dates import utc_date, utc_hour
from quaymark.model.tables import EVENTS
from quaymark.operators.frames import summarise
from quaymark.plans.yard.log import LATENESS_THRESHOLD, count_hourly_events
from quaymark.streaming.feed import SPLIT, Feed

LANDED_EVENTS = "landed_events"
HOURLY_COUNTS = "hourly_event_counts"
FINAL_HOURLY_COUNTS = "final_hourly_counts"

LANDED_SCHEMA = {**EVENTS.types, "event_date": "date"}
FINAL_COUNTS_SCHEMA = {
    "window_start": "timestamp",
    "event_type": "string",
    "event_count": "bigint",
}

_COUNTED_COLUMNS = ("event_type", "event_timestamp", "created_at")


def deduplicate_events(feed: Feed) -> DataFrame:
    """Deduplicate events, however late they or their duplicates arrive, and add the UTC ``event_date``."""
    return feed.distinct(EVENTS).selectExpr(
        "*", f"{utc_date('event_timestamp')} AS event_date"
    )


def start_event_landing(feed: Feed) -> StreamingQuery:
    """Start a query that appends deduplicated events to ``landed_events``."""
    return feed.start_landing(LANDED_EVENTS, deduplicate_events(feed))


def start_hourly_counts(feed: Feed) -> StreamingQuery:
    """Start a query that upserts ``hourly_event_counts``. Windows never close, so late events update their counts."""
    events_df = feed.distinct(EVENTS, *_COUNTED_COLUMNS)
    return feed.start_upserting(
        HOURLY_COUNTS, count_hourly_events(events_df), ["window_start", "event_type"]
    )


def compute_final_hourly_counts(
    feed: Feed, cutoff: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Count events per hourly window, emitting each window once, as soon as ``cutoff`` has passed since its end.

    Only events recorded or arriving after the cutoff are dropped; future-dated events are held until their window
    closes. The watermark follows the earlier of ``event_timestamp`` and ``created_at``, so one bad timestamp can't
    close a window early. State is evicted in whole hours, so deduplication state expires together with the counts
    and an open window never loses an event.
    """
    delay_seconds = int((timedelta(hours=1) + cutoff).total_seconds())
    events_df = (
        feed.read(EVENTS, *_COUNTED_COLUMNS)
        .selectExpr(
            "*",
            f"{utc_hour('event_timestamp')} AS hour",
            "least(event_timestamp, created_at) AS clock",
        )
        .filter(f"unix_seconds(created_at) < unix_seconds(hour) + {delay_seconds}")
        .withWatermark("clock", f"{delay_seconds} seconds")
    )
    # Spark applies the watermark to whichever column carries the event-time metadata, so copy it from "clock".
    hour = col("hour").alias(
        "window_start", metadata=events_df.schema["clock"].metadata
    )
    deduped_df = feed.first_arrivals(
        EVENTS, events_df.select("event_id", hour, "event_type", SPLIT), "window_start"
    )
    return summarise(deduped_df, ["window_start", "event_type"], event_count="count(*)")


def start_final_hourly_counts(
    feed: Feed, cutoff: timedelta = LATENESS_THRESHOLD
) -> StreamingQuery:
    """Start a query that appends closed windows to ``final_hourly_counts``. State is only kept for open windows."""
    return feed.start_landing(
        FINAL_HOURLY_COUNTS, compute_final_hourly_counts(feed, cutoff)
    )
