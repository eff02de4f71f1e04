"""Shared metric definitions for the marts. Spark prunes any metrics that a mart doesn't select."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quaymark.functions.exact import mean, percent
from quaymark.model.vocabulary import DIRECTION_KEYS
from quaymark.operators.frames import summarise, zero_nulls

DELAYED_CALLS = "count_if(is_delayed = 1)"

CARGO_SUMS = {
    "total_teu": "sum(teu_count)",
    "total_weight_tonnes": "sum(weight_tonnes)",
    "total_cargo_value_usd": "cast(sum(cargo_value_usd) AS decimal(25,0))",
    **{
        f"{name}_teu": f"sum(if(direction_key = {key}, teu_count, NULL))"
        for name, key in DIRECTION_KEYS.items()
    },
    "hazardous_movements": "sum(is_hazardous)",
}
CARGO_METRICS = {
    "movement_count": "count(*)",
    **CARGO_SUMS,
    "unrounded_value_usd": "sum(cargo_value_usd)",
}


def aggregate_call_metrics(
    calls: DataFrame, group_keys: Sequence[str], **extra_metrics: Column | str
) -> DataFrame:
    """Aggregate call counts, delay rates and mean dwell times by ``group_keys``.

    ``delayed_calls`` counts the calls with ``is_delayed = 1``, while ``delay_flags`` sums the raw flag values.
    """
    return summarise(
        calls,
        group_keys,
        total_calls="count(*)",
        delayed_calls=DELAYED_CALLS,
        delay_rate_pct=percent(DELAYED_CALLS, "count(*)", 1),
        delay_flags="sum(is_delayed)",
        delay_flags_pct=percent("sum(is_delayed)", "count(*)", 1),
        avg_waiting_hours=mean("berth_waiting_hours", 2),
        avg_berth_hours=mean("at_berth_hours", 2),
        avg_turnaround_hours=mean("turnaround_hours", 2),
        avg_delay_hours=mean("delay_hours", 2),
        avg_crane_moves=mean("crane_moves_total", 0),
        **extra_metrics,
    )


def aggregate_cargo_metrics(
    movements: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate movements into ``CARGO_METRICS`` by ``group_keys``."""
    return summarise(movements, group_keys, **CARGO_METRICS)


def with_cargo_metrics(df: DataFrame, cargo_metrics: DataFrame) -> DataFrame:
    """Left join the output of ``aggregate_cargo_metrics``, filling null counts and ``CARGO_SUMS`` with 0."""
    join_keys = [name for name in cargo_metrics.columns if name not in CARGO_METRICS]
    return zero_nulls(
        df.join(cargo_metrics, join_keys, "left"), "movement_count", *CARGO_SUMS
    )
