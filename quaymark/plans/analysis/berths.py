"""Berth utilisation metrics per terminal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quaymark.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_div,
    wall_clock_micros,
)
from quaymark.functions.exact import positive_or_null
from quaymark.model.tables import TERMINALS
from quaymark.operators.frames import summarise, zero_nulls
from quaymark.sources.warehouse import Warehouse


def compute_monthly_berth_utilisation(warehouse: Warehouse) -> DataFrame:
    """Compute occupied hours, utilisation and peak concurrent vessels per terminal and month.

    Occupancy is a running sum of berthing (+1) and departure (-1) events. Events are pre-aggregated by terminal and
    day before the running sum across days, which avoids skew from sending a busy terminal's calls to a single task.
    """
    period = warehouse.period
    explode_days = (
        f"explode(sequence(DATE '{period.first_day}', DATE '{period.last_day}')) AS day"
    )
    spine = warehouse.table(TERMINALS).selectExpr(
        "terminal_key", "berths", explode_days
    )
    daily_deltas = spine.join(
        _aggregate_daily_deltas(warehouse), ["terminal_key", "day"], "left"
    )
    occupancy = zero_nulls(
        daily_deltas, "net_change", "peak_change", "added_micros"
    ).selectExpr(
        "*",
        "year(day) AS year",
        "month(day) AS month",
        "sum(net_change) OVER (PARTITION BY terminal_key ORDER BY day) - net_change AS alongside_before",
    )
    hours = f"double(sum(added_micros + cast(alongside_before AS decimal(19)) * {MICROS_PER_DAY})) / {MICROS_PER_HOUR}"
    return summarise(
        occupancy,
        ["terminal_key", "year", "month"],
        occupied_hours=hours,
        utilisation_pct=f"100 * {hours} / ({positive_or_null('max(berths)')} * 24 * count(*))",
        peak_vessels="max(alongside_before + peak_change)",
    )


def _aggregate_daily_deltas(warehouse: Warehouse) -> DataFrame:
    """Return the net and peak change in berthed vessels, and the berth microseconds added, per terminal and day."""
    period = warehouse.period
    start = _to_epoch_micros(period.first_day)
    end = _to_epoch_micros(period.last_day) + MICROS_PER_DAY
    intervals = warehouse.calls(where="departure_datetime > berth_datetime").selectExpr(
        "terminal_key",
        f"greatest({wall_clock_micros('berth_datetime')}, {start}) AS berthed",
        f"greatest({wall_clock_micros('departure_datetime')}, {start}) AS departed",
    )
    events = intervals.selectExpr(
        "terminal_key", "stack(2, berthed, 1, departed, -1) AS (at, step)"
    ).filter(f"at < {end}")
    deltas = summarise(events, ["terminal_key", "at"], change="sum(step)").selectExpr(
        "terminal_key",
        "change",
        f"date_from_unix_date(int({floor_div('at', MICROS_PER_DAY)})) AS day",
        f"pmod(at, {MICROS_PER_DAY}) AS time_of_day",
    )
    return summarise(
        deltas.selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY terminal_key, day ORDER BY time_of_day) AS so_far",
        ),
        ["terminal_key", "day"],
        net_change="sum(change)",
        # The previous day's closing occupancy only counts towards the peak if there is no event at exactly midnight.
        peak_change="greatest(max(so_far), if(min(time_of_day) > 0, 0, NULL))",
        added_micros=f"sum(cast(change AS decimal(14)) * ({MICROS_PER_DAY} - time_of_day))",
    )


def _to_epoch_micros(day: date) -> int:
    return (day - date(1970, 1, 1)).days * MICROS_PER_DAY
