"""Datasets for the carrier intelligence page. Port filters change the share denominator; alliance filters do not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, bool_or, col, desc, inline, lit, row_number

from quaymark.functions.conditions import as_list
from quaymark.functions.dates import is_calendar_day
from quaymark.functions.exact import as_decimal, percent
from quaymark.model.constraints import foreign_keys
from quaymark.model.period import Period
from quaymark.model.tables import CALLS
from quaymark.operators.frames import summarise
from quaymark.plans.dashboards.slicers import SlicerValue, chosen_years, apply_slicers
from quaymark.plans.marts import catalog
from quaymark.plans.marts.vessels import enrich_calls
from quaymark.plans.quality.keys import flag_orphans
from quaymark.plans.staging.calendar import expand_by_year
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse


def compute_latest_year_shares(
    warehouse: Warehouse, alliance: SlicerValue = None, **slicers: SlicerValue
) -> DataFrame:
    """Compute carrier and alliance shares of TEU across ports for the latest selected year with cargo."""
    shares = apply_slicers(
        catalog.MARKET_SHARE.of(warehouse, chosen_years(slicers)), **slicers
    )
    carriers = summarise(
        shares,
        ["year", "carrier_name", "alliance"],
        carrier_teu="coalesce(sum(carrier_teu), 0)",
    )
    yearly = carriers.selectExpr(
        "*",
        "sum(carrier_teu) OVER (PARTITION BY year) AS year_teu",
        "sum(carrier_teu) OVER (PARTITION BY year, alliance) AS alliance_teu",
    ).select(
        *carriers.columns,
        percent("carrier_teu", "year_teu", 2).alias("teu_share_pct"),
        "alliance_teu",
        percent("alliance_teu", "year_teu", 2).alias("alliance_share_pct"),
    )
    # Each year has only one row per carrier. Selecting the latest year from these avoids a second fact table scan.
    latest = (
        summarise(yearly, ["year"], carriers="collect_list(struct(*))")
        .orderBy(desc("year"))
        .limit(1)
    )
    return apply_slicers(latest.select(inline("carriers")), alliance=alliance)


def compute_carrier_benchmark(
    warehouse: Warehouse, **slicers: SlicerValue
) -> DataFrame:
    """Compute unrounded mean turnaround and delay rate per carrier, sorted by descending delay rate."""
    return summarise(
        apply_slicers(
            catalog.DWELL_ANALYSIS.of(warehouse, chosen_years(slicers)), **slicers
        ),
        ["carrier_name"],
        total_calls="count(*)",
        avg_turnaround_hours="double(sum(turnaround_hours)) / nullif(count(turnaround_hours), 0)",
        delay_rate="avg(is_delayed)",
    ).orderBy(desc("delay_rate"))


def compute_top_carrier_share_change(
    warehouse: Warehouse,
    top: int = 5,
    year: SlicerValue = None,
    alliance: SlicerValue = None,
    **slicers: SlicerValue,
) -> DataFrame:
    """Compute the top carriers' TEU share per selected year and its year-over-year change in percentage points.

    Carriers are ranked by total TEU over the whole period, regardless of the year filter.
    """
    period = warehouse.period
    shares = apply_slicers(
        catalog.MARKET_SHARE.of(warehouse), **slicers
    ).withColumnRenamed("year", "cargo_year")
    carrier_years = summarise(
        expand_by_year(shares, period),
        ["carrier_name", "year"],
        carrier_teu="coalesce(sum(carrier_teu) FILTER (WHERE cargo_year = year), 0)",
        overall_teu="coalesce(sum(carrier_teu), 0)",
        is_shown=bool_or(
            lit(True) if alliance is None else col("alliance").isin(as_list(alliance))
        ),
    )
    share = as_decimal("teu_share_pct")
    changes = (
        carrier_years.selectExpr(
            "*", "sum(carrier_teu) OVER (PARTITION BY year) AS year_teu"
        )
        .filter("is_shown")
        .orderBy(desc("overall_teu"), "carrier_name")
        .limit(top * len(period.years))
        .select(
            "carrier_name",
            "year",
            "carrier_teu",
            percent("carrier_teu", "year_teu", 2).alias("teu_share_pct"),
        )
        .selectExpr(
            "*",
            f"double({share} - lag({share}) OVER (PARTITION BY carrier_name ORDER BY year)) AS share_change_points",
        )
    )
    return apply_slicers(changes, year=year)


def summarise_carrier_size_classes(
    warehouse: Warehouse, **slicers: SlicerValue
) -> DataFrame:
    """Sum calls and TEU by carrier and ship size class."""
    return summarise(
        apply_slicers(
            catalog.VESSEL_PERFORMANCE.of(warehouse, chosen_years(slicers)), **slicers
        ),
        ["carrier_name", "ship_size_class"],
        total_calls="sum(total_calls)",
        total_teu="sum(total_teu)",
    )


def get_slowest_calls(
    warehouse: Warehouse, top: int = 100, **slicers: SlicerValue
) -> DataFrame:
    """Return the longest turnarounds in the selected years, by default in the 12 months up to the latest call date."""
    years = chosen_years(slicers)
    start_key = _subtract_year(_get_latest_date_key(warehouse)) if years is None else 0
    calls = enrich_calls(
        warehouse.during(years),
        where=f"date_key >= {start_key} AND turnaround_hours IS NOT NULL",
    )
    sort_order = [desc("turnaround_hours"), asc("port_call_id")]
    return (
        apply_slicers(calls, **slicers)
        .orderBy(*sort_order)
        .limit(top)
        .select(
            "port_call_id",
            row_number().over(Window.orderBy(*sort_order)).alias("slow_rank"),
            "port_name",
            "terminal_name",
            "vessel_name",
            "carrier_name",
            "arrival_datetime",
            "berth_waiting_hours",
            "turnaround_hours",
        )
    )


def _get_latest_date_key(warehouse: Warehouse) -> int:
    """Return the latest ``date_key`` of a call with valid foreign keys, or 0. Scans only keys, latest year first."""
    keys = [key for key in foreign_keys(CALLS) if key != "date_key"]
    has_valid_keys = " AND ".join(
        f"{key} IS NOT NULL AND NOT {key}_orphan" for key in keys
    )
    with Scratch(warehouse.spark) as scratch:
        for year in reversed(warehouse.period.years):
            calls = warehouse.table(CALLS).filter(is_calendar_day(Period(year, year)))
            valid_calls = flag_orphans(
                calls, keys, warehouse, scratch, CALLS.id_column
            ).filter(has_valid_keys)
            if latest := valid_calls.selectExpr("max(date_key)").first()[0]:
                return latest
    return 0


def _subtract_year(date_key: int) -> int:
    is_leap_day = date_key % 10_000 == 229
    return date_key - 10_000 - is_leap_day
