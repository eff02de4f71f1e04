"""Datasets for the cargo operations page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from quaymark.functions.conditions import case_when
from quaymark.operators.frames import alias_columns
from quaymark.plans.dashboards.slicers import SlicerValue, chosen_years, apply_slicers
from quaymark.plans.marts import catalog
from quaymark.plans.marts.routes import FLOW_TOTALS, aggregate_cargo_flows
from quaymark.sources.warehouse import Warehouse

_AXES = ["port_name", "direction_name", "cargo_category", "year", "quarter"]
_VISUALS = {
    "direction": ["direction_name"],
    "cargo_mix": ["port_name", "cargo_category"],
    "value_weight": ["port_name"],
    "hazardous_trend": ["port_name", "year", "quarter"],
}


def build_cargo_visuals(warehouse: Warehouse, **slicers: SlicerValue) -> DataFrame:
    """Aggregate movements for four visuals in a single pass. Axes outside a visual's grouping set are null."""
    visual = case_when(
        {
            name: " AND ".join(
                f"grouping({axis}) = {int(axis not in axes)}" for axis in _AXES
            )
            for name, axes in _VISUALS.items()
        }
    )
    flows = aggregate_cargo_flows(warehouse.during(chosen_years(slicers)))
    grouped = apply_slicers(flows, **slicers).groupingSets(
        list(_VISUALS.values()), *_AXES
    )
    return grouped.agg(visual.alias("visual"), *alias_columns(FLOW_TOTALS)).select(
        "visual", *_AXES, *FLOW_TOTALS
    )


def get_top_routes(
    warehouse: Warehouse, top: int = 10, **slicers: SlicerValue
) -> DataFrame:
    """Return the top routes by TEU per port and year, including rollups where null means all ports or years."""
    grouping_sets = [["port_name", "year"], ["port_name"], ["year"], []]
    rank_window = Window.partitionBy("port_name", "year").orderBy(
        desc("total_teu"), "route_name"
    )
    return (
        apply_slicers(
            catalog.CARGO_BY_ROUTE.of(warehouse, chosen_years(slicers)), **slicers
        )
        .groupingSets(
            [[*keys, "route_name"] for keys in grouping_sets],
            "port_name",
            "year",
            "route_name",
        )
        .agg(expr("coalesce(sum(total_teu), 0) AS total_teu"))
        .select(
            "port_name",
            "year",
            row_number().over(rank_window).alias("route_rank"),
            "route_name",
            "total_teu",
        )
        .filter(col("route_rank") <= top)
    )
