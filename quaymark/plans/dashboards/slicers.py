"""User-selectable dashboard filters (slicers)."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaymark.functions.conditions import as_list

SlicerValue = str | int | Collection[str] | Collection[int] | None

SLICERS = (
    "year",
    "quarter",
    "port_name",
    "cargo_category",
    "direction_name",
    "alliance",
)


def apply_slicers(rows: DataFrame, **slicers: SlicerValue) -> DataFrame:
    """Filter to the rows that match every slicer. A slicer is a single value, a collection, or None for no filter."""
    supported = [name for name in SLICERS if name in rows.columns]
    for name, value in slicers.items():
        if name not in supported:
            raise ValueError(
                f"this visual can't be sliced by {name}; it offers {', '.join(supported)}"
            )
        if value is not None:
            rows = rows.filter(col(name).isin(as_list(value)))
    return rows


def chosen_years(slicers: Mapping[str, SlicerValue]) -> list[int] | None:
    """Return the selected years, or None if unset. Plans apply these first to avoid scanning other years' facts."""
    return (
        None
        if slicers.get("year") is None
        else sorted({int(year) for year in as_list(slicers["year"])})
    )
