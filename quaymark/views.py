"""Expose the warehouse as named views for SQL users and tools."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame

from quaymark.model.tables import DIMENSIONS, FACTS, LOOKUP, LOOKUP_ATTRIBUTES
from quaymark.plans.marts.catalog import ALL_MARTS
from quaymark.plans.staging.calendar import date_dimension
from quaymark.plans.staging.facts import staged_calls, staged_movements
from quaymark.sources.dimension_files import details_table
from quaymark.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse, statement: str | None = None) -> list[str]:
    """Register temporary views for the stored tables, dimensions, staging tables and marts, and return their names.

    Building a view may query its tables, so if a SQL ``statement`` is given, only the views it mentions are registered.
    """
    snapshot = warehouse.snapshot
    view_builders = {name: partial(snapshot.read, name) for name in snapshot.tables}
    if LOOKUP.name in snapshot:
        view_builders["dim_date"] = partial(date_dimension, warehouse)
        view_builders |= {
            f"dim_{dimension}": partial(_build_dimension_view, warehouse, dimension)
            for dimension in LOOKUP_ATTRIBUTES
        }
    if all(table.name in snapshot for table in (*DIMENSIONS, *FACTS)):
        view_builders["stg_port_calls"] = partial(staged_calls, warehouse)
        view_builders["stg_cargo_movements"] = partial(staged_movements, warehouse)
        view_builders |= {mart.name: partial(mart.of, warehouse) for mart in ALL_MARTS}
    view_names = sorted(
        view_builders
        if statement is None
        else view_builders.keys() & re.findall(r"\w+", statement.lower())
    )
    for name in view_names:
        view_builders[name]().createOrReplaceTempView(name)
    return view_names


def _build_dimension_view(warehouse: Warehouse, dimension: str) -> DataFrame:
    members = warehouse.members(dimension)
    if details_table(dimension) not in warehouse.snapshot:
        return members
    return members.join(
        warehouse.snapshot.read(details_table(dimension)), f"{dimension}_key", "left"
    )
