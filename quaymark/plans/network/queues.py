"""Berth wait chains, in which each vessel waited for the previous one to depart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.operators.graphs import find_tree_roots
from quaymark.operators.ordered import OrderedGroups
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse


def find_blocking_calls(warehouse: Warehouse, scratch: Scratch) -> DataFrame:
    """Find each call's blocking call: the last to depart from its terminal between its arrival and berthing.

    Departures and berthings are unpivoted into one timeline per terminal, so each berthing only needs the latest
    preceding departure. On equal timestamps, departures sort first and the one with the lowest id is selected.
    """
    calls = warehouse.calls(
        where="arrival_datetime <= berth_datetime AND berth_datetime < departure_datetime"
    )
    intervals = calls.select(
        "port_call_id",
        "terminal_key",
        "arrival_datetime",
        "berth_datetime",
        "departure_datetime",
    )
    timeline = scratch.keep(intervals).selectExpr(
        "port_call_id",
        "terminal_key",
        "arrival_datetime",
        "stack(2, departure_datetime, false, berth_datetime, true) AS (at, is_berthing)",
    )
    return (
        OrderedGroups.of(
            timeline,
            ["terminal_key"],
            ["at", "is_berthing", "port_call_id"],
            scratch=scratch,
        )
        .with_max_before(
            "freed",
            "if(is_berthing, NULL, struct(at, ~port_call_id AS lowest_first, port_call_id))",
        )
        .rows.filter("is_berthing")
        .selectExpr(
            "port_call_id",
            "terminal_key",
            "if(freed.at > arrival_datetime, freed.port_call_id, NULL) AS waited_for_id",
        )
    )


def build_wait_chains(warehouse: Warehouse) -> DataFrame:
    """Return each call with the root of its wait chain and its depth in that chain, with no depth limit."""
    scratch = Scratch(warehouse.spark)
    parents = find_blocking_calls(warehouse, scratch).withColumnsRenamed(
        {"port_call_id": "node", "waited_for_id": "parent"}
    )
    return find_tree_roots(scratch.keep(parents), scratch).withColumnsRenamed(
        {
            "node": "port_call_id",
            "parent": "waited_for_id",
            "root": "root_call_id",
            "depth": "chain_depth",
        }
    )
