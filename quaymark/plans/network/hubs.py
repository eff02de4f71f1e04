"""The directed graph of ports formed by each vessel's consecutive calls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.model.tables import PORTS
from quaymark.operators.frames import summarise, union_all
from quaymark.operators.graphs import page_rank
from quaymark.operators.joins import lookup_join
from quaymark.operators.ordered import OrderedGroups
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse


def count_voyage_legs(warehouse: Warehouse) -> DataFrame:
    """Return weighted edges counting how often a vessel's next call after port ``source`` was at another, ``target``."""
    calls = warehouse.calls(where="vessel_key IS NOT NULL").select(
        "port_call_id", "vessel_key", "arrival_datetime", "port_key"
    )
    matched_calls = lookup_join(
        calls, warehouse.table(PORTS).select("port_key"), "port_key", "left_semi"
    )
    voyages = OrderedGroups.of(
        matched_calls, ["vessel_key"], ["arrival_datetime", "port_call_id"]
    )
    legs = voyages.with_previous("last", "port_key").rows.selectExpr(
        "last.port_key AS source", "port_key AS target"
    )
    return summarise(
        legs.filter("source != target"), ["source", "target"], weight="count(*)"
    )


def compute_hub_ranks(warehouse: Warehouse) -> DataFrame:
    """Compute each port's inbound and outbound leg counts and PageRank. Calls are first aggregated by port pair."""
    scratch = Scratch(warehouse.spark)
    edges = scratch.keep(count_voyage_legs(warehouse))
    ranks = page_rank(
        warehouse.table(PORTS).selectExpr("port_key AS node"), edges, scratch
    )
    metric_dfs = [
        ranks.selectExpr("node AS port_key", "rank"),
        edges.selectExpr("target AS port_key", "weight AS legs_in"),
        edges.selectExpr("source AS port_key", "weight AS legs_out"),
    ]
    return summarise(
        union_all(metric_dfs),
        ["port_key"],
        legs_in="coalesce(sum(legs_in), 0)",
        legs_out="coalesce(sum(legs_out), 0)",
        hub_rank="max(rank)",
    )
