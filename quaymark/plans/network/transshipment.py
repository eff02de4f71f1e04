"""The graph of port calls linked by containers transshipped between vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.operators.frames import summarise
from quaymark.operators.graphs import connected_components
from quaymark.operators.joins import lookup_join
from quaymark.plans.yard.log import get_container_histories
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse


def build_call_edges(warehouse: Warehouse) -> DataFrame:
    """Return the distinct pairs of calls between which a container was transshipped without a gate event."""
    histories = get_container_histories(
        warehouse,
        "event_type",
        "port_call_id",
        where="event_type IN ('discharge', 'load', 'gate-in', 'gate-out')",
    )
    call_ids_sql = "previous.port_call_id, port_call_id"
    return (
        histories.with_previous("previous", "event_type", "port_call_id")
        .rows.filter("previous.event_type = 'discharge' AND event_type = 'load'")
        .filter("previous.port_call_id != port_call_id")
        .selectExpr(
            f"least({call_ids_sql}) AS source", f"greatest({call_ids_sql}) AS target"
        )
        .distinct()
    )


def find_connected_call_groups(warehouse: Warehouse) -> DataFrame:
    """Assign each linked call to its connected component, identified by the component's lowest call id."""
    scratch = Scratch(warehouse.spark)
    edges = scratch.keep(build_call_edges(warehouse))
    degrees = summarise(
        edges.selectExpr("explode(array(source, target)) AS node"),
        ["node"],
        partner_calls="count(*)",
    )
    nodes = scratch.keep(connected_components(edges, scratch).join(degrees, "node"))
    components = summarise(
        nodes, ["component"], group_id="min(node)", group_size="count(*)"
    )
    labelled_nodes = lookup_join(nodes, components, "component", row_id="node")
    return labelled_nodes.selectExpr(
        "node AS port_call_id", "group_id", "group_size", "partner_calls"
    )
