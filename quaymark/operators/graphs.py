"""Graph algorithms as iterative joins. Iterations are checkpointed to scratch space to recover from executor loss."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from quaymark.operators.frames import summarise, union_all
from quaymark.operators.joins import flag_key_exists, lookup_join
from quaymark.operators.skew import estimate_size_bytes
from quaymark.sources.scratch import Scratch

# PageRank runs this many steps between checkpoints, and stops once their relative rank change is below the tolerance.
_STEPS_PER_PASS = 3
_RANK_TOLERANCE = 1e-12


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(source, target)`` with its connected ``component``.

    Each iteration contracts the graph: every node takes the label with the lowest hash among itself and its neighbours,
    and the edges are rewritten between those labels. Even a path shrinks by a third, so the iteration count is
    logarithmic in the graph size. ``edges`` is read several times and should be materialised.
    """
    label_maps = []
    while not label_maps or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "explode(array(source, target)) AS node", "source", "target"
        )
        hashes = {
            column: f"xxhash64({column}, {len(label_maps)})"
            for column in ("source", "target", "best")
        }
        candidates = neighbours.selectExpr(
            "node",
            f"if({hashes['source']} < {hashes['target']}, source, target) AS best",
        )
        label_map = scratch.keep(
            summarise(candidates, ["node"], component=f"min_by(best, {hashes['best']})")
        )
        label_maps.append(label_map)
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            labels = label_map.selectExpr(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            )
            edges = lookup_join(edges, labels, endpoint, row_id=other_endpoint)
        edges = scratch.keep(
            edges.filter("new_source != new_target")
            .selectExpr(
                "least(new_source, new_target) AS source",
                "greatest(new_source, new_target) AS target",
            )
            .distinct()
        )
    # Propagate labels back from the last and smallest iteration, so only the final join processes all nodes.
    components = label_maps[-1]
    for next_map, label_map in pairwise(reversed(label_maps)):
        labels = components.selectExpr("node AS component", "component AS merged_into")
        joined = lookup_join(
            label_map,
            labels,
            "component",
            "left",
            row_id="node",
            parent_bytes=estimate_size_bytes(next_map),
        )
        components = joined.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def find_tree_roots(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node`` of a forest, given its ``parent``, which is null for a root.

    Uses pointer jumping: each iteration replaces a node's ancestor pointer with that ancestor's pointer, doubling the
    distance covered. Nodes whose root is resolved are not updated again. ``nodes`` should be materialised.
    """
    pointers = nodes.selectExpr(
        "*",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    )
    resolved = []
    while not (unresolved := pointers.filter("NOT arrived")).isEmpty():
        ancestors = union_all([*resolved, pointers]).selectExpr(
            "node AS root", "struct(root, depth, arrived) AS next"
        )
        resolved.append(pointers.filter("arrived"))
        pointers = scratch.keep(
            lookup_join(unresolved, ancestors, "root", row_id="node").selectExpr(
                *nodes.columns,
                "next.root",
                "depth + next.depth AS depth",
                "next.arrived",
            )
        )
    return union_all([*resolved, pointers]).drop("arrived")


def page_rank(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch, damping: float = 0.85
) -> DataFrame:
    """Compute the converged PageRank ``rank`` of each bigint ``node``.

    ``edges`` holds distinct ``(source, target, weight)`` rows and should be materialised.

    A node distributes its rank in proportion to its edge weights, or uniformly if it has no outgoing edges. The uniform
    (teleport) term only scales the solution. Each iteration therefore picks the value that keeps the total rank of
    non-dangling nodes constant, which converges fastest, and the ranks are normalised at the end.
    """
    out_weights = scratch.keep(summarise(edges, ["source"], outflow="sum(weight)"))
    normalised = lookup_join(edges, out_weights, "source", row_id="target").withColumn(
        "share", expr("weight / outflow")
    )
    transitions = flag_key_exists(
        normalised,
        out_weights.selectExpr("source AS target"),
        "leads_on",
        row_id="source",
    )
    # Zero-weight self-loops keep every node in each step's result, so that a step reads the ranks only once.
    links = scratch.keep(
        union_all(
            [
                transitions,
                nodes.selectExpr("node AS source", "node AS target", "0D AS share"),
            ]
        )
    )
    node_stats = {
        "has_edges": "sum(share) > 0",
        "passed_on": "sum(if(leads_on, share, 0))",
    }
    ranks = scratch.keep(
        summarise(links, ["source"], **node_stats).selectExpr(
            "*", "1D AS rank", "0D AS earlier"
        )
    )
    while True:
        total_rank, rank_delta, non_dangling_count, non_dangling_rank, retained_rank = (
            ranks.selectExpr(
                "sum(rank)",
                "sum(abs(rank - earlier))",
                "count_if(has_edges)",
                "sum(if(has_edges, rank, 0))",
                "sum(rank * passed_on)",
            ).first()
        )
        if not non_dangling_count or rank_delta < _RANK_TOLERANCE * total_rank:
            return ranks.select(
                col("source").alias("node"),
                (col("rank") / lit(total_rank)).alias("rank"),
            )
        teleport = (
            1 - damping * retained_rank / non_dangling_rank
        ) / non_dangling_count
        ranks_bytes = estimate_size_bytes(ranks)
        previous_ranks = ranks.selectExpr(
            "source", *node_stats, f"rank / {non_dangling_rank}D AS earlier"
        )
        new_ranks = previous_ranks.selectExpr("source", "earlier AS rank")
        for _ in range(_STEPS_PER_PASS):
            contributions = lookup_join(
                links, new_ranks, "source", row_id="target", parent_bytes=ranks_bytes
            )
            target_ranks = summarise(
                contributions,
                ["target"],
                rank=f"{teleport}D + {damping}D * sum(share * rank)",
            )
            new_ranks = target_ranks.withColumnRenamed("target", "source")
        ranks = scratch.keep(lookup_join(new_ranks, previous_ranks, "source"))
