"""Assign exact block quotas to shards as a uniform random shuffle would, operating only on counts.

The root of a binary tree holds the per-source quotas. Each node gives the left half of its shards a proportional share
of its blocks, with per-source counts sampled from a multivariate hypergeometric distribution. All randomness comes from
hashing the seed and the node, so task retries are deterministic.

Large numbers of sources are partitioned across several trees to keep nodes small. Each tree's blocks occupy the global
positions ``[start, stop)``, and positions map to shards round-robin, so shards stay balanced across all trees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from quaymark.llm.documents import let
from quaymark.llm.running_totals import with_exclusive_running_total
from quaymark.operators.frames import summarise
from quaymark.operators.skew import get_shuffle_task_count
from quaymark.sources.scratch import Scratch

# Number of tree levels to expand before repartitioning the nodes.
_LEVELS_PER_STAGE = 6

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's block numbers.
_STRIDE = 2**61 - 1


def assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int, tree_sources: int = 256
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in ``[0, quota)`` for each bigint ``source``.

    Every block goes to exactly one shard, and shard sizes differ by at most one block. Each tree holds about
    ``tree_sources`` sources.
    """
    spark = quotas.sparkSession
    quotas = quotas.filter("quota > 0")
    num_trees = max(1, math.ceil(quotas.count() / tree_sources))
    ranges_expr = (
        "sort_array(collect_list(struct(source, quota, 0L AS first, quota AS count)))"
    )
    tree_quotas = quotas.selectExpr(
        "*", f"pmod(xxhash64(source, {seed}), {num_trees}) AS tree"
    )
    roots = summarise(tree_quotas, ["tree"], held=ranges_expr, blocks="sum(quota)")
    nodes = with_exclusive_running_total(
        roots, col("tree"), col("blocks"), Scratch(spark)
    ).selectExpr(
        "before AS start",
        "before + blocks AS stop",
        "0 AS shard",
        f"{num_shards} AS width",
        "held",
    )
    for level in range((num_shards - 1).bit_length(), 0, -1):
        nodes = _split_nodes(nodes, num_shards, seed)
        if level % _LEVELS_PER_STAGE == 1:
            nodes = nodes.repartition(
                min(num_trees * num_shards, get_shuffle_task_count(spark)),
                "start",
                "shard",
            )
    ranges = nodes.selectExpr("shard", "inline(held)")
    draws = ranges.selectExpr(
        "*", "explode(sequence(first, first + count - 1)) AS draw"
    )
    block_expr = f"bigint(pmod(cast(draw AS decimal(18)) * ({_STRIDE} % quota) + xxhash64(source, {seed}), quota)) AS block"
    return draws.selectExpr("source", block_expr, "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` without replacement. All are bigints.

    Uses the Gumbel-max trick, which is exact, computing each outcome's log probability from the previous one.
    Outcomes more than ten standard deviations from the mean could never be selected and are skipped.
    """
    mean = draws * (successes / population)
    max_deviation = 10 * sqrt(mean) + 20
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def build_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def build_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2**52
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        candidate = build_candidate(acc["log_weight"] - log(-log(uniform)), outcome)
        return build_state(
            acc["log_weight"] + log(ratio), greatest(acc["best"], candidate)
        )

    initial_state = build_state(
        lit(0.0), build_candidate(lit(float("-inf")), lower_bound)
    )
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda acc: acc["best"]["outcome"],
    )


def _split_nodes(nodes: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each node in two. A node has a first ``shard``, a ``width`` in shards and per-source draw ranges (``held``)."""

    def build_state(
        population: Column, draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            population.alias("population"),
            draws.alias("draws"),
            sampled_counts.alias("taken"),
        )

    def sample_source(acc: Column, source_range: Column) -> Column:
        sample_seed = xxhash64(lit(seed), "shard", "width", source_range["source"])
        population = acc["population"]
        draws = acc["draws"]
        return let(
            sample_hypergeometric(
                population, source_range["count"], draws, sample_seed
            ),
            lambda n: build_state(
                population - source_range["count"],
                draws - n,
                concat(acc["taken"], array(n)),
            ),
        )

    def build_child_expr(shard: str, width: str, first: str, count: str) -> str:
        ranges_expr = f"zip_with(held, taken, (run, got) -> struct(run.source, run.quota, {first} AS first, {count} AS count))"
        return f"struct({shard} AS shard, {width} AS width, filter({ranges_expr}, run -> run.count > 0) AS held)"

    def count_left_positions_before(position: str) -> Column:
        return expr(
            f"{position} div {num_shards} * half + least(greatest({position} % {num_shards} - shard, 0), half)"
        )

    block_count_expr = (
        "aggregate(held.count, 0L, (total, count) -> total + count) AS blocks"
    )
    nodes = nodes.selectExpr("*", "int(ceil(width / 2)) AS half", block_count_expr)
    left_block_count = count_left_positions_before(
        "stop"
    ) - count_left_positions_before("start")
    initial_state = build_state(
        col("blocks"), left_block_count, expr("cast(array() AS array<bigint>)")
    )
    sampled = nodes.select(
        "*", inline(array(aggregate("held", initial_state, sample_source)))
    )
    left = build_child_expr("shard", "half", "run.first", "got")
    right = build_child_expr(
        "shard + half", "width - half", "run.first + got", "run.count - got"
    )
    return sampled.selectExpr(
        "start",
        "stop",
        f"inline(filter(array({left}, {right}), node -> size(node.held) > 0))",
    )
