"""Tests that mixture sampling meets its targets and the splitting tree shards blocks like a uniform shuffle."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import cycle
from statistics import pvariance

import pytest
from pyspark.sql.functions import col, lit

from quaymark.llm.mixing import MixtureSampler
from quaymark.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.comparing import collect_sorted_tuples
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows, words


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` and recursively redistributing the excess."""
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: max_epochs * sizes[source]
        for source, target in targets.items()
        if target > max_epochs * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | compute_capped_targets(
            sizes, uncapped_weights, budget - sum(capped.values()), max_epochs
        )
        if capped
        else targets
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (lit(value).cast("bigint") for value in (20, 14, 9))
    counts = dict(
        spark.range(40_000)
        .groupBy(sample_hypergeometric(population, successes, draws, col("id")))
        .count()
        .collect()
    )
    expected = {
        k: 40_000 * math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9)
        for k in range(3, 10)
    }
    assert counts.keys() == expected.keys()
    assert (
        sum(
            (counts[k] - expected_count) ** 2 / expected_count
            for k, expected_count in expected.items()
        )
        < 25
    )


@pytest.mark.parametrize("shards", [1, 301])
def test_each_block_is_assigned_once_and_shards_are_balanced(spark, shards):
    quotas = {1: 20_000, 2: 10_000, 3: 7, 4: 0}
    assignments = collect_sorted_tuples(
        assign_blocks_to_shards(
            spark.createDataFrame(quotas.items(), "source long, quota long"),
            shards,
            seed=0,
        )
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    sizes = Counter(shard for _, _, shard in assignments)
    assert (
        sorted(sizes) == list(range(shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    variance = pvariance(
        Counter(shard for source, _, shard in assignments if source == 2).values()
    )
    assert variance == pytest.approx(
        len(assignments) / shards * 2 / 9 * (1 - 1 / shards), rel=0.25
    )


@pytest.mark.parametrize("tree_sources", [1, 20])
def test_shards_are_balanced_across_multiple_trees(spark, tree_sources):
    quotas = {source: source % 5 for source in range(300)} | {300: 1000}
    quotas_df = spark.createDataFrame(quotas.items(), "source long, quota long")
    assignments = collect_sorted_tuples(
        assign_blocks_to_shards(quotas_df, 13, seed=0, tree_sources=tree_sources)
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    sizes = Counter(shard for _, _, shard in assignments)
    assert (
        sorted(sizes) == list(range(13))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_weights_are_assigned_in_source_order_across_partitions(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {
        name: rng.randint(0, 40)
        for name in [*sorted(f"site{n}" for n in range(3000)), None]
    }
    targets = compute_capped_targets(
        sizes, dict(zip(sizes, cycle((0.5, 0.2, 0.1)))), 1.5 * sum(sizes.values()), 2
    )
    docs = documents(
        session,
        [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())],
    )
    actual = collect_rows(
        MixtureSampler(docs, (0.5, 0.2, 0.1), budget=1.5, max_epochs=2).report()
    )
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert all(abs(row["taken"] - row["target"]) <= row["size"] / 2 for row in actual)


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, spark_at_scale
):
    rng = random.Random(0)
    source_names = ["B", "a", "hot", "é", None]
    rows = [
        (n, "w " * rng.randint(0, 60), rng.choices(source_names, [1, 3, 9, 2, 2])[0])
        for n in range(900)
    ]
    sizes = {
        name: sum(len(words(text)) for _, text, source in rows if source == name)
        for name in source_names
    }
    targets = compute_capped_targets(
        sizes,
        dict(zip(source_names, [5, 2, 1, 5, 2], strict=True)),
        1.5 * sum(sizes.values()),
        2,
    )

    def collect_report(docs) -> list[dict]:
        sampler = MixtureSampler(
            docs, (5, 2, 1), budget=1.5, max_epochs=2, block_words=100
        )
        return sorted(collect_rows(sampler.report()), key=lambda row: row["doc_id"])

    actual = collect_report(documents(spark, rows))
    assert [(row["doc_id"], row["size"]) for row in actual] == [
        (n, len(words(text))) for n, text, _ in rows
    ]
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in actual)
    for name in source_names:
        source_rows = [row for row in actual if row["source"] == name]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[name], pytest.approx(targets[name]))
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - targets[name]) <= 30
    assert (
        collect_report(documents(spark_at_scale, reversed(rows), partitions=2))
        == actual
    )


def test_samples_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "x", "a"),
        (3, "x", "a"),
        (None, "y", None),
        (4, "z", "unlisted"),
    ]
    docs = corpus.with_clashing_columns(
        documents(spark, [*rows, (5, "w " * 500_000, "a")]), "shard", "size", "copy"
    )
    actual = collect_rows(
        MixtureSampler(
            docs, {"a": 1, "b": 1, None: 1}, budget=5, max_epochs=2
        ).documents()
    )
    corpus.assert_columns_preserved(actual)
    expected = Counter(
        (doc_id, epoch) for doc_id in (3, 3, None, 5) for epoch in (0, 1)
    )
    assert Counter((row["doc_id"], row["epoch"]) for row in actual) == expected


def test_identical_rows_are_counted_individually(spark):
    duplicates_df = spark.range(40_000).selectExpr(
        "bigint(NULL) AS doc_id", "'w' AS text", "'a' AS source"
    )
    assert collect_sorted_tuples(
        MixtureSampler(duplicates_df, {"a": 1}, budget=0.25)
        .report()
        .groupBy("taken")
        .count()
    ) == [(0, 30_000), (1, 10_000)]


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"budget": -1}, {"budget": math.nan}, {"max_epochs": math.inf}],
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError, match="a mix needs"):
        MixtureSampler(documents(spark, []), **{"weights": (1,), **settings})


def test_empty_input_returns_empty_mixture(spark):
    sampler = MixtureSampler(documents(spark, []), (1,))
    assert collect_rows(sampler.report()) == collect_rows(sampler.documents()) == []
