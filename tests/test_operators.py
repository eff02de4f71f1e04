"""Tests that compare skew-resistant operators with brute-force results when one key holds a third of the rows."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, timestamp_seconds

from quaymark.operators import graphs
from quaymark.operators.frames import create_literal_df
from quaymark.operators.intervals import point_in_interval_join, merge_overlapping
from quaymark.operators.joins import (
    lookup_join,
    lookup_join_with_dedup,
    prune_to_referenced,
)
from quaymark.operators.ordered import OrderedGroups
from quaymark.operators.skew import BROADCAST_BYTES, HOT_KEY_ROWS, find_hot_keys
from quaymark.sources.scratch import Scratch
from tests.comparing import assert_same_rows, collect_as_dict, collect_sorted_tuples

ROWS = 60_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE disabled, so result partitions correspond to the originally planned tasks."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set(BROADCAST_BYTES, "0")
    new_session.conf.set(HOT_KEY_ROWS, "500")
    return new_session


@pytest.fixture(scope="module")
def skewed(session) -> DataFrame:
    return session.range(ROWS).selectExpr(
        "id",
        "if(id % 3 = 0, 0L, id % 997) AS key",
        "pmod(hash(id), 4) AS moment",
        "nullif(hash(id, 1) % 50, 7) AS value",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_counts = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_counts.field("counts").to_pylist()) / ROWS


def test_find_hot_keys_detects_only_the_skewed_key(skewed):
    hot_keys = find_hot_keys(skewed, ["key"], "id")
    assert collect_sorted_tuples(
        skewed.filter(hot_keys.condition).select("key").distinct()
    ) == [(0,)]
    assert hot_keys.largest_rows == pytest.approx(ROWS / 3, rel=0.2)
    assert find_hot_keys(skewed.filter("key > 0"), ["key"], "id") is None


def test_find_hot_keys_ignores_large_uniform_groups(session):
    assert (
        find_hot_keys(
            session.range(ROWS * 5).selectExpr("id", "id % 100 AS key"), ["key"], "id"
        )
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_pruned_parent_table_matches_plain_join(spark_at_scale, how):
    df = spark_at_scale.range(40).selectExpr("id", "nullif(id div 2 * 100, 300) AS key")
    parent_df = spark_at_scale.range(1500).selectExpr(
        "id AS key", "id * 2 AS attribute"
    )
    assert prune_to_referenced(parent_df, df, "key").count() == 14
    assert_same_rows(
        lookup_join(df, parent_df, "key", how), df.join(parent_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(session, skewed, how):
    df = skewed.withColumn("key", expr("if(id % 5 = 1, NULL, key)"))
    parent_df = session.range(900).selectExpr("id AS key", "id * 2 AS attribute")
    assert_same_rows(
        lookup_join(df, parent_df, "key", how, row_id="id"),
        df.join(parent_df, "key", how),
    )


@pytest.mark.parametrize("parent_bytes", [0, None], ids=["broadcast", "shuffled"])
def test_lookup_join_with_dedup_removes_duplicates(session, skewed, parent_bytes):
    df = skewed.withColumn("key", expr("if(id % 5 = 1, NULL, key)"))
    parent_df = session.range(900).selectExpr("id AS key", "id * 2 AS attribute")
    actual_df = lookup_join_with_dedup(
        df.union(df), parent_df, "key", "left", row_id="id", parent_bytes=parent_bytes
    )
    assert_same_rows(actual_df, df.join(parent_df, "key", "left"))


def test_lookup_join_distributes_hot_key_across_partitions(session, skewed):
    parent_df = session.range(997).selectExpr("id AS key")
    assert largest_task_share(skewed.join(parent_df, "key")) > 1 / 3
    assert largest_task_share(lookup_join(skewed, parent_df, "key", row_id="id")) < 0.2


def test_sliced_ordered_groups_match_plain_windows(skewed):
    groups = OrderedGroups.of(
        skewed.union(skewed.filter("id % 10 = 0")), ["key"], ["moment", "id"]
    ).without_copies()
    actual = (
        groups.with_previous("last", "value")
        .with_sum_before("total", "value")
        .with_max_before("peak", "value")
    )
    window_spec = "PARTITION BY key ORDER BY moment, id"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    expected_df = skewed.selectExpr(
        "*",
        f"lag(struct(value)) OVER ({window_spec}) AS last",
        f"coalesce(sum(value) {over_preceding}, 0) AS total",
        f"max(value) {over_preceding} AS peak",
    )
    columns = ("id", "last IS NULL", "last.value", "total", "peak")
    assert collect_sorted_tuples(actual.rows, *columns) == collect_sorted_tuples(
        expected_df, *columns
    )


def test_running_sum_ignores_duplicates_and_carries_across_all_zero_slices(skewed):
    df = skewed.withColumn("value", expr("int(id % 9000 = 0)"))
    groups = OrderedGroups.of(df.union(df), ["key"], ["id"]).without_copies()
    expected_df = df.selectExpr(
        "id", "sum(value) OVER (PARTITION BY key ORDER BY id) - value"
    )
    assert collect_sorted_tuples(
        groups.with_sum_before("total", "value").rows, "id", "total"
    ) == collect_sorted_tuples(expected_df)


def test_ordered_groups_distribute_hot_key_with_tied_timestamps(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["moment", "id"])
    assert largest_task_share(groups.with_previous("last", "value").rows) < 0.2


def test_ordered_groups_deduplicate_heavily_repeated_rows_before_shuffle(session):
    df = session.range(ROWS).selectExpr(
        "greatest(id, 20000) AS id", "greatest(id, 20000) % 997 AS key"
    )
    assert OrderedGroups.of(df, ["key"], ["id"], may_flood=True).rows.count() == 40_000


def test_interval_join_matches_brute_force(spark_at_scale):
    rng = Random(3)
    points = [(i, rng.choice("aab"), rng.randrange(-90, 90) * 1800) for i in range(200)]
    lengths = [-1800, 0, 1800, 36_000, 400_000, 9_000_000, 3_000_000_000]
    starts = [rng.randrange(-90, 90) * 1800 for _ in range(60)]
    intervals = [
        (i, rng.choice("ab"), start, start + rng.choice(lengths))
        for i, start in enumerate(starts)
    ]
    joined_df = point_in_interval_join(
        with_timestamps(
            create_literal_df(spark_at_scale, ["point", "key", "at"], points), "at"
        ),
        with_timestamps(
            create_literal_df(
                spark_at_scale, ["span", "key", "opens", "closes"], intervals
            ),
            "opens",
            "closes",
        ),
        ["key"],
        at="at",
        start="opens",
        end="closes",
        row_id="point",
    )
    assert collect_sorted_tuples(joined_df, "point", "span") == [
        (point_id, interval_id)
        for point_id, point_key, timestamp in points
        for interval_id, interval_key, start, end in intervals
        if point_key == interval_key and start <= timestamp <= end
    ]


def test_merge_overlapping_matches_sequential_sweep(spark_at_scale):
    rng = Random(4)
    starts = [rng.randrange(1500) for _ in range(300)]
    intervals = [
        (i, "a", start, start + rng.choice([1, 2, 3, 5, 40]))
        for i, start in enumerate(starts)
    ]
    expected = []
    for _, _, start, end in sorted(intervals, key=lambda interval: interval[2]):
        if expected and start <= expected[-1][1]:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))
    df = with_timestamps(
        create_literal_df(spark_at_scale, ["id", "key", "opens", "closes"], intervals),
        "opens",
        "closes",
    )
    merged_df = merge_overlapping(df, ["key"], start="opens", end="closes", row_id="id")
    assert (
        collect_sorted_tuples(
            merged_df, "unix_seconds(opens)", "unix_seconds(closes)", "merged_count"
        )
        == expected
    )


def with_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: timestamp_seconds(column) for column in columns})


def test_connected_components_of_long_path_star_and_pair(spark):
    path = list(range(1000))
    star = list(range(2000, 2500))
    pair = [-5, 2**62]
    edges = [*pairwise(path), *((star[0], leaf) for leaf in star[1:]), pair]
    with Scratch(spark) as scratch:
        edges_df = scratch.keep(
            create_literal_df(spark, ["source", "target"], edges).to(edge_schema(spark))
        )
        nodes_by_component = {}
        for node, component in collect_sorted_tuples(
            graphs.connected_components(edges_df, scratch), "node", "component"
        ):
            nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted([path, star, pair])


def edge_schema(spark):
    return (
        spark.range(0)
        .selectExpr("nullif(id, 0) AS source", "nullif(id, 0) AS target")
        .schema
    )


def test_find_tree_roots_handles_deep_and_wide_trees(spark_at_scale):
    forest_df = spark_at_scale.range(900).selectExpr(
        "id AS node", "if(id < 600, nullif(id - 1, -1), nullif(600L, id)) AS parent"
    )
    with Scratch(spark_at_scale) as scratch:
        actual = collect_sorted_tuples(
            graphs.find_tree_roots(scratch.keep(forest_df), scratch),
            "node",
            "root",
            "depth",
        )
    assert actual == [
        (node, 0, node) if node < 600 else (node, 600, int(node > 600))
        for node in range(900)
    ]


def test_page_rank_matches_power_iteration(spark):
    weights = {(0, 1): 1, (0, 2): 9, (1, 0): 1, (1, 2): 7, (3, 0): 2}
    damping = 0.85
    ranks = [0.2] * 5
    out_weights = [
        sum(weight for (source, _), weight in weights.items() if source == node)
        for node in range(5)
    ]
    for _ in range(300):
        incoming_ranks = [
            sum(
                ranks[s]
                * (weights.get((s, t), 0) / out_weights[s] if out_weights[s] else 0.2)
                for s in range(5)
            )
            for t in range(5)
        ]
        ranks = [(1 - damping) / 5 + damping * rank for rank in incoming_ranks]
    edges_df = create_literal_df(
        spark,
        ["source", "target", "weight"],
        [(*edge, weight) for edge, weight in weights.items()],
    )
    typed_edges_df = edges_df.selectExpr(
        "bigint(source) AS source", "bigint(target) AS target", "weight"
    )
    with Scratch(spark) as scratch:
        actual = collect_as_dict(
            graphs.page_rank(spark.range(5).toDF("node"), typed_edges_df, scratch),
            "node",
            "rank",
        )
    assert actual == pytest.approx(dict(enumerate(ranks)), abs=1e-10)
