"""Check that the task count scales with table size, so that the rows held in memory per task stay bounded."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from quaymark.duckdb_sql import load_sql
from quaymark.model.tables import CALLS, CONTAINERS, EVENTS, MOVEMENTS, RESERVATIONS
from quaymark.operators.frames import create_literal_df, deduplicate_by_sort
from quaymark.operators.skew import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    TASK_BYTES,
    estimate_source_bytes,
)
from quaymark.queries import QUERIES
from quaymark.session import default_settings
from quaymark.sources.warehouse import Warehouse
from tests.building import (
    BOX,
    yard_timestamp,
    call,
    container,
    event,
    movement,
    reservation,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_plans import get_query_plan


@pytest.fixture(scope="module", params=["1000000", "0"], ids=["broadcast", "shuffled"])
def session(spark, request) -> SparkSession:
    """Return a session with a target task size of a few hundred rows."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    new_session.conf.set(TASK_BYTES, "2000")
    new_session.conf.set(BROADCAST_BYTES, request.param)
    return new_session


@pytest.fixture
def probing_session(session) -> Iterator[SparkSession]:
    """Yield `session` with the hot key threshold set to 50 rows."""
    with default_settings(session, {HOT_KEY_ROWS: "50"}):
        yield session


def build_cargo_tables(movement_count: int) -> dict:
    """Build call and movement rows with ten movements per call, one of which is duplicated."""
    movements = [movement(i, port_call_id=i // 10) for i in range(movement_count)]
    return {
        CALLS: [call(i) for i in range(movement_count // 10)],
        MOVEMENTS: movements + movements[::10],
    }


def largest_task_rows(df: DataFrame) -> int:
    partition_counts = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_counts.field("counts").to_pylist())


def test_task_size_stays_bounded_as_movements_grow(session, folder_of):
    for movement_count in (2000, 8000):
        folder = folder_of(build_cargo_tables(movement_count))
        warehouse = Warehouse.open(session, folder)
        joined = warehouse.distinct_joined(
            MOVEMENTS, to=warehouse.distinct(CALLS, "turnaround_hours")
        )
        assert largest_task_rows(joined) < 500
        assert_matches_sql(
            QUERIES["stg_cargo_movements"](session, folder),
            load_sql("stg_cargo_movements"),
            folder,
        )


def test_staged_movements_use_one_sort_and_no_hash_aggregate(session, folder_of):
    plan = get_query_plan(
        QUERIES["stg_cargo_movements"](session, folder_of(build_cargo_tables(2000)))
    )
    assert re.findall(r"\) (Sort|\w+Aggregate)\nInput.*cargo_movement_id", plan) == [
        "Sort"
    ]


def test_deduplicate_by_sort_drops_only_exact_duplicates_with_string_columns(spark):
    df = create_literal_df(
        spark,
        ["id", "text"],
        [(1, "a"), (1, "b"), (1, "a"), (2, ""), (2, ""), (0, "a"), (0, "a")],
    )
    df = df.selectExpr("nullif(id, 0) AS id", "nullif(text, '') AS text")
    assert_same_rows(deduplicate_by_sort(df, ["id"]), df.distinct())


def test_size_estimate_sums_joined_sources_and_ignores_unknown_sizes(spark):
    left_df = spark.range(1000)
    right_df = spark.range(500)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    assert (
        estimate_source_bytes(left_df.join(right_df, "id").union(unknown_size_df))
        == estimate_source_bytes(left_df) + estimate_source_bytes(right_df)
        > 0
    )


@pytest.mark.parametrize("copies", [1, 2000])
@pytest.mark.parametrize("table", [CALLS, EVENTS], ids=["numbers", "text"])
def test_task_size_stays_bounded_as_distinct_rows_grow(
    probing_session, folder_of, table, copies
):
    for row_count in (1000, 4000):
        rows = [
            call(i) if table is CALLS else event(i, "shift") for i in range(row_count)
        ]
        warehouse = Warehouse.open(
            probing_session, folder_of({table: rows + rows[::10] + rows[:1] * copies})
        )
        assert largest_task_rows(warehouse.distinct(table)) < 500
        assert_same_rows(warehouse.distinct(table), warehouse.table(table).distinct())


def test_reservations_are_not_broadcast_when_exploded_size_exceeds_threshold(
    spark, folder_of
):
    reservations = [
        reservation(
            i,
            block_code=f"A{i % 5}",
            start_time=yard_timestamp(i),
            end_time=yard_timestamp(i + hours),
        )
        for i, hours in enumerate([30] * 497 + [900, 20_000, 600_000])
    ]
    events = [event(i, "shift", to_position=f"A{i % 6}:1:1:1") for i in range(600)]
    folder = folder_of(
        {
            CONTAINERS: [container(BOX)],
            EVENTS: events + events[::10],
            RESERVATIONS: reservations,
        }
    )
    session = spark.newSession()
    session.conf.set(
        BROADCAST_BYTES,
        estimate_source_bytes(Warehouse.open(session, folder).table(RESERVATIONS)) * 2,
    )
    conflicts = QUERIES["maintenance_conflicts"](session, folder)
    assert_matches_sql(conflicts, load_sql("maintenance_conflicts"), folder)
    assert set(
        re.findall(r"\) (\w+Join).*\nLeft keys.*_cell", get_query_plan(conflicts))
    ) == {"SortMergeJoin"}
