"""Tests that physical plans use scans, joins and shuffles that scale to large tables."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from quaymark.duckdb_sql import load_sql
from quaymark.model.tables import FACTS, MOVEMENTS
from quaymark.plans.marts.catalog import ALL_MARTS, precompute_shared_inputs
from quaymark.plans.marts.ports import annual_comparison
from quaymark.queries import QUERIES
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql

SINGLE_PLAN_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search(r"staging|marts|analysis|dashboards|quality|yard", query.__module__)
]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(
    spark, sample_dir, name
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_query_plan(QUERIES[name](spark, sample_dir)),
    )


def test_query_prunes_columns_and_pushes_down_date_filter(spark, sample_dir):
    plan = get_query_plan(QUERIES["seasonality_index"](spark, sample_dir))
    assert (
        "struct<cargo_movement_id:bigint,date_key:int,port_key:bigint,teu_count:int>"
        in plan
    )
    assert "GreaterThanOrEqual(date_key,20220101)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "carrier_share_for_year",
        "dash_cargo_page",
        "dash_carrier_benchmark",
        "dash_monthly_trend",
        "dash_slowest_calls",
    ],
)
def test_year_filter_is_pushed_down_to_each_fact_scan(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir, year=2024))
    scans = re.findall(r"(fact_\w+)\.parquet\]\n(.*)", plan)
    assert 0 < len(scans) == len(dict(scans))
    for _, filters in scans:
        assert re.search(
            r"GreaterThanOrEqual\((date_key,20240101|port_call_id)|EqualTo\(year,2024",
            filters,
        )


def test_sliced_window_scans_event_log_once_apart_from_materialized_hot_rows(
    spark_at_scale, awkward_dir
):
    plan = get_query_plan(QUERIES["container_visits"](spark_at_scale, awkward_dir))
    assert "_slice" in plan and plan.count("ops_container_event.parquet") == 1


@pytest.mark.parametrize("name", ["terminal_efficiency_ranking", "dash_delay_heatmap"])
def test_port_call_query_does_not_scan_cargo_movements(spark, sample_dir, name):
    assert "cargo_movement_id" not in get_query_plan(QUERIES[name](spark, sample_dir))


def test_facts_known_to_be_unique_skip_dedup_shuffle(spark, sample_dir):
    raw_warehouse = Warehouse.open(spark, sample_dir)
    id_shuffle_pattern = r"hashpartitioning\((port_call_id|cargo_movement_id)"
    assert (
        len(
            re.findall(
                id_shuffle_pattern, get_query_plan(annual_comparison(raw_warehouse))
            )
        )
        == 2
    )
    prepared_warehouse = raw_warehouse.with_prepared(
        unique={table: raw_warehouse.table(table) for table in FACTS}, cargo_totals={}
    )
    assert not re.search(
        id_shuffle_pattern, get_query_plan(annual_comparison(prepared_warehouse))
    )


def test_marts_with_shared_inputs_do_not_rescan_cargo_movements(spark, awkward_dir):
    marts = [mart for mart in ALL_MARTS if mart.cargo_grain]
    with Scratch(spark) as scratch:
        prepared_warehouse = precompute_shared_inputs(
            marts, Warehouse.open(spark, awkward_dir), scratch
        )
        for mart in marts:
            mart_df = mart.compute(prepared_warehouse)
            assert not any(MOVEMENTS.name in file for file in mart_df.inputFiles())
            assert_matches_sql(mart_df, load_sql(mart.name), awkward_dir)


def test_event_history_applies_partial_limit_before_single_shuffle(spark, sample_dir):
    plan = get_query_plan(QUERIES["container_event_history"](spark, sample_dir))
    assert "50, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_calls_are_broadcast_only_below_size_threshold(
    spark, spark_at_scale, awkward_dir
):
    small_table_plan, large_table_plan = (
        get_query_plan(QUERIES["dq_cargo_call_mismatch"](session, awkward_dir))
        for session in (spark, spark_at_scale)
    )
    assert "BroadcastHashJoin" in small_table_plan
    assert "Broadcast" not in large_table_plan and "_salt" in large_table_plan


def test_deduplication_reuses_large_join_shuffle(spark_at_scale, awkward_dir):
    plan = get_query_plan(QUERIES["stg_cargo_movements"](spark_at_scale, awkward_dir))
    shuffle_keys = re.findall(
        r"cargo_movement_id.*\nArguments: hashpartitioning\((\w+)", plan
    )
    # In this session, even the date dimension exceeds the broadcast threshold.
    assert shuffle_keys == ["port_call_id", "date_key"]
