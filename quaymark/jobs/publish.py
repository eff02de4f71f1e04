"""Publish the date dimension, the marts and the standard report as tables.

Each table is committed to the store, then exported for external tools as plain Parquet in a directory of the same name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from quaymark.operators.frames import create_literal_df, summarise, union_all
from quaymark.plans.analysis import questions
from quaymark.plans.marts.catalog import (
    DASHBOARD_MARTS,
    MART_INPUTS_NOTE,
    Mart,
    precompute_shared_inputs,
)
from quaymark.plans.staging.calendar import date_dimension
from quaymark.session import run_in_parallel
from quaymark.sources.files import replacing
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import Snapshot, TableStore
from quaymark.sources.warehouse import Warehouse

DATE_DIMENSION = "dim_date"

# Maps each report table name to its query and the column summed for its control total.
REPORT_QUERIES = {
    "annual_throughput_comparison": (questions.compare_annual_throughput, "total_teu"),
    "terminal_efficiency_ranking": (questions.rank_terminals, "total_calls"),
    "dwell_by_size_and_alliance": (
        questions.compare_dwell_by_size_and_alliance,
        "group_count",
    ),
    "top_congested_routes": (questions.most_congested_routes, "total_movements"),
    "seasonality_index": (questions.seasonality, "total_teu"),
    "carrier_share_for_year": (questions.carrier_shares, "carrier_teu"),
    "trade_balance": (questions.imports_against_exports, "annual_import_teu"),
}

# Candidate column names for the TEU and call totals, which vary between marts.
_CONTROL_TOTAL_COLUMNS = {
    "teu": ("total_teu", "carrier_teu"),
    "calls": ("total_calls", "total_port_calls", "carrier_calls"),
}


def publish_calendar(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Write the date dimension and return it."""
    with store.transaction() as changes:
        changes.replace_all({DATE_DIMENSION: date_dimension(warehouse)})
    _copy_to_named_paths(store, changes.after, [DATE_DIMENSION])
    return changes.after.read(DATE_DIMENSION)


def publish_marts(
    warehouse: Warehouse, store: TableStore, marts: Sequence[Mart] = DASHBOARD_MARTS
) -> DataFrame:
    """Atomically replace ``marts``, partitioned by year, and return control totals from the written tables.

    When published to the warehouse's own store, they serve dashboards and analysis queries until the facts change.
    """
    with store.transaction() as changes, Scratch(store.spark) as scratch:
        # Capture the input state first, so a file that arrives mid-run makes the marts stale.
        input_states = {mart.name: warehouse.state for mart in marts}
        prepared = precompute_shared_inputs(marts, warehouse, scratch)
        changes.replace_all(
            {mart.name: mart.compute(prepared) for mart in marts}, partition_by=["year"]
        )
        changes.notes[MART_INPUTS_NOTE] = {
            **changes.notes.get(MART_INPUTS_NOTE, {}),
            **input_states,
        }
    _copy_to_named_paths(store, changes.after, input_states, "year")
    return summarise(
        union_all(
            _select_control_metrics(mart.name, changes.after.read(mart.name))
            for mart in marts
        ),
        ["mart_name", "year"],
        row_count="count(*)",
        teu_total="coalesce(sum(teu), 0)",
        call_total="coalesce(sum(calls), 0)",
    )


def publish_report(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Atomically replace the results of all report queries and return control totals from the written tables."""
    with store.transaction() as changes, Scratch(store.spark) as scratch:
        stale_marts = [
            mart for mart in questions.MARTS if not mart.is_current(warehouse)
        ]
        prepared = precompute_shared_inputs(stale_marts, warehouse, scratch)
        changes.replace_all(
            {name: query(prepared) for name, (query, _) in REPORT_QUERIES.items()}
        )
    _copy_to_named_paths(store, changes.after, REPORT_QUERIES)
    results = (
        changes.after.read(name).selectExpr(
            f"'{name}' AS question", "1 AS answer_row", f"{control_column} AS control"
        )
        for name, (_, control_column) in REPORT_QUERIES.items()
    )
    return summarise(
        union_all(
            [
                create_literal_df(
                    store.spark, ["question"], [[name] for name in REPORT_QUERIES]
                ),
                *results,
            ]
        ),
        ["question"],
        row_count="count(answer_row)",
        control_total="coalesce(sum(control), 0)",
    )


def _copy_to_named_paths(
    store: TableStore, snapshot: Snapshot, names: Iterable[str], *partition_by: str
) -> None:
    """Copy each table to ``<root>/<name>``. The store's own files can't be moved, as readers may be using them."""
    with replacing(store.spark, str(store.root)) as staging_dir:

        def write_table(name: str) -> None:
            df = snapshot.read(name)
            # Write empty tables unpartitioned; otherwise there would be no file to read the schema from.
            df.write.partitionBy(*(partition_by if df.inputFiles() else ())).parquet(
                f"{staging_dir}/{name}"
            )

        run_in_parallel(store.spark, write_table, {name: name for name in names})


def _select_control_metrics(name: str, mart: DataFrame) -> DataFrame:
    metric_exprs = (
        f"{next((column for column in candidates if column in mart.columns), '0L')} AS {metric}"
        for metric, candidates in _CONTROL_TOTAL_COLUMNS.items()
    )
    return mart.selectExpr(f"'{name}' AS mart_name", "year", *metric_exprs)
