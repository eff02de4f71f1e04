"""Append deliveries to the fact tables, committing or rolling back each delivery atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.model.tables import FACTS, Table
from quaymark.operators.joins import lookup_join
from quaymark.plans.quality.screening import COMMITTED, compute_delivery_outcomes
from quaymark.session import run_in_parallel
from quaymark.sources.deliveries import parse_lines
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import TableStore
from quaymark.sources.warehouse import Warehouse

DELIVERY_LEDGER = "delivery_outcomes"
ROLLED_BACK_LINES = "rolled_back_lines"


def scan_deliveries(store: TableStore, lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the delivery files for ``table`` without loading them, and return all rows.

    Parsed rows are written to ``scanned_<table>`` and malformed lines to ``malformed_<table>``.
    """
    with store.transaction() as txn:
        parsed_part, malformed_part = txn.write_split(
            parse_lines(lines_df, table), "NOT malformed"
        )
        txn.replace(f"scanned_{table.name}", parsed_part)
        txn.replace(f"malformed_{table.name}", malformed_part)
    return parsed_part.read(store.spark).union(malformed_part.read(store.spark))


def append_deliveries(store: TableStore, lines_df: DataFrame) -> DataFrame:
    """Append the valid deliveries in ``lines_df`` to the warehouse in ``store``, and return the full outcome ledger.

    Existing rows are not modified. An invalid delivery is rolled back and its lines are quarantined in
    ``rolled_back_lines``. Deliveries already in the ledger are skipped, so a corrected delivery needs a new ID.
    """
    spark = store.spark
    with store.transaction() as txn, Scratch(spark) as scratch:
        if DELIVERY_LEDGER in txn.before:
            processed_ids_df = txn.before.read(DELIVERY_LEDGER).select("delivery_id")
            lines_df = scratch.keep(
                lookup_join(
                    lines_df,
                    processed_ids_df,
                    "delivery_id",
                    "left_anti",
                    row_id="line_no",
                )
            )
        parsed_dfs = run_in_parallel(
            spark,
            scratch.keep,
            {table: parse_lines(lines_df, table) for table in FACTS},
        )
        outcomes_df = compute_delivery_outcomes(
            lines_df.select("delivery_id").distinct(),
            parsed_dfs,
            Warehouse(txn.before),
            scratch,
        )
        committed_part, rolled_back_part = txn.write_split(
            outcomes_df, f"outcome = '{COMMITTED}'"
        )
        dfs_to_append = {}
        if committed_part.paths:
            committed_ids_df = committed_part.read(spark).select("delivery_id")
            for table, parsed_df in parsed_dfs.items():
                valid_df = lookup_join(
                    parsed_df,
                    committed_ids_df,
                    "delivery_id",
                    "left_semi",
                    row_id="line_no",
                )
                dfs_to_append[table.name] = valid_df.select(
                    *table.columns
                ).sortWithinPartitions(*table.file_order)
        if rolled_back_part.paths:
            reasons_df = rolled_back_part.read(spark).select("delivery_id", "outcome")
            dfs_to_append[ROLLED_BACK_LINES] = lookup_join(
                lines_df, reasons_df, "delivery_id", row_id="line_no"
            )
        for name, part in run_in_parallel(spark, txn.write, dfs_to_append).items():
            txn.append(name, part)
        txn.append(DELIVERY_LEDGER, committed_part)
        txn.append(DELIVERY_LEDGER, rolled_back_part)
    return txn.after.read(DELIVERY_LEDGER)
