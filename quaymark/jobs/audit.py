"""Run data quality audits and write their findings to tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from quaymark.model.tables import REQUESTS
from quaymark.operators.frames import create_literal_df, summarise, union_all
from quaymark.plans.quality import columns, consistency, keys
from quaymark.sources.store import TableStore
from quaymark.sources.warehouse import Warehouse

ORPHAN_ROWS = "orphan_rows"
ORPHAN_SUMMARY = "orphan_summary"
CHECK_VIOLATIONS = "check_violations"
CHECK_SUMMARY = "check_summary"
REQUEST_ERRORS = "request_field_errors"

# Output table name -> (audit function, SQL expression for the number of findings per row).
AUDITS = {
    "duplicate_keys": (keys.duplicate_keys, "1"),
    ORPHAN_ROWS: (keys.orphan_rows, "1"),
    CHECK_VIOLATIONS: (columns.check_violations, "1"),
    "null_counts": (columns.null_counts, "null_count"),
    "text_lengths": (columns.text_lengths, "too_long_rows + empty_rows"),
    REQUEST_ERRORS: (columns.request_field_errors, "1"),
    "implausible_cargo": (consistency.implausible_cargo, "1"),
    "cargo_call_mismatches": (consistency.cargo_call_mismatches, "1"),
    "contradicted_call_columns": (consistency.contradicted_call_columns, "1"),
    "dimension_mismatches": (consistency.dimension_mismatches, "1"),
    "vessel_overlaps": (consistency.vessel_overlaps, "NOT is_pooled"),
    "master_log_drift": (consistency.master_log_drift, "1"),
    "position_chain_breaks": (consistency.position_chain_breaks, "1"),
}


def audit_foreign_keys(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Write the orphan rows and return their summary per foreign key."""
    with store.transaction() as txn:
        txn.replace_all({ORPHAN_ROWS: keys.orphan_rows(warehouse)})
        txn.replace_all(
            {
                ORPHAN_SUMMARY: keys.summarise_orphans(
                    warehouse, txn.after.read(ORPHAN_ROWS)
                )
            }
        )
    return txn.after.read(ORPHAN_SUMMARY)


def audit_checks(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Write the check constraint violations and their counts per check, and return the violations."""
    with store.transaction() as txn:
        txn.replace_all({CHECK_VIOLATIONS: columns.check_violations(warehouse)})
        txn.replace_all(
            {
                CHECK_SUMMARY: columns.count_violations_per_check(
                    txn.after.read(CHECK_VIOLATIONS)
                )
            }
        )
    return txn.after.read(CHECK_VIOLATIONS)


def run_all_audits(
    warehouse: Warehouse, store: TableStore, pooled_vessels: int | Collection[int] = ()
) -> DataFrame:
    """Run all audits against a single snapshot, write their findings, and return the finding count per audit.

    Requests are audited only if the warehouse has a table of pending requests. Overlaps for ``pooled_vessels`` (keys
    shared by many ships) are written but excluded from the counts.
    """
    audits = dict(AUDITS)
    if REQUESTS.name not in warehouse.snapshot:
        del audits[REQUEST_ERRORS]
    extra_args = {"vessel_overlaps": [pooled_vessels]}
    with store.transaction() as txn:
        txn.replace_all(
            {
                name: audit(warehouse, *extra_args.get(name, ()))
                for name, (audit, _) in audits.items()
            }
        )
    finding_dfs = (
        txn.after.read(name).selectExpr(
            f"'{name}' AS audit", f"bigint({count_expr}) AS findings"
        )
        for name, (_, count_expr) in audits.items()
    )
    audit_names_df = create_literal_df(
        store.spark, ["audit"], [[name] for name in audits]
    )
    return summarise(
        union_all([audit_names_df, *finding_dfs]),
        ["audit"],
        finding_count="coalesce(sum(findings), 0)",
    )
