"""Incremental refresh of monthly totals, without rescanning previously merged facts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from quaymark.model.tables import FACTS
from quaymark.operators.frames import summarise, union_all, zero_nulls
from quaymark.plans.marts.cargo import PORT_MONTH
from quaymark.sources.files import fingerprint_files
from quaymark.sources.store import Snapshot, TableStore
from quaymark.sources.warehouse import Warehouse

MONTHLY_TOTALS = "monthly_totals"

_MERGED_PATHS_KEY = "monthly_totals_inputs"
_MERGED_FILES_KEY = "monthly_totals_files"
_TOTAL_COLUMNS = ("total_calls", "total_teu")


def refresh_monthly_totals(store: TableStore) -> DataFrame:
    """Merge facts appended since the last run into ``monthly_totals`` and return the affected months.

    Other months aren't rewritten. The table is fully rebuilt on the first run, and whenever previously merged facts
    were replaced or updated, or files were added to or removed from their directories.
    """
    with store.transaction() as changes:
        snapshot = changes.before
        paths = [path for table in FACTS for path in snapshot.tables[table.name].paths]
        fingerprint = fingerprint_files(store.spark, paths)
        merged_paths = set(snapshot.notes.get(_MERGED_PATHS_KEY, ()))
        is_incremental = (
            MONTHLY_TOTALS in snapshot
            and merged_paths.issubset(paths)
            and not any(snapshot.tables[table.name].upsert_key for table in FACTS)
            and snapshot.notes.get(_MERGED_FILES_KEY)
            == fingerprint_files(store.spark, sorted(merged_paths))
        )
        deltas = _compute_monthly_deltas(
            _exclude_merged_paths(snapshot, merged_paths)
            if is_incremental
            else snapshot
        )
        totals = [
            deltas.selectExpr(
                "*", "calls_added AS total_calls", "teu_added AS total_teu"
            )
        ]
        if is_incremental:
            totals.append(snapshot.read(MONTHLY_TOTALS))
        sum_exprs = {
            name: f"sum({name})"
            for name in ("calls_added", "teu_added", *_TOTAL_COLUMNS)
        }
        updated, _ = changes.write_split(
            summarise(union_all(totals), PORT_MONTH, **sum_exprs),
            "calls_added IS NOT NULL",
        )
        new_totals = replace(
            updated,
            types={
                name: updated.types[name] for name in (*PORT_MONTH, *_TOTAL_COLUMNS)
            },
        )
        if is_incremental:
            changes.upsert(MONTHLY_TOTALS, new_totals, PORT_MONTH)
        else:
            changes.replace(MONTHLY_TOTALS, new_totals)
        changes.notes |= {_MERGED_PATHS_KEY: paths, _MERGED_FILES_KEY: fingerprint}
    return updated.read(store.spark)


def _exclude_merged_paths(snapshot: Snapshot, merged_paths: set[str]) -> Snapshot:
    """Return the snapshot without ``merged_paths``. Appends never add an existing id, so all remaining rows are new."""
    tables = {
        name: replace(
            table, paths=[path for path in table.paths if path not in merged_paths]
        )
        for name, table in snapshot.tables.items()
    }
    return replace(snapshot, tables=tables)


def _compute_monthly_deltas(snapshot: Snapshot) -> DataFrame:
    warehouse = Warehouse(snapshot)
    calls = warehouse.calls().selectExpr(*PORT_MONTH, "1 AS calls")
    cargo = warehouse.dated_movements().select(*PORT_MONTH, "teu_count")
    deltas = summarise(
        union_all([calls, cargo]),
        PORT_MONTH,
        calls_added="count(calls)",
        teu_added="sum(teu_count)",
    )
    return zero_nulls(deltas, "teu_added")
