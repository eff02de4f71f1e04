"""Upsert late-arriving corrections into the port calls and incrementally update the derived monthly metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.functions.exact import ratio
from quaymark.jobs.ledgers import filter_unprocessed
from quaymark.model.tables import CALLS
from quaymark.operators.frames import summarise, union_all, zero_nulls
from quaymark.operators.joins import lookup_join
from quaymark.plans.marts.cargo import PORT_MONTH
from quaymark.plans.staging.corrections import apply_corrections, validate_updates
from quaymark.sources.files import fingerprint_files
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import Snapshot, TableStore, Transaction
from quaymark.sources.warehouse import UNIQUE_TABLES_NOTE, Warehouse

APPLIED_UPDATES = "applied_call_updates"
REFUSED_UPDATES = "refused_call_updates"
MONTHLY_CALL_METRICS = "monthly_call_figures"

_CALLS_DIGEST_KEY = "monthly_call_figures_inputs"
_ID = CALLS.id_column

# Each call's contribution to the monthly metrics. The mean is stored as a sum and a count to allow incremental updates.
_CONTRIBUTION_EXPRS = {
    "month_delayed_calls": "int(is_delayed = 1)",
    "month_crane_moves": "crane_moves_total",
    "turnaround_hundredths": "bigint(turnaround_hours * 100)",
    "timed_calls": "int(turnaround_hours IS NOT NULL)",
}


def apply_call_updates(store: TableStore, updates_df: DataFrame) -> Snapshot:
    """Apply the unprocessed updates in ``updates_df``, which must be deduplicated, and return the new snapshot.

    Rejected updates are written to ``refused_call_updates`` with a reason. Once the calls are deduplicated and
    ``monthly_call_figures`` is in sync with them, only the corrected calls and affected months are written. All tables
    are committed atomically, and updates that were already applied or rejected are never reprocessed.
    """
    with store.transaction() as txn, Scratch(store.spark) as scratch:
        _prepare_tables(txn)
        pending_df = scratch.keep(
            filter_unprocessed(
                updates_df, "update_id", txn.before, APPLIED_UPDATES, REFUSED_UPDATES
            )
        )
        calls_df = scratch.keep(
            lookup_join(
                txn.after.read(CALLS.name),
                pending_df.select(_ID).distinct(),
                _ID,
                "left_semi",
            )
        )
        validated_df = validate_updates(calls_df, pending_df, scratch)
        applied_df = txn.append_split(
            validated_df, "reason IS NULL", APPLIED_UPDATES, REFUSED_UPDATES
        )
        if not applied_df.isEmpty():
            corrected_part = txn.write(apply_corrections(calls_df, applied_df))
            txn.upsert(CALLS.name, corrected_part, CALLS.key)
            after_df = corrected_part.read(store.spark)
            before_df = lookup_join(calls_df, after_df.select(_ID), _ID, "left_semi")
            affected_months_df = after_df.select(*PORT_MONTH).distinct()
            old_metrics_df = lookup_join(
                txn.after.read(MONTHLY_CALL_METRICS),
                affected_months_df,
                PORT_MONTH,
                "left_semi",
            )
            new_metrics_df = _aggregate_monthly_metrics(
                old_metrics_df,
                _compute_contributions(after_df, 1),
                _compute_contributions(before_df, -1),
            )
            txn.upsert(MONTHLY_CALL_METRICS, txn.write(new_metrics_df), PORT_MONTH)
        txn.notes[_CALLS_DIGEST_KEY] = _compute_calls_digest(txn)
    return txn.after


def get_calls_with_monthly_metrics(snapshot: Snapshot) -> DataFrame:
    """Return each call's timestamps and measures, with its applied and rejected update counts and monthly metrics."""
    updates_df = union_all(
        snapshot.read(name) for name in (APPLIED_UPDATES, REFUSED_UPDATES)
    )
    count_exprs = {
        "updates_applied": "count_if(reason IS NULL)",
        "updates_refused": "count(reason)",
    }
    calls_df = lookup_join(
        Warehouse(snapshot).table(CALLS),
        summarise(updates_df, [_ID], **count_exprs),
        _ID,
        "left",
    )
    metrics_df = snapshot.read(MONTHLY_CALL_METRICS).drop(
        "turnaround_hundredths", "timed_calls"
    )
    metrics_df = metrics_df.withColumns(
        {name: metrics_df[name].cast("int") for name in ("year", "month")}
    )
    timestamp_columns = ("arrival_datetime", "berth_datetime", "departure_datetime")
    return lookup_join(
        zero_nulls(calls_df, *count_exprs), metrics_df, PORT_MONTH, row_id=_ID
    ).select(
        _ID,
        *PORT_MONTH,
        *timestamp_columns,
        *CALLS.measures,
        *count_exprs,
        *metrics_df.columns[len(PORT_MONTH) :],
    )


def _prepare_tables(txn: Transaction) -> None:
    warehouse = Warehouse(txn.before)
    if warehouse.may_repeat(CALLS):
        deduplicated_df = txn.before.read(CALLS.name).dropDuplicates(CALLS.key)
        txn.replace(
            CALLS.name,
            txn.write(deduplicated_df.sortWithinPartitions(*CALLS.file_order)),
        )
        txn.notes[UNIQUE_TABLES_NOTE] = [
            *txn.notes.get(UNIQUE_TABLES_NOTE, ()),
            CALLS.name,
        ]
    if txn.notes.get(_CALLS_DIGEST_KEY) != _compute_calls_digest(txn):
        metrics_df = _aggregate_monthly_metrics(
            _compute_contributions(txn.after.read(CALLS.name), 1)
        )
        txn.replace(MONTHLY_CALL_METRICS, txn.write(metrics_df))


def _compute_calls_digest(txn: Transaction) -> int:
    return fingerprint_files(txn.before.spark, txn.tables[CALLS.name].paths)


def _compute_contributions(calls_df: DataFrame, sign: int) -> DataFrame:
    return calls_df.selectExpr(
        *PORT_MONTH,
        *(f"{sign}L * {expr} AS {name}" for name, expr in _CONTRIBUTION_EXPRS.items()),
    )


def _aggregate_monthly_metrics(*dfs: DataFrame) -> DataFrame:
    totals_df = summarise(
        union_all(dfs),
        PORT_MONTH,
        **{name: f"coalesce(sum({name}), 0)" for name in _CONTRIBUTION_EXPRS},
    )
    avg_column = "month_avg_turnaround_hours"
    return zero_nulls(
        totals_df.withColumn(
            avg_column, ratio("turnaround_hundredths", "timed_calls * 100", 2)
        ),
        avg_column,
    )
