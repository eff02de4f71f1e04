"""Full-refresh and incremental warehouse loads from a directory of CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from quaymark.jobs.append import DELIVERY_LEDGER, ROLLED_BACK_LINES
from quaymark.model.period import Period
from quaymark.model.tables import (
    CALLS,
    FACTS,
    LOOKUP,
    LOOKUP_ATTRIBUTES,
    LOOKUP_DETAILS,
    MOVEMENTS,
    PORTS,
    TERMINALS,
    VESSELS,
    YARD_TABLES,
    Table,
)
from quaymark.operators.frames import (
    create_literal_df,
    alias_columns,
    summarise,
    union_all,
)
from quaymark.plans.quality.screening import (
    validate_rows,
    validate_lengths_and_unique_codes,
)
from quaymark.plans.staging.calendar import build_national_holiday_members
from quaymark.session import run_in_parallel, create_observation_session
from quaymark.sources import dimension_files
from quaymark.sources.csv_files import RAW_RECORD, read_csv
from quaymark.sources.files import Location
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import StoredTable, TableStore, Transaction
from quaymark.sources.warehouse import PERIOD_NOTE, UNIQUE_TABLES_NOTE, Warehouse

# Ordered by foreign key dependency: each stage references only tables from earlier stages.
LOAD_STAGES = ((PORTS, LOOKUP), (TERMINALS, VESSELS), (CALLS,), (MOVEMENTS,))
LOADED_TABLES = tuple(table for stage in LOAD_STAGES for table in stage)

# Generated holiday keys start here to avoid collisions with the lookup table's own keys.
_FIRST_NATIONAL_HOLIDAY_KEY = 1_000_001

_ROW_COUNT_EXPRS = {
    "rows_read": "coalesce(sum(copies), 0)",
    "rows_repeated": "coalesce(sum(copies - 1), 0)",
    "rows_rejected": "count(reason)",
    "rows_loaded": "count(copies) - count(reason)",
}


class RejectedRowsError(ValueError):
    """Raised when a row fails validation during a strict load."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for a warehouse load.

    ``strict`` aborts on any invalid row. ``period`` sets the calendar's year range, and ``holidays`` lists countries
    whose public holidays to include. ``thorough`` also enforces string length limits and uniqueness of codes.
    """

    strict: bool = False
    period: Period | None = None
    holidays: Sequence[str] = ()
    thorough: bool = False


class TableLoadResult(NamedTuple):
    """The valid (``sound``) and rejected rows of one table. Both include the ``copies`` and ``reason`` columns."""

    sound: StoredTable
    rejected: StoredTable
    counts: Observation | None


def full_refresh(
    spark: SparkSession, csv_dir: str, target: str, options: LoadOptions | None = None
) -> DataFrame:
    """Overwrite the warehouse in ``target`` with the CSV files in ``csv_dir`` and return row counts per table.

    Exact duplicates are loaded once. Invalid rows go to ``rejected_<table>`` with a rejection reason. A missing file
    produces an empty table. Yard tables are preserved, or created empty if missing. Readers see the previous
    warehouse until the last table is written.
    """
    with TableStore(spark, target).transaction() as changes:
        results = replace_tables(
            changes, csv_dir, options or LoadOptions(), counted=True
        )
    return _summarise_load_counts(spark, results)


def extend_warehouse(
    spark: SparkSession, csv_dir: str, target: str, options: LoadOptions | None = None
) -> DataFrame:
    """Load like ``full_refresh``, but append to the existing tables, including dimensions.

    Rows whose key already exists are rejected, so reloading the same files adds nothing.
    """
    with TableStore(spark, target).transaction() as changes:
        results = _load_tables(changes, csv_dir, options or LoadOptions(), counted=True)
    return _summarise_load_counts(spark, results)


def replace_tables(
    changes: Transaction, csv_dir: str, options: LoadOptions, *, counted: bool = False
) -> dict[Table, TableLoadResult]:
    """Run a full refresh within an existing transaction. If ``counted``, collect row counts during the write."""
    changes.forget(
        *(table.name for table in LOADED_TABLES),
        *map(dimension_files.details_table, LOOKUP_DETAILS),
    )
    # Facts from earlier deliveries are dropped with the old warehouse, so allow those deliveries to be appended again.
    changes.forget(DELIVERY_LEDGER, ROLLED_BACK_LINES)
    changes.notes[UNIQUE_TABLES_NOTE] = [table.name for table in FACTS]
    for table in YARD_TABLES:
        changes.append(table.name, StoredTable(table.types, []))
    return _load_tables(changes, csv_dir, options, counted=counted)


def rejected_table_name(table: Table) -> str:
    """Return the name of the table holding the rows rejected by the latest load."""
    return f"rejected_{table.name}"


def _load_tables(
    changes: Transaction, csv_dir: str, options: LoadOptions, *, counted: bool
) -> dict[Table, TableLoadResult]:
    """Parse all files in parallel, then validate and append their rows stage by stage."""
    spark = (
        create_observation_session(changes.before.spark)
        if counted
        else changes.before.spark
    )
    if not Location(spark, csv_dir).exists():
        raise FileNotFoundError(f"there is no folder {csv_dir} to load from")
    if options.period:
        changes.notes[PERIOD_NOTE] = [
            options.period.first_year,
            options.period.last_year,
        ]
    dimension_dfs = dimension_files.read_dimension_files(spark, csv_dir)
    results = {}
    with Scratch(spark) as scratch:

        def parse_and_deduplicate(table: Table) -> DataFrame:
            records = _read_table(spark, csv_dir, table)
            if table == LOOKUP:
                records = union_all(
                    [records, *_get_extra_lookup_members(spark, dimension_dfs, options)]
                )
            deduplicated = summarise(records, records.columns, copies="count(*)")
            return scratch.keep(
                deduplicated.selectExpr("*", f"{RAW_RECORD} IS NOT NULL AS malformed")
            )

        def validate_and_write(table: Table) -> TableLoadResult:
            warehouse = Warehouse(changes.after)
            validated = validate_rows(parsed[table], table, warehouse, scratch).drop(
                "malformed"
            )
            if options.thorough:
                validated = validate_lengths_and_unique_codes(
                    validated, table, warehouse, scratch
                )
            # No shuffle may follow the observation: retried tasks are counted exactly once only in the final stage.
            observation = Observation() if counted else None
            df = (
                validated.observe(observation, *alias_columns(_ROW_COUNT_EXPRS))
                if counted
                else validated
            )
            return TableLoadResult(
                *changes.write_split(df, "reason IS NULL", table.file_order),
                observation,
            )

        parsed = run_in_parallel(
            spark, parse_and_deduplicate, {table: table for table in LOADED_TABLES}
        )
        for stage in LOAD_STAGES:
            results |= run_in_parallel(
                spark, validate_and_write, {table: table for table in stage}
            )
            for table in stage:
                _write_load_result(
                    changes, table, results[table], strict=options.strict
                )
    _write_lookup_details(changes, dimension_dfs, results[LOOKUP].sound)
    return results


def _write_load_result(
    changes: Transaction, table: Table, result: TableLoadResult, *, strict: bool
) -> None:
    if strict and result.rejected.paths:
        sample_row = result.rejected.read(changes.before.spark).first()
        raise RejectedRowsError(f"{table.name} has bad rows, such as {sample_row}")
    changes.append(table.name, replace(result.sound, types=table.types))
    changes.replace(rejected_table_name(table), result.rejected)


def _summarise_load_counts(
    spark: SparkSession, results: Mapping[Table, TableLoadResult]
) -> DataFrame:
    """Return the counts of read, duplicate, rejected and loaded rows per table."""
    rows = [
        [table.name, *(result.counts.get[name] for name in _ROW_COUNT_EXPRS)]
        for table, result in results.items()
    ]
    counts = create_literal_df(spark, ["table_name", *_ROW_COUNT_EXPRS], rows)
    return counts.selectExpr(
        "table_name", *(f"bigint({name}) AS {name}" for name in _ROW_COUNT_EXPRS)
    )


def _read_table(spark: SparkSession, csv_dir: str, table: Table) -> DataFrame:
    """Read a table, filling nulls in non-nullable text columns with empty strings, as CSV can't distinguish the two."""
    nullable = (
        {name for names in LOOKUP_ATTRIBUTES.values() for name in names}
        if table == LOOKUP
        else ()
    )
    return read_csv(spark, csv_dir, table).fillna(
        "", [name for name in table.text_columns if name not in nullable]
    )


def _get_extra_lookup_members(
    spark: SparkSession, dimension_dfs: Mapping[str, DataFrame], options: LoadOptions
) -> list[DataFrame]:
    """Return additional lookup rows from the per-dimension files and any requested national holidays."""
    members = [
        dimension_files.to_lookup_members(dimension, records)
        for dimension, records in dimension_dfs.items()
    ]
    if options.holidays:
        members.append(
            build_national_holiday_members(
                spark, options.holidays, _FIRST_NATIONAL_HOLIDAY_KEY
            )
        )
    return members


def _write_lookup_details(
    changes: Transaction, dimension_dfs: Mapping[str, DataFrame], members: StoredTable
) -> None:
    """Append the descriptive columns of the newly loaded ``members`` to their detail tables."""
    for dimension in sorted(dimension_dfs.keys() & LOOKUP_DETAILS.keys()):
        details = dimension_files.extract_detail_columns(
            dimension, dimension_dfs[dimension], members.read(changes.before.spark)
        )
        changes.append(dimension_files.details_table(dimension), changes.write(details))
