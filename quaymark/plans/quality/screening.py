"""Validation of incoming rows before they are loaded into the warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from quaymark.functions.conditions import case_when, map_column_values
from quaymark.model.constraints import (
    NOT_NULL_TABLES,
    UNIQUE_CODES,
    check_violation_conditions,
    foreign_keys,
    length_violation_conditions,
)
from quaymark.model.tables import CALLS, MOVEMENTS, Table
from quaymark.operators.frames import summarise, union_all
from quaymark.operators.joins import flag_key_exists, filter_to_key_range, lookup_join
from quaymark.plans.quality.keys import flag_orphans, get_parent_keys
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

# Validation error types in order of precedence, and the outcome of a delivery with no errors.
ERROR_TYPES = (
    "malformed",
    "null_value",
    "failed_check",
    "duplicate_key",
    "missing_parent",
)
COMMITTED = "committed"


def validate_rows(
    df: DataFrame,
    table: Table,
    warehouse: Warehouse,
    scratch: Scratch,
    unchecked: Collection[str] = (),
) -> DataFrame:
    """Add a rejection ``reason`` to each row, as ``error_type`` or ``error_type:column``; null for valid rows.

    ``df`` must be materialised and have a boolean ``malformed`` column. Primary keys must be unique within ``df`` and
    not already exist in ``warehouse``. Foreign keys, except those in ``unchecked``, must exist in ``warehouse``.
    """
    required_columns = table.columns if table in NOT_NULL_TABLES else table.key
    fk_columns = [key for key in foreign_keys(table) if key not in unchecked]
    error_conditions = {
        "malformed": "malformed",
        **{
            f"null_value:{column}": f"{column} IS NULL"
            for column in (*required_columns, *fk_columns)
        },
        **{
            f"failed_check:{column}": expr
            for column, expr in check_violation_conditions(table).items()
        },
        "duplicate_key": "key_is_taken",
        **{f"missing_parent:{key}": f"{key}_orphan" for key in fk_columns},
    }
    row_id = f"xxhash64({', '.join(df.columns)})"
    flagged_df = flag_orphans(df, fk_columns, warehouse, scratch, row_id)
    duplicate_keys_df = scratch.measured(_find_duplicate_keys(df, table, warehouse))
    flagged_df = flag_key_exists(
        flagged_df, duplicate_keys_df, "key_is_taken", row_id=row_id
    )
    return flagged_df.select(*df.columns, case_when(error_conditions).alias("reason"))


def validate_lengths_and_unique_codes(
    validated_df: DataFrame, table: Table, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    """Set a rejection ``reason`` on otherwise valid rows that exceed a length limit or duplicate a unique code."""
    length_error = case_when(
        {
            f"too_long:{column}": expr
            for column, expr in length_violation_conditions(table).items()
        }
    )
    existing_dfs = [warehouse.table(table)] if table.name in warehouse.snapshot else []
    length_checked_df = validated_df.withColumn(
        "reason", coalesce("reason", length_error)
    )
    return _reject_duplicate_codes(
        length_checked_df, "reason", table, scratch, *existing_dfs
    )


def validate_table_records(
    warehouse: Warehouse, table: Table, scratch: Scratch, *, few_copies: bool = False
) -> DataFrame:
    """Validate each distinct record against all table constraints, adding its first error as ``flaw`` (null if valid).

    Foreign keys are nullable unless all of the table's columns are required. Callers that deduplicate in a shuffle
    they already need can set ``few_copies`` to leave a small number of duplicates in the result.
    """
    fk_columns = foreign_keys(table)
    error_conditions = {
        **{
            f"null_value:{column}": f"{column} IS NULL"
            for column in table.columns
            if table in NOT_NULL_TABLES
        },
        **{
            f"too_long:{column}": expr
            for column, expr in length_violation_conditions(table).items()
        },
        **{
            f"failed_check:{column}": expr
            for column, expr in check_violation_conditions(table).items()
        },
        **{f"missing_parent:{key}": f"{key}_orphan" for key in fk_columns},
    }
    df = warehouse.with_few_copies(table)
    if df is not warehouse.table(table):
        # A heavily duplicated table was deduplicated in a shuffle. Materialise it so each pass doesn't repeat that.
        df = scratch.keep(df)
    flagged_df = flag_orphans(df, fk_columns, warehouse, scratch, table.id_column)
    validated_df = flagged_df.select(
        *table.columns, case_when(error_conditions).alias("flaw")
    )
    records_df = (
        validated_df.distinct()
        if warehouse.may_repeat(table) and not few_copies
        else validated_df
    )
    return _reject_duplicate_codes(records_df, "flaw", table, scratch)


def compute_delivery_outcomes(
    deliveries_df: DataFrame,
    parsed_dfs: Mapping[Table, DataFrame],
    warehouse: Warehouse,
    scratch: Scratch,
) -> DataFrame:
    """Compute each delivery's ``outcome``: its highest-precedence error type, or 'committed' with its row counts.

    ``first_reason``, ``file_stem`` and ``line_no`` identify a line with that error. Ids are checked against the
    warehouse and against all deliveries in the batch, so outcomes don't depend on processing order.
    """
    line_dfs = [deliveries_df.selectExpr("delivery_id")]
    for table, df in parsed_dfs.items():
        validated_df = validate_rows(
            df, table, warehouse, scratch, unchecked=["port_call_id"]
        )
        line_dfs.append(
            validated_df.selectExpr(
                "delivery_id", f"'{table.name}' AS file_stem", "line_no", "reason"
            )
        )
    line_dfs.append(_find_orphan_movements(parsed_dfs, warehouse))
    severity = map_column_values(
        "substring_index(reason, ':', 1)",
        {error: rank for rank, error in enumerate(ERROR_TYPES)},
    )
    summary_df = summarise(
        union_all(line_dfs).withColumn("severity", severity),
        ["delivery_id"],
        flaw="min(struct(severity, file_stem, line_no, reason)) FILTER (WHERE reason IS NOT NULL)",
        calls=f"count_if(file_stem = '{CALLS.name}')",
        movements=f"count_if(file_stem = '{MOVEMENTS.name}')",
    )
    return summary_df.selectExpr(
        "delivery_id",
        f"coalesce(substring_index(flaw.reason, ':', 1), '{COMMITTED}') AS outcome",
        "if(flaw IS NULL, calls, 0) AS calls_loaded",
        "if(flaw IS NULL, movements, 0) AS movements_loaded",
        "flaw.reason AS first_reason",
        "flaw.file_stem",
        "flaw.line_no",
    )


def _reject_duplicate_codes(
    validated_df: DataFrame,
    reason_column: str,
    table: Table,
    scratch: Scratch,
    *existing_dfs: DataFrame,
) -> DataFrame:
    """Flag rows that duplicate a unique code. An existing row takes precedence, then the valid row with the lowest key."""
    if table not in UNIQUE_CODES:
        return validated_df
    code_columns = UNIQUE_CODES[table]
    key = table.key[-1]
    validated_df = scratch.keep(validated_df)
    code_dfs = [
        df.selectExpr(*code_columns, f"struct(0 AS turn, {key}) AS claim")
        for df in existing_dfs
    ]
    code_dfs.append(
        validated_df.filter(f"{reason_column} IS NULL").selectExpr(
            *code_columns, f"struct(1 AS turn, {key}) AS claim"
        )
    )
    duplicates_df = summarise(
        union_all(code_dfs), code_columns, owner=f"min(claim).{key}", claims="count(*)"
    ).filter("claims > 1")
    reason_expr = f"coalesce({reason_column}, if(owner != {key}, 'duplicate_code:{code_columns[-1]}', NULL))"
    joined_df = lookup_join(
        validated_df, duplicates_df, code_columns, "left", row_id=key
    )
    return joined_df.withColumn(reason_column, F.expr(reason_expr)).select(
        *validated_df.columns
    )


def _find_duplicate_keys(
    df: DataFrame, table: Table, warehouse: Warehouse
) -> DataFrame:
    """Return the keys of well-formed rows that are duplicated among those rows or already exist in the warehouse."""
    keys_df = df.filter("NOT malformed").select(*table.key)
    duplicates_df = (
        keys_df.groupBy(*table.key).count().filter("count > 1").drop("count")
    )
    if table.name not in warehouse.snapshot:
        return duplicates_df
    existing_keys_df = filter_to_key_range(
        warehouse.distinct(table).select(*table.key), keys_df, table.id_column
    )
    return duplicates_df.union(
        lookup_join(existing_keys_df, keys_df.distinct(), table.key, "left_semi")
    ).distinct()


def _find_orphan_movements(
    parsed_dfs: Mapping[Table, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Return the first movement line for each referenced call missing from both the delivery and the warehouse."""
    join_keys = ["delivery_id", "port_call_id"]
    referenced_calls_df = summarise(
        parsed_dfs[MOVEMENTS].filter("port_call_id IS NOT NULL"),
        join_keys,
        line_no="min(line_no)",
    )
    unmatched_df = lookup_join(
        referenced_calls_df,
        parsed_dfs[CALLS].select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    existing_calls_df = get_parent_keys(warehouse, "port_call_id")
    return lookup_join(
        unmatched_df,
        existing_calls_df,
        "port_call_id",
        "left_anti",
        row_id="delivery_id",
    ).selectExpr(
        "delivery_id",
        f"'{MOVEMENTS.name}' AS file_stem",
        "line_no",
        "'missing_parent:port_call_id' AS reason",
    )
