"""Data quality checks for primary keys, unique codes and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quaymark.functions.conditions import sql_or, sql_in
from quaymark.functions.dates import is_calendar_day
from quaymark.model.constraints import PARENT_TABLES, UNIQUE_CODES, foreign_keys
from quaymark.model.tables import DIMENSIONS, FACTS, YARD_TABLES
from quaymark.operators.frames import summarise, union_all, zero_nulls
from quaymark.operators.joins import flag_key_exists, lookup_join
from quaymark.operators.skew import fits_broadcast
from quaymark.plans.quality.columns import COLUMN_KEY, profile_nulls
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

_AUDITED_TABLES = (*DIMENSIONS, *FACTS, *YARD_TABLES)
_FOREIGN_KEYS = {
    table: foreign_keys(table) for table in _AUDITED_TABLES if foreign_keys(table)
}


def get_parent_keys(warehouse: Warehouse, column: str) -> DataFrame:
    """Return the distinct valid values of a foreign key, in a column of the same name. Does not support ``date_key``."""
    if column in PARENT_TABLES:
        return warehouse.distinct(PARENT_TABLES[column]).select(column)
    return warehouse.members(column.removesuffix("_key")).select(column)


def duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Find duplicate ids and unique codes, including exact duplicate rows. Scoped codes appear as ``scope:code``."""
    primary_keys = [
        (table, table.key) for table in _AUDITED_TABLES if table.key_length == 1
    ]
    return union_all(
        summarise(warehouse.table(table), columns, row_count="count(*)")
        .filter("row_count > 1")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{columns[-1]}' AS key_column",
            f"concat_ws(':', {', '.join(columns)}) AS key_value",
            "row_count",
        )
        for table, columns in [*primary_keys, *UNIQUE_CODES.items()]
    )


def flag_orphans(
    df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    scratch: Scratch,
    row_id: str,
) -> DataFrame:
    """Add a ``<key>_orphan`` flag per foreign key of the materialised ``df``, true if a non-null value has no parent.

    Parent keys are inlined as literals for tiny tables and broadcast for small ones. For large parents, the few
    unmatched values are found first using only the key column, which avoids shuffling the wide rows once per key.
    """
    flagged_df, orphan_conditions = df, {}
    for key in keys:
        if key == "date_key":
            orphan_conditions[key] = f"NOT {is_calendar_day(warehouse.period)}"
        elif key in warehouse.few_keys:
            orphan_conditions[key] = (
                f"{key} IS NOT NULL AND NOT {sql_in(key, warehouse.few_keys[key])}"
            )
        elif fits_broadcast(parent_keys_df := get_parent_keys(warehouse, key)):
            flagged_df = flag_key_exists(flagged_df, parent_keys_df, f"{key}_known")
            orphan_conditions[key] = f"{key} IS NOT NULL AND NOT {key}_known"
        else:
            unmatched_df = scratch.keep(
                lookup_join(df.select(key).distinct(), parent_keys_df, key, "left_anti")
            )
            flagged_df = flag_key_exists(
                flagged_df, unmatched_df, f"{key}_unknown", row_id=row_id
            )
            orphan_conditions[key] = f"{key}_unknown"
    return flagged_df.selectExpr(
        *df.columns,
        *(f"{expr} AS {key}_orphan" for key, expr in orphan_conditions.items()),
    )


def orphan_rows(warehouse: Warehouse) -> DataFrame:
    """Return every orphaned foreign key value with its table, column and row id."""
    scratch = Scratch(warehouse.spark)
    orphan_dfs = []
    for table, keys in _FOREIGN_KEYS.items():
        flagged_df = flag_orphans(
            warehouse.with_few_copies(table), keys, warehouse, scratch, table.id_column
        )
        stack_args = ", ".join(
            f"'{key}', if({key}_orphan, string({key}), NULL)" for key in keys
        )
        orphan_dfs.append(
            flagged_df.filter(sql_or(f"{key}_orphan" for key in keys)).selectExpr(
                f"'{table.name}' AS table_name",
                f"string({table.id_column}) AS record_key",
                f"stack({len(keys)}, {stack_args}) AS (column_name, key_value)",
            )
        )
    return union_all(orphan_dfs).filter("key_value IS NOT NULL").distinct()


def summarise_orphans(warehouse: Warehouse, orphans_df: DataFrame) -> DataFrame:
    """Count the non-null rows, orphan rows and distinct orphan values for each foreign key."""
    checked_df = profile_nulls(warehouse, _FOREIGN_KEYS).selectExpr(
        *COLUMN_KEY, "row_count - null_count AS checked_rows"
    )
    counts_df = summarise(
        orphans_df,
        COLUMN_KEY,
        orphan_rows="count(*)",
        orphan_values="count(DISTINCT key_value)",
    )
    return zero_nulls(
        checked_df.join(counts_df, COLUMN_KEY, "left"), "orphan_rows", "orphan_values"
    )
