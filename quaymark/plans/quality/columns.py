"""Column-level audits: nulls, text lengths, check constraints and request field validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quaymark.functions.conditions import sql_or, explode_matching_labels
from quaymark.model.constraints import (
    CHECKS,
    NOT_NULL_TABLES,
    TEXT_LIMITS,
    check_violation_conditions,
)
from quaymark.model.requests import FIELD_RULES
from quaymark.model.tables import REQUESTS, Table
from quaymark.operators.frames import (
    create_literal_df,
    summarise,
    union_all,
    zero_nulls,
)
from quaymark.sources.warehouse import Warehouse

COLUMN_KEY = ["table_name", "column_name"]


def null_counts(warehouse: Warehouse) -> DataFrame:
    """Run ``profile_nulls`` on every required column that isn't validated upstream."""
    return profile_nulls(warehouse, {table: table.columns for table in NOT_NULL_TABLES})


def profile_nulls(
    warehouse: Warehouse, columns_by_table: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Return, per column, the table's distinct row count, the null count and the lowest id with a null.

    Each row is projected to its id and a null bitmask before deduplication to keep the shuffle small.
    """
    profiles = []
    for table, columns in columns_by_table.items():
        bitmask_sql = " + ".join(
            f"if({column} IS NULL, {1 << bit}L, 0)"
            for bit, column in enumerate(columns)
        )
        null_patterns = summarise(
            warehouse.distinct(table, f"{bitmask_sql} AS null_bits"),
            ["null_bits"],
            row_count="count(*)",
            first_id=(
                f"min({table.id_column})"
                if table.types[table.id_column] == "bigint"
                else "min(bigint(NULL))"
            ),
        )
        metrics_sql = ", ".join(
            f"""struct('{table.name}' AS table_name, '{column}' AS column_name,
                coalesce(sum(row_count), 0) AS row_count,
                coalesce(sum(row_count * bit_get(null_bits, {bit})), 0) AS null_count,
                min(if(bit_get(null_bits, {bit}) = 1, first_id, NULL)) AS first_bad_id)"""
            for bit, column in enumerate(columns)
        )
        profiles.append(null_patterns.selectExpr(f"inline(array({metrics_sql}))"))
    return union_all(profiles)


def text_lengths(warehouse: Warehouse) -> DataFrame:
    """Return the maximum length and the counts of too-long and empty values for each length-limited column.

    Only invalid rows keep their id, so valid rows are combined before the shuffle and duplicates still count once.
    """
    length_dfs = []
    for table, limits in TEXT_LIMITS.items():
        is_invalid = sql_or(
            f"length({column}) NOT BETWEEN 1 AND {limit}"
            for column, limit in limits.items()
        )
        df = warehouse.table(table).selectExpr(
            f"if({is_invalid}, {table.id_column}, NULL) AS offender", *limits
        )
        lengths = summarise(
            df, ["offender"], **{column: f"max(length({column}))" for column in limits}
        )
        stack_args = ", ".join(
            f"'{table.name}', '{column}', {limit}, {column}"
            for column, limit in limits.items()
        )
        length_dfs.append(
            lengths.selectExpr(
                f"stack({len(limits)}, {stack_args}) AS (table_name, column_name, length_limit, length)"
            )
        )
    limits_df = create_literal_df(
        warehouse.spark,
        [*COLUMN_KEY, "length_limit"],
        [
            (table.name, column, limit)
            for table, limits in TEXT_LIMITS.items()
            for column, limit in limits.items()
        ],
    )
    return summarise(
        union_all([limits_df, *length_dfs]),
        limits_df.columns,
        longest="max(length)",
        too_long_rows="count_if(length > length_limit)",
        empty_rows="count_if(length = 0)",
    )


def check_violations(warehouse: Warehouse) -> DataFrame:
    """Return one row per record and column that violates a check. Deduplicate the results, not the source tables."""
    return union_all(
        warehouse.table(table)
        .select(
            table.id_column,
            explode_matching_labels(check_violation_conditions(table)).alias(
                "column_name"
            ),
        )
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.id_column}) AS record_key",
            "column_name",
        )
        for table in CHECKS
    ).distinct()


def count_violations_per_check(violations: DataFrame) -> DataFrame:
    """Return every check with its condition and violation count, including checks with no violations."""
    checks = create_literal_df(
        violations.sparkSession,
        [*COLUMN_KEY, "condition"],
        [
            (table.name, column, condition)
            for table, rules in CHECKS.items()
            for column, condition in rules.items()
        ],
    )
    counts = summarise(violations, COLUMN_KEY, violation_count="count(*)")
    return zero_nulls(checks.join(counts, COLUMN_KEY, "left"), "violation_count")


def request_field_errors(warehouse: Warehouse) -> DataFrame:
    """Return each request field that violates a published rule, with its error type. No lookups are performed."""
    error_conditions = {}
    for rule in FIELD_RULES:
        error_conditions[f"{rule.field} {rule.problem}"] = (
            f"{rule.applies} AND NOT ({rule.published})"
        )
        if not rule.optional:
            error_conditions[f"{rule.field} missing"] = (
                f"{rule.applies} AND {rule.field} IS NULL"
            )
    errors = (
        warehouse.table(REQUESTS)
        .select(
            "request_id", explode_matching_labels(error_conditions).alias("finding")
        )
        .distinct()
    )
    return errors.selectExpr(
        "request_id",
        "substring_index(finding, ' ', 1) AS field_name",
        "substring_index(finding, ' ', -1) AS problem",
    )
