"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number

from quaymark.functions.conditions import LiteralValue, literal


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression to its mapping key, for use in ``select`` or ``agg``."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def summarise(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column | str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*alias_columns(aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def without_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate ``rows``, assuming that rows with the same ``keys`` are exact duplicates."""
    # Grouping by key allows column pruning, but with string columns Spark would use sort instead of hash aggregation.
    return (
        rows.distinct()
        if _has_string_columns(rows)
        else rows.dropDuplicates(list(keys))
    )


def deduplicate_by_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``without_copies``, for rows that are already partitioned by a subset of ``keys``.

    Aggregating them would hold every row in two hash tables. A single sort holds each row once, and a join on the
    first key can reuse its ordering.
    """
    dedup_columns = dict.fromkeys(
        [*keys, *rows.columns] if _has_string_columns(rows) else keys
    )
    window = Window.partitionBy(*dedup_columns).orderBy(keys[-1])
    return (
        rows.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def zero_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with 0 in the given numeric columns, preserving their exact types."""
    column_types = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: expr(f"coalesce({name}, cast(0 AS {column_types[name]}))")
            for name in columns
        }
    )


def widen_smallints(rows: DataFrame) -> DataFrame:
    """Cast every smallint column to int."""
    return rows.withColumns(
        {
            name: expr(f"int({name})")
            for name, dtype in rows.dtypes
            if dtype == "smallint"
        }
    )


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[LiteralValue]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, using an inline table so that the optimizer knows its size."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values}").toDF(*columns)


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )


def _has_string_columns(rows: DataFrame) -> bool:
    return any(dtype == "string" for _, dtype in rows.dtypes)
