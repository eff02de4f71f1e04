"""Helpers for comparing Spark DataFrames with DuckDB results and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from quaymark.model.tables import ALL_TABLES


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table in ALL_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a relative tolerance."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert list(zip(actual.column_names, actual.schema.types, strict=True)) == list(
        zip(expected.column_names, expected.schema.types, strict=True)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            if actual_value != expected_value and not (
                isinstance(expected_value, float)
                and actual_value == pytest.approx(expected_value, rel=1e-12)
            ):
                pytest.fail(
                    f"{name} differs: {actual.take([index]).to_pylist()} != {expected.take([index]).to_pylist()}"
                )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples with nulls last. Timezone-aware timestamps are in UTC."""
    table = _sort_table((df.selectExpr(*columns) if columns else df).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_col``. Keys must be unique."""
    pairs = collect_sorted_tuples(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def _sort_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type) and column.type.tz
            else column
        )
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )
