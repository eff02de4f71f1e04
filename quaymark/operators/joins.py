"""Lookup joins with size-checked broadcasts and salting for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from quaymark.operators.frames import deduplicate_by_sort
from quaymark.operators.skew import find_hot_keys, fits_broadcast, repartition_by_keys


def lookup_join(
    df: DataFrame,
    parent_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str | None = None,
    parent_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to the rows of ``parent_df`` that it references. ``how`` is inner, left, left_semi or left_anti.

    ``parent_df`` is broadcast if it fits the threshold. Otherwise both sides are shuffled, with ``prune_to_referenced``
    first filtering ``parent_df`` if ``df`` is small. The join keys must have the same types on both sides.

    If ``df`` may have hot keys, including null, pass the column that distinguishes their rows as ``row_id``. Those
    rows are then salted by that id, and only the parent rows of hot keys are replicated for each salt value.

    ``parent_bytes`` overrides the optimizer's size estimate for ``parent_df``, which ignores ``explode`` and
    multiplies sizes across joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(parent_df, parent_bytes):
        return df.join(broadcast(parent_df), keys, how)
    df, parent_df, keys = _salt_if_skewed(df, parent_df, keys, row_id)
    return df.join(parent_df, keys, how).drop("_salt")


def lookup_join_with_dedup(
    df: DataFrame,
    parent_df: DataFrame,
    on: str,
    how: str,
    *,
    row_id: str,
    parent_bytes: int | None = None,
) -> DataFrame:
    """Deduplicate and join like ``lookup_join``, sharing one shuffle. Intended for input with few duplicates."""
    if fits_broadcast(parent_df, parent_bytes):
        return deduplicate_by_sort(repartition_by_keys(df, [row_id]), [row_id]).join(
            broadcast(parent_df), on, how
        )
    df, parent_df, keys = _salt_if_skewed(df, parent_df, [on], row_id)
    return (
        deduplicate_by_sort(repartition_by_keys(df, keys), [*keys, row_id])
        .join(parent_df, keys, how)
        .drop("_salt")
    )


def prune_to_referenced(parent_df: DataFrame, df: DataFrame, *keys: str) -> DataFrame:
    """Filter a large ``parent_df`` to the rows referenced by a small batch ``df``; otherwise return it unchanged.

    The filter is applied during the scan, so joining a small batch never shuffles the whole large table.
    """
    if df.isStreaming or fits_broadcast(parent_df) or not fits_broadcast(df):
        return parent_df
    return filter_to_key_range(parent_df, df, keys[0]).join(
        broadcast(df.select(*keys)), list(keys), "left_semi"
    )


def filter_to_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max range of ``key`` in ``keys_df``. The key must be numeric or a string.

    Parquet skips data outside the range, so checking increasing ids against a long history reads only recent files.
    """
    min_key, max_key = keys_df.select(F.min(key), F.max(key)).first()
    return df.filter(col(key).between(lit(min_key), lit(max_key)))


def join_dimensions(
    df: DataFrame, *dimensions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each dimension on its first column to add its attributes. An inner join drops unmatched rows."""
    for dimension in dimensions:
        df = lookup_join(df, dimension, dimension.columns[0], how)
    return df


def flag_key_exists(
    df: DataFrame, keys_df: DataFrame, flag: str, *, row_id: str | None = None
) -> DataFrame:
    """Add a boolean ``flag`` column for whether the row's key is in ``keys_df``, a single column of distinct values."""
    joined = lookup_join(
        df,
        keys_df.selectExpr("*", f"true AS {flag}"),
        keys_df.columns,
        "left",
        row_id=row_id,
    )
    return joined.selectExpr(*df.columns, f"{flag} IS NOT NULL AS {flag}")


def _salt_if_skewed(
    df: DataFrame, parent_df: DataFrame, keys: list[str], row_id: str | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of the join and the join keys, adding a ``_salt`` column if any key is hot."""
    parent_df = prune_to_referenced(parent_df, df, *keys)
    hot_keys = find_hot_keys(df, keys, row_id) if row_id else None
    if hot_keys is None:
        return df, parent_df, keys
    num_salts = hot_keys.most_pieces
    salted = df.withColumn(
        "_salt", expr(f"if({hot_keys.condition}, pmod(hash({row_id}), {num_salts}), 0)")
    )
    replicated = parent_df.withColumn(
        "_salt",
        expr(f"explode(sequence(0, if({hot_keys.condition}, {num_salts - 1}, 0)))"),
    )
    return salted, replicated, [*keys, "_salt"]
