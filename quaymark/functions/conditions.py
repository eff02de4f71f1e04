"""Build conditional column expressions from value mappings and rules."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

LiteralValue = str | int | None


def literal(value: LiteralValue) -> str:
    """Format ``value`` as a Spark SQL literal."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return "NULL" if value is None else str(value)


def as_list(values: LiteralValue | Collection[LiteralValue]) -> list[LiteralValue]:
    """Normalise a scalar or a collection to a list."""
    return [values] if isinstance(values, LiteralValue) else list(values)


def sql_in(column: str, values: Iterable[LiteralValue]) -> str:
    """Build a SQL ``IN`` predicate that matches ``column`` against ``values``."""
    return f"{column} IN ({', '.join(map(literal, values))})"


def case_when(
    conditions: Mapping[LiteralValue, str], otherwise: LiteralValue = None
) -> Column:
    """Build a ``CASE WHEN`` expression that returns the label of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return (
        expr(f"CASE {branches} ELSE {literal(otherwise)} END")
        if conditions
        else lit(otherwise)
    )


def explode_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Explode the labels of all matching conditions into one row each."""
    labels = ", ".join(
        f"if({condition}, array({literal(label)}), array())"
        for label, condition in conditions.items()
    )
    return expr(f"explode(if({sql_or(conditions.values())}, concat({labels}), NULL))")


def sql_or(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` into a single SQL predicate with ``OR``."""
    return " OR ".join(f"({condition})" for condition in conditions)


def map_column_values(
    column: str,
    mapping: Mapping[LiteralValue, LiteralValue],
    otherwise: LiteralValue = None,
) -> Column:
    """Look up the value of ``column`` in ``mapping``, defaulting to ``otherwise``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return expr(f"CASE {column} {branches} ELSE {literal(otherwise)} END")
