"""Exact division with a single HALF_UP rounding step (ties round away from zero).

``round(a / b, n)`` rounds twice, because the quotient is already limited to double precision or a fixed decimal scale.
These helpers use integer division to truncate the quotient one digit past the target scale, then round on that digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def ratio(numerator: str, denominator: str, places: int) -> Column:
    """Return the rounded quotient as a double, or as a bigint if ``places`` is 0. Division by zero returns null.

    Operands can be integers or decimals of any size. The numerator must have at most two decimal places.
    """
    return _rounded_quotient(f"cast({numerator} AS decimal(30,2))", denominator, places)


def row_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Compute ``ratio`` for row-level measures. Scaled by 100 they fit a bigint, which divides faster than decimal."""
    return _rounded_quotient(
        f"bigint({numerator} * 100L)", f"bigint({denominator} * 100L)", places
    )


def percent(part: str, total: str, places: int) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return _rounded_quotient(f"cast({part} AS decimal(26,2)) * 100", total, places)


def mean(column: str, places: int) -> Column:
    """Return the aggregate mean of an integer or decimal column, or null if it has no non-null values."""
    return ratio(f"sum({column})", f"count({column})", places)


def as_decimal(value: str) -> str:
    """Return SQL that casts a double, already rounded to at most two places, to decimal for exact arithmetic."""
    return f"cast({value} AS decimal(20,2))"


def positive_or_null(value: str) -> str:
    """Return SQL that evaluates to ``value`` if it is positive, and null otherwise."""
    return f"if({value} > 0, {value}, NULL)"


def _rounded_quotient(numerator: str, denominator: str, places: int) -> Column:
    scale = 10 ** (places + 1)
    scaled = f"round(({numerator} * {scale}) div nullif({denominator}, 0), -1)"
    return expr(f"{scaled} / {scale}" if places else f"{scaled} div {scale}")
