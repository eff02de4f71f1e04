"""Strict format patterns for CSV values. Spark's own parsers would also accept commas, spaces and partial dates."""

from __future__ import annotations

_INTEGER = "-?[0-9]+"
_PATTERNS = {
    "boolean": "(?i:true|false)",
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": r"-?[0-9]+(?:\.[0-9]+)?",
    "timestamp_ntz": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def spelling(data_type: str, *, whole_seconds: bool = True) -> str:
    """Return the regex that values of a non-string ``data_type`` must match."""
    fraction = (
        r"(?:\.[0-9]{1,6})?"
        if data_type == "timestamp_ntz" and not whole_seconds
        else ""
    )
    return _PATTERNS[data_type.partition("(")[0]] + fraction
