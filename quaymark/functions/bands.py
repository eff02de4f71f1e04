"""Bucket measures into labelled bands and tiers for reporting."""

from __future__ import annotations

from pyspark.sql import Column

from quaymark.functions.conditions import case_when, map_column_values
from quaymark.model.vocabulary import CARGO_FAMILIES

# Band labels mapped to SQL conditions, evaluated in order; the first match applies.
TURNAROUND_BANDS = {
    "Fast (<24h)": "turnaround_hours < 24",
    "Normal (24-48h)": "turnaround_hours < 48",
    "Slow (48-72h)": "turnaround_hours < 72",
    "Very Slow (>72h)": "true",
}
WAITING_BANDS = {
    "No Wait": "berth_waiting_hours = 0",
    "Short (<6h)": "berth_waiting_hours <= 6",
    "Medium (6-24h)": "berth_waiting_hours <= 24",
    "Long (>24h)": "true",
}
VALUE_TIERS = {
    "High Value (≥$10M)": "cargo_value_usd >= 10000000",
    "Medium Value ($1M–$10M)": "cargo_value_usd >= 1000000",
    "Standard ($100k–$1M)": "cargo_value_usd >= 100000",
    "Low Value (<$100k)": "true",
}


def turnaround_band() -> Column:
    """Return the band label for ``turnaround_hours``. Nulls map to the slowest band."""
    return case_when(TURNAROUND_BANDS)


def turnaround_band_id() -> Column:
    """Return the turnaround band ID, starting at 1 for the fastest band."""
    return case_when(dict(enumerate(TURNAROUND_BANDS.values(), start=1)))


def waiting_band() -> Column:
    """Return the band label for ``berth_waiting_hours``."""
    return case_when(WAITING_BANDS)


def cargo_value_tier() -> Column:
    """Return the tier label for ``cargo_value_usd``."""
    return case_when(VALUE_TIERS)


def cargo_family() -> Column:
    """Map ``cargo_type_key`` to its cargo family."""
    return map_column_values("cargo_type_key", CARGO_FAMILIES, otherwise="Other")
