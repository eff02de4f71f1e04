"""Approximate percentiles using a mergeable sketch, which avoids sorting a group or collecting it in one task."""

from __future__ import annotations

PERCENTILE_LEVELS = (50, 90, 99)

# Each percentile is an actual value from the group, with a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5000


def percentile_aggregates(column: str, suffix: str) -> dict[str, str]:
    """Return SQL aggregates named ``p50_<suffix>`` etc. They share one sketch, so the percentiles are monotonic."""
    quantiles = ", ".join(f"{level / 100}D" for level in PERCENTILE_LEVELS)
    percentiles_expr = (
        f"approx_percentile({column}, array({quantiles}), {RANK_ACCURACY})"
    )
    return {
        f"p{level}_{suffix}": f"{percentiles_expr}[{index}]"
        for index, level in enumerate(PERCENTILE_LEVELS)
    }
