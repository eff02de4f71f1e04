"""Point-in-interval range joins and interval merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quaymark.functions.conditions import case_when
from quaymark.functions.dates import MICROS_PER_HOUR, floor_div
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join
from quaymark.operators.ordered import OrderedGroups
from quaymark.operators.skew import estimate_size_bytes, fits_broadcast

# Time is binned into grids with cell widths of an hour, 32 hours, 43 days and so on, up to millennia.
_CELLS_PER_INTERVAL = 32
_CELL_WIDTHS = [MICROS_PER_HOUR * _CELLS_PER_INTERVAL**level for level in range(6)]


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    row_id: str,
) -> DataFrame:
    """Join each point to the intervals with the same key for which ``start <= at <= end``.

    Joining on the key alone would produce a cross product per key. Instead, each interval is exploded into the few
    cells it covers in the finest grid that suits its length, and each point is joined on its own cell in every grid
    that its key uses. The cost therefore scales with the number of matches, not with the length of the intervals.
    """
    start_us = f"unix_micros({start})"
    end_us = f"unix_micros({end})"
    width_conditions = {
        width: f"{end_us} - {start_us} <= {width * _CELLS_PER_INTERVAL}"
        for width in _CELL_WIDTHS[:-1]
    }
    with_width = intervals.filter(f"{start} <= {end}").withColumn(
        "_width", case_when(width_conditions, otherwise=_CELL_WIDTHS[-1])
    )
    grids = with_width.select(*keys, "_width").distinct()
    cells = f"sequence({floor_div(start_us, '_width')}, {floor_div(end_us, '_width')})"
    binned_intervals = with_width.withColumn("_cell", expr(f"explode({cells})"))
    binned_points = lookup_join(points, grids, keys, row_id=row_id).withColumn(
        "_cell", expr(floor_div(f"unix_micros({at})", "_width"))
    )
    exploded_bytes = estimate_size_bytes(binned_intervals) * (_CELLS_PER_INTERVAL + 1)
    if not fits_broadcast(binned_intervals, exploded_bytes):
        # Force a sort-merge join: Spark estimates one cell per interval, so it might otherwise still broadcast them.
        binned_intervals = binned_intervals.hint("merge")
    candidates = lookup_join(
        binned_points,
        binned_intervals,
        [*keys, "_width", "_cell"],
        row_id=row_id,
        parent_bytes=exploded_bytes,
    )
    return candidates.filter(f"{at} BETWEEN {start} AND {end}").drop("_width", "_cell")


def merge_overlapping(
    intervals: DataFrame, keys: Sequence[str], *, start: str, end: str, row_id: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals. ``merged_count`` is the number of input intervals in each."""
    island_start = f"if({start} <= _reach, NULL, {start})"
    islands = (
        OrderedGroups.of(intervals, keys, [start, row_id])
        .with_max_before("_reach", end)
        .with_max_before("_opened", island_start)
        .rows.withColumn(start, expr(f"coalesce({island_start}, _opened)"))
    )
    return summarise(
        islands, [*keys, start], **{end: f"max({end})"}, merged_count="count(*)"
    )
