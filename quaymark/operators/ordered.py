"""Skew-tolerant lag and running aggregates that avoid sorting a hot key in a single task.

A plain window sends all rows of a key to one task. Here the rows of a hot key are range-partitioned into slices at
sampled boundaries, and the window runs on each slice. A slice needs only a single aggregate over the preceding slices,
which is computed from one summary row per slice and joined back. Other keys have one slice each.

One materialised sample provides both the hot keys and their boundaries, and the hot rows are materialised once for all
summaries. The table is therefore sampled once and then scanned twice, or only once if no key is hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, row_number, struct

from quaymark.operators.joins import lookup_join
from quaymark.operators.skew import (
    HotKeys,
    find_hot_keys_in_sample,
    sample_by_hash,
    get_sample_fraction,
)
from quaymark.sources.scratch import Scratch

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Add columns with the ``with_`` methods, then read ``rows``."""

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _hot: HotKeys | None = None
    _scratch: Scratch | None = None
    # The rows before deduplication. Slice summaries are computed from these to avoid sorting first.
    _with_copies: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        may_flood: bool = False,
        scratch: Scratch | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys`` in ``order_by`` order, splitting hot keys into slices.

        Key and order columns must not be null. The last order column must be an id shared only by duplicate rows.

        Set ``may_flood`` if duplicates of a single row could overload a task. The sample is then also used to decide
        whether to deduplicate first.
        """
        if not (fraction := get_sample_fraction(df)):
            return cls(df, keys, order_by)
        scratch = scratch or Scratch(df.sparkSession)
        sample = scratch.keep(
            sample_by_hash(
                df.select(*keys, *order_by),
                None if may_flood else order_by[-1],
                fraction,
            )
        )
        hot_keys = find_hot_keys_in_sample(sample, fraction, keys)
        if (
            hot_keys
            and may_flood
            and find_hot_keys_in_sample(sample, fraction, order_by[-1:])
        ):
            df, sample = df.distinct(), sample.distinct()
            hot_keys = find_hot_keys_in_sample(sample, fraction, keys)
        if hot_keys is None:
            return cls(df, keys, order_by)
        boundaries = scratch.keep(
            _compute_range_boundaries(
                sample.filter(hot_keys.condition),
                keys,
                order_by,
                math.ceil(hot_keys.piece_rows * fraction),
            )
        )
        sliced = scratch.keep(
            _assign_slices(
                df.filter(hot_keys.condition), boundaries, order_by, hot_keys
            )
        )
        unsliced = df.filter(f"NOT ({hot_keys.condition})").withColumn(
            "_slice", lit(-1)
        )
        return cls(unsliced.unionByName(sliced), keys, order_by, hot_keys, scratch)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice")

    def without_copies(self) -> OrderedGroups:
        """Deduplicate by row id. Duplicates are adjacent in the sort order, so this needs no extra shuffle."""
        row_id = col(self._order[-1])
        flagged = self._sliced.withColumn(
            "_is_copy", lag(row_id).over(self._window()).eqNullSafe(row_id)
        )
        return replace(
            self,
            _sliced=flagged.filter("NOT _is_copy").drop("_is_copy"),
            _with_copies=self._sliced,
        )

    def with_previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of the previous row's ``columns``; null in a group's first row."""
        values = struct(*columns)
        slice_lag = lag(values).over(self._window())
        if self._hot is None:
            return self._adding(name, slice_lag)
        with_sort_key = self._hot_rows(
            struct(struct(*self._order).alias("place"), values.alias("values"))
        )
        return self._adding(
            name,
            coalesce(slice_lag, "_earlier.values"),
            self._over_earlier_slices(F.max, with_sort_key),
        )

    def with_sum_before(self, name: str, expr: str) -> OrderedGroups:
        """Add the sum of ``expr`` over the preceding rows; 0 if there are none."""
        slice_sum = coalesce(self._over_earlier_rows(F.sum, expr), lit(0))
        if self._hot is None:
            return self._adding(name, slice_sum)
        terms = self._hot_rows(F.expr(expr))
        if self._with_copies is not None:
            # Duplicates must be summed only once. Zeros don't need a row id, so they are combined before the shuffle.
            terms = terms.selectExpr(
                *self._slice_key, "_value", f"if(_value != 0, {self._order[-1]}, NULL)"
            ).distinct()
        return self._adding(
            name,
            slice_sum + coalesce("_earlier", lit(0)),
            self._over_earlier_slices(F.sum, terms),
        )

    def with_max_before(self, name: str, expr: str) -> OrderedGroups:
        """Add the maximum of ``expr`` over the preceding rows; null if they have no non-null value."""
        slice_max = self._over_earlier_rows(F.max, expr)
        if self._hot is None:
            return self._adding(name, slice_max)
        prefix_aggregates = self._over_earlier_slices(
            F.max, self._hot_rows(F.expr(expr))
        )
        return self._adding(name, greatest(slice_max, "_earlier"), prefix_aggregates)

    @property
    def _slice_key(self) -> list[str]:
        return [*self._keys, "_slice"] if self._hot else list(self._keys)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key).orderBy(*self._order)

    def _hot_rows(self, value: Column) -> DataFrame:
        df = self._sliced if self._with_copies is None else self._with_copies
        return df.filter("_slice >= 0").withColumn("_value", value)

    def _over_earlier_rows(self, aggregate: Aggregate, expr: str) -> Column:
        return aggregate(F.expr(expr)).over(
            self._window().rowsBetween(Window.unboundedPreceding, -1)
        )

    def _over_earlier_slices(
        self, aggregate: Aggregate, hot_rows: DataFrame
    ) -> DataFrame:
        """Return one row per slice, with the aggregate of ``_value`` over its key's preceding slices as ``_earlier``."""
        window = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = hot_rows.groupBy("_slice", *self._keys).agg(
            aggregate("_value").alias("_summary")
        )
        return summaries.select(
            *self._slice_key, aggregate("_summary").over(window).alias("_earlier")
        )

    def _adding(
        self, name: str, column: Column, prefix_aggregates: DataFrame | None = None
    ) -> OrderedGroups:
        df = self._sliced
        if prefix_aggregates is not None:
            df = lookup_join(
                df, self._scratch.keep(prefix_aggregates), self._slice_key, "left"
            )
        return replace(
            self,
            _sliced=df.select(*self._sliced.columns, column.alias(name)),
            _with_copies=None,
        )


def _compute_range_boundaries(
    sample: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    samples_per_slice: int,
) -> DataFrame:
    """Return each key with its sorted slice boundaries in ``_cuts``. In total there are about eight per task."""
    return (
        sample.select(*keys, struct(*order_by).alias("_place"))
        .withColumn(
            "_number", row_number().over(Window.partitionBy(*keys).orderBy("_place"))
        )
        .groupBy(*keys, F.expr(f"_number div {samples_per_slice}"))
        .agg(F.max("_place").alias("_cut"))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(_cut)) AS _cuts"))
    )


def _assign_slices(
    df: DataFrame, boundaries: DataFrame, order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``_slice``: the number of the key's boundaries at or before the row, found by binary search."""
    sliced = lookup_join(
        df, boundaries, boundaries.columns[:-1], "left", row_id=order_by[-1]
    )
    sliced = sliced.withColumns({"_place": struct(*order_by), "_slice": lit(0)})
    for bit in reversed(range((2 * hot_keys.most_pieces).bit_length())):
        candidate = f"_slice + {1 << bit}"
        search_step = (
            f"if(try_element_at(_cuts, {candidate}) <= _place, {candidate}, _slice)"
        )
        sliced = sliced.withColumn("_slice", F.expr(search_step))
    return sliced.select(*df.columns, "_slice")
