"""Hierarchical best-fit bin packing of pieces into training sequences.

Pieces are hashed into groups, which are packed in parallel using best-fit decreasing. Nearly full bins are final. Each
remaining bin becomes a single item at the next level, where several groups are merged, until only one group is left.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from quaymark.llm.documents import PassthroughColumns, stored
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join
from quaymark.sources.scratch import Scratch

_PLACEMENT_SCHEMA = (
    "group bigint, item bigint, bin bigint, offset bigint, residual bigint"
)


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    fill_threshold: float = 0.995,
    group_items: int = 2**16,
    fan_in: int = 16,
) -> DataFrame:
    """Pack rows into sequences by ``length``, without gaps, adding each row's ``sequence_id`` and ``offset``.

    Each task packs about ``group_items`` items, and ``fan_in`` groups are merged at the next level. To keep that bound
    at every level, a group promotes only its emptiest bins with a fill ratio below ``fill_threshold``; the rest are final.

    Every row, including duplicates, is placed exactly once, and empty input produces empty output. Ties in length are
    broken by input order. A null length counts as zero, and a length above ``capacity`` gets its own sequence. Other
    columns pass through unless an output column has the same name.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in lies between 2 and group_items")
    scratch = Scratch(pieces.sparkSession)
    passthrough = PassthroughColumns(
        pieces, length="greatest(bigint(length), 0)", item=monotonically_increasing_id()
    )
    rows = stored(passthrough.rows, scratch)
    pack_group = partial(
        _pack_group, capacity, fill_threshold * capacity, group_items // fan_in
    )

    def pack_level(items: DataFrame) -> DataFrame:
        return stored(
            items.groupBy("group").applyInArrow(
                lambda group: pack_group(group), _PLACEMENT_SCHEMA
            ),
            scratch,
        )

    num_groups = max(1, math.ceil(rows.count() / group_items))
    levels = [
        pack_level(
            rows.selectExpr(
                f"pmod(xxhash64(item), {num_groups}) AS group", "item", "length"
            )
        )
    ]
    while num_groups > 1:
        num_groups = math.ceil(num_groups / fan_in)
        underfull = levels[-1].filter("residual IS NOT NULL")
        levels.append(
            pack_level(
                underfull.selectExpr(
                    f"group % {num_groups} AS group", "item", "residual AS length"
                )
            )
        )

    # Propagate placements down from the root so that only the last join processes every piece.
    placements = levels.pop()
    while levels:
        merged_bins = stored(
            placements.selectExpr(
                "item AS bin", "bin AS merged_into", "offset AS shift"
            ),
            scratch,
        )
        placements = lookup_join(levels.pop(), merged_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(merged_into, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return passthrough.result(
        lookup_join(rows, stored(placements, scratch), "item"),
        sequence_id="bin",
        offset="offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sequences = summarise(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item in order to the fullest bin it fits. Return bin ids (index of the bin's first item) and offsets."""
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = [], []
    for item_index, length in enumerate(lengths):
        bin_id, free_space = item_index, capacity
        if (best_index := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_group(
    capacity: int, full_enough: float, most_residuals: int, group: pa.Table
) -> pa.Table:
    """Return each item's bin and offset. The first item of each promoted bin has the bin's total length as ``residual``."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = group["length"].to_numpy()
    bins, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
    bin_loads = np.bincount(bins, lengths, len(bins)).astype(np.int64)
    underfull = np.flatnonzero(
        (bins == np.arange(len(bins))) & (bin_loads < full_enough)
    )
    is_final = np.ones(len(bins), bool)
    is_final[
        underfull[np.argsort(bin_loads[underfull], kind="stable")[:most_residuals]]
    ] = False
    placements = {
        "bin": group["item"].take(bins),
        "offset": offsets,
        "residual": pa.array(bin_loads, mask=is_final),
    }
    return pa.table({"group": group["group"], "item": group["item"], **placements})
