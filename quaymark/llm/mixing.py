"""Mixing sources to target weights, in built-in functions only.

Each source's documents are laid end to end in a random order, as many times over as its target needs, and this stream
is cut into blocks of equally many words. A splitting tree deals the blocks to the output shards, and each shard is
shuffled on its own. The plan is made on sizes alone, and no task sees all documents of a source or all sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from quaymark.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    PassthroughColumns,
    build_doc_key,
    stored,
    text_or_empty,
)
from quaymark.llm.running_totals import with_exclusive_running_total
from quaymark.llm.splitting_tree import assign_blocks_to_shards
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join
from quaymark.operators.skew import get_shuffle_task_count
from quaymark.sources.scratch import Scratch

Weights = Mapping[str | None, float] | Sequence[float]

_ROW_KEY = [*DOC_KEY_COLUMNS, "copy"]
_COPIES_PER_BATCH = 2**14


class MixtureSampler:
    """A reproducible draw of whole documents in which each ``source`` has its share of the words.

    ``weights`` gives each source's weight by name, 0 if it is absent, or is a pattern that repeats over the sources
    in code-point order. They share ``budget`` times the words of all documents. No source is read more than
    ``max_epochs`` times, and what it can't supply is shared among the others by weight. Each source then misses its
    target by at most half a document. Shards have about ``shard_words``, in blocks of ``block_words``.

    A null source is a source like any other and comes last. Texts that are null or have no words are never drawn.
    Every row counts, whether its id is null or repeated; if rows have the same id, text and source, their other
    columns come from any one of them. A very long text is drawn whole or not at all. Other columns pass through unless
    an output has their name, and a table without rows gives none.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        budget: float = 1.0,
        max_epochs: float = 1.0,
        shard_words: int = 2**23,
        min_shards: int = 16,
        block_words: int = 2**12,
        seed: int = 0,
    ) -> None:
        if not weights or not 0 <= budget < math.inf or not 0 <= max_epochs < math.inf:
            raise ValueError(
                "a mix needs a weight, and its budget and epochs are finite and not negative"
            )
        scratch = Scratch(docs.sparkSession)
        source = xxhash64(col("source"), col("source").isNull())
        size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
        self._seed = seed
        self._carrier = PassthroughColumns(
            docs,
            **build_doc_key(source),
            doc_id="doc_id",
            name="string(source)",
            source=source,
            size=size,
        )
        counted = self._carrier.rows.groupBy(
            *DOC_KEY_COLUMNS, "doc_id", "name", "source", "size"
        ).count()
        sized = stored(_explode_copies(counted), scratch)
        sources = summarise(sized, ["source", "name"], source_size="sum(size)")
        targets = _allocate_budget(
            stored(_assign_weights(sources, weights, scratch), scratch),
            budget,
            max_epochs,
        )
        self._rows = lookup_join(
            sized, targets, "source", row_id="struct(doc, variant, copy)"
        )

        self.shards = max(
            min_shards,
            math.ceil(
                (targets.selectExpr("sum(target)").first()[0] or 0) / shard_words
            ),
        )
        blocks = assign_blocks_to_shards(
            targets.selectExpr("source", f"ceil(target / {block_words}) AS quota"),
            self.shards,
            seed,
        )
        passes = _with_cumulative_words(
            self._rows.filter("size > 0"), seed, scratch
        ).selectExpr(
            "*", f"explode(sequence(0, {max(math.ceil(max_epochs) - 1, 0)})) AS epoch"
        )
        middle = expr("epoch * source_size + words_before + size / 2")
        drawn = passes.filter(middle < col("target")).withColumn(
            "block", floor(middle / block_words)
        )
        drawn = lookup_join(drawn, stored(blocks, scratch), ["source", "block"])
        self._draws = stored(drawn.select(*_ROW_KEY, "epoch", "shard"), scratch)

    def report(self) -> DataFrame:
        """One row per document: its ``size`` in words, the words ``taken``, and its source's size and ``target``."""
        draws = summarise(
            self._draws, _ROW_KEY, shards="sort_array(collect_list(shard))"
        )
        return self._rows.join(draws, _ROW_KEY, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(array_size(shards), 0) AS taken",
            "name AS source",
            "coalesce(shards, array()) AS shards",
        )

    def documents(self) -> DataFrame:
        """One row per draw, with its ``epoch`` from 0 and its ``shard``. Each shard is a partition, shuffled."""
        drawn = lookup_join(
            self._carrier.rows.drop("size").dropDuplicates(DOC_KEY_COLUMNS),
            self._draws,
            DOC_KEY_COLUMNS,
        )
        by_chance = xxhash64(*_ROW_KEY, "epoch", lit(self._seed))
        shuffled = drawn.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", by_chance
        )
        return self._carrier.result(shuffled, epoch="epoch", shard="shard")


def _explode_copies(counted: DataFrame) -> DataFrame:
    """Each row ``count`` times, with its ``copy`` from 1. They are listed in runs, so no list holds all of a flood."""
    runs = counted.withColumn(
        "first", expr(f"explode(sequence(1, count, {_COPIES_PER_BATCH}))")
    )
    copies = expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_BATCH - 1}, count)))"
    )
    return runs.withColumn("copy", copies).drop("first", "count")


def _assign_weights(
    sources: DataFrame, weights: Weights, scratch: Scratch
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            (col("name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        by_name = reduce(
            lambda chain, case: chain.when(*case), cases, when(lit(False), 0.0)
        )
        return sources.withColumn("weight", by_name.otherwise(0.0))
    numbered = with_exclusive_running_total(
        sources, asc_nulls_last("name"), lit(1), scratch
    )
    pattern = lit([float(weight) for weight in weights])
    return numbered.withColumn("weight", pattern[col("before") % len(weights)])


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Each stored source's ``target``: its weight times a common level, or its limit if that is less.

    Each pass takes the sources that are used up at the level so far, and raises the level until the others would
    supply the rest. Weights are summed as decimals, so the level doesn't depend on the order in which rows arrive.
    """
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    level, limit = 0.0, size * float(max_epochs)
    while True:
        used_up = limit <= weight * level
        sums = (
            size,
            when(used_up, size),
            when(~used_up, weight.cast("decimal(38, 18)")),
        )
        words, used_words, open_weight = sources.select(
            *(zeroifnull(F.sum(part)) for part in sums)
        ).first()
        raised = (
            (budget * words - max_epochs * used_words) / float(open_weight)
            if open_weight
            else level
        )
        if raised <= level:
            return sources.select(
                "source", "source_size", least(limit, weight * level).alias("target")
            )
        level = raised


def _with_cumulative_words(rows: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Add ``words_before``, the words that precede each row when its source is ordered by a hash.

    The hash's leading bits cut each source into a slice per task, so a source of any size is summed in parallel.
    """
    bits = get_shuffle_task_count(rows.sparkSession).bit_length()
    rows = rows.withColumn("turn", xxhash64(*_ROW_KEY, lit(seed))).withColumn(
        "slice", shiftright("turn", 64 - bits)
    )
    slices = summarise(rows, ["source", "slice"], words="sum(size)").selectExpr(
        "source",
        "slice",
        "sum(words) OVER (PARTITION BY source ORDER BY slice) - words AS slice_start",
    )
    within = F.sum("size").over(
        Window.partitionBy("source", "slice").orderBy("turn", *_ROW_KEY)
    ) - col("size")
    sliced = lookup_join(rows, stored(slices, scratch), ["source", "slice"])
    return sliced.withColumn("words_before", col("slice_start") + within)
