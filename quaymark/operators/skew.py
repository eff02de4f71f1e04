"""Size estimation and hot key detection for planning shuffles.

The estimates only affect how work is partitioned. Every row is processed regardless of their accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, desc, expr

# Session config keys and their defaults: the broadcast size threshold, the minimum row count of a hot key, and the
# on-disk input bytes sorted per task.
BROADCAST_BYTES = "spark.quaymark.broadcastBytes"
HOT_KEY_ROWS = "spark.quaymark.hotKeyRows"
TASK_BYTES = "spark.quaymark.taskBytes"
_DEFAULTS = {
    BROADCAST_BYTES: 10 * 1024 * 1024,
    HOT_KEY_ROWS: 50_000,
    TASK_BYTES: 16 * 1024 * 1024,
}

# Maximum number of shuffle tasks, unless the session is configured with more.
_MAX_TASKS = 20_000

# The optimizer's default size for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Expected number of sampled rows for a group at the threshold size, giving a relative error of about one sixth.
SAMPLES_PER_GROUP = 32

# A key is only hot if its row count also reaches the average rows per task divided by this.
_KEYS_PER_TASK = 4

# Tables smaller than this times the hot key row threshold are cheap to process in one task and aren't sampled.
_BYTES_PER_ROW = 100


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a table. ``condition`` is a SQL predicate that matches their rows.

    ``piece_rows`` is the target row count per split. It scales with the data, so that all hot keys together produce
    at most about eight splits per task.
    """

    condition: str
    largest_rows: int
    piece_rows: int

    @property
    def most_pieces(self) -> int:
        return math.ceil(self.largest_rows / self.piece_rows)


def get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. It ignores filters and multiplies across joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, known_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits the broadcast threshold, using ``known_bytes`` instead of the estimate if given."""
    size = estimate_size_bytes(df) if known_bytes is None else known_bytes
    return size <= get_int_setting(df.sparkSession, BROADCAST_BYTES)


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the on-disk sizes of all source tables of ``df``, skipping those of unknown size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def needs_more_tasks(df: DataFrame) -> bool:
    """Return whether the source tables of ``df`` need more tasks than there are cores or shuffle partitions."""
    spark = df.sparkSession
    return _estimate_required_tasks(df) > min(
        get_shuffle_task_count(spark), spark.sparkContext.defaultParallelism
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, scaling the partition count with the size of its source tables.

    Spark coalesces partitions by their compressed size, which is far below their in-memory size. The partition count
    is therefore only left to Spark while one task per core is enough.
    """
    if not needs_more_tasks(df):
        return df.repartition(*keys)
    return df.repartition(
        max(_estimate_required_tasks(df), get_shuffle_task_count(df.sparkSession)),
        *keys,
    )


def repartition_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``keys``, exceeding the configured partition count if its source size requires it."""
    num_tasks = _estimate_required_tasks(df)
    if num_tasks <= get_shuffle_task_count(df.sparkSession):
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(num_tasks, *keys)


def sample_by_hash(df: DataFrame, row_id: str | None, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the rows. Sampling by a hash of ``row_id`` is deterministic and precedes shuffles."""
    if fraction >= 1:
        return df
    if row_id is None:
        return df.sample(fraction, seed=0)
    return df.filter(
        f"shiftrightunsigned(xxhash64({row_id}), 1) < {int(fraction * 2**63)}"
    )


def get_sample_fraction(df: DataFrame) -> float:
    """Return the sampling fraction needed to detect hot keys, or 0 if ``df`` is too small to have any."""
    row_threshold = get_int_setting(df.sparkSession, HOT_KEY_ROWS)
    return (
        min(1.0, SAMPLES_PER_GROUP / row_threshold)
        if estimate_size_bytes(df) >= row_threshold * _BYTES_PER_ROW
        else 0
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_id: str | None = None
) -> HotKeys | None:
    """Return the values of ``keys`` with too many rows for one task, or None if there are none.

    A hot key holds a large fraction of one task's rows, so there are only a few per task, and only their hashes are
    collected. Large but evenly sized groups in a large table are not treated as hot.
    """
    fraction = get_sample_fraction(df)
    return (
        find_hot_keys_in_sample(sample_by_hash(df, row_id, fraction), fraction, keys)
        if fraction
        else None
    )


def find_hot_keys_in_sample(
    sample: DataFrame, fraction: float, keys: Sequence[str]
) -> HotKeys | None:
    """Detect hot keys like ``find_hot_keys``, from an existing ``sample`` taken at the given ``fraction``."""
    spark = sample.sparkSession
    row_threshold = get_int_setting(spark, HOT_KEY_ROWS)
    max_keys = _KEYS_PER_TASK * get_shuffle_task_count(spark)
    key_hash = f"xxhash64({', '.join(keys)})"
    total_and_top_keys = (
        sample.selectExpr(f"{key_hash} AS key_hash")
        .rollup("key_hash")
        .agg(expr(f"bigint(count(*) / {fraction}D) AS size"))
        .filter(f"size >= {row_threshold}")
        .orderBy(desc("size"), asc_nulls_first("key_hash"))
        .take(1 + max_keys)
    )
    hot_groups = [
        group
        for group in total_and_top_keys[1:]
        if group.size * max_keys >= total_and_top_keys[0].size
    ]
    if not hot_groups:
        return None
    hashes = ", ".join(f"{group.key_hash}L" for group in hot_groups)
    rows_per_split = max(
        row_threshold // 2, sum(group.size for group in hot_groups) // (2 * max_keys), 1
    )
    return HotKeys(f"{key_hash} IN ({hashes})", hot_groups[0].size, rows_per_split)


def _estimate_required_tasks(df: DataFrame) -> int:
    return min(
        math.ceil(
            estimate_source_bytes(df) / get_int_setting(df.sparkSession, TASK_BYTES)
        ),
        _MAX_TASKS,
    )
