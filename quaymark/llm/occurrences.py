"""Find occurrences of hashes that are duplicated anywhere in the corpus, without skew from hot keys.

Duplicates found within a task are marked ``settled`` locally. Only the first occurrence is shuffled by its hash, to be
compared with those from other tasks; the rest get a synthetic key. A passage shared by a third of the corpus therefore
shuffles only about one row per task under its hash, as in a map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quaymark.llm.documents import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA

OccurrenceFinder = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# A task clears its cache once it exceeds this many keys. Hot keys are cached again after one chunk.
_MAX_CACHED_KEYS = 2**18


class OccurrencePruner:
    """Per-task duplicate detector. Caches keys duplicated within a chunk so they are recognised in later chunks."""

    def __init__(self) -> None:
        self._noted = np.empty((3, 0), np.int64)
        self._chunks = 0

    def for_shared(
        self,
        chunk: pa.RecordBatch,
        row_indices: np.ndarray,
        keys: np.ndarray,
        **extra_columns: np.ndarray,
    ) -> pa.RecordBatch:
        """Build the occurrences of ``keys`` at ``row_indices``, with integer ``extra_columns``, for ``filter_repeated_keys``."""
        self._chunks += 1
        is_duplicate, is_first = self._twins(
            keys, np.zeros_like(keys), np.full_like(keys, self._chunks)
        )
        return _build_occurrence_batch(
            chunk,
            row_indices,
            keys,
            is_duplicate,
            is_duplicate | is_first,
            extra_columns,
        )

    def for_repeated(
        self,
        chunk: pa.RecordBatch,
        row_indices: np.ndarray,
        keys: np.ndarray,
        checksums: np.ndarray,
        starts: np.ndarray,
    ) -> pa.RecordBatch:
        """Build occurrences for ``repeated``. Input must be in reading order; ``checksums`` are 32 extra hash bits."""
        is_duplicate, _ = self._twins(
            keys, checksums, chunk["doc"].to_numpy()[row_indices]
        )
        return _build_occurrence_batch(
            chunk,
            row_indices,
            keys,
            is_duplicate,
            is_duplicate,
            {"check": np.where(is_duplicate, 0, checksums), "start": starts},
        )

    def _twins(
        self, keys: np.ndarray, checksums: np.ndarray, ordinals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the duplicates (in this chunk, or of a cached key with a lower ordinal) and their first occurrences."""
        sort_order = np.argsort(keys, kind="stable")
        entries = np.stack([keys, checksums, ordinals])[:, sort_order]
        has_previous = np.zeros(len(keys), bool)
        has_previous[1:] = (entries[:2, 1:] == entries[:2, :-1]).all(axis=0)
        has_next = np.roll(has_previous, -1)
        cache = (
            self._noted
            if self._noted.shape[1] <= _MAX_CACHED_KEYS
            else self._noted[:, :0]
        )
        if cache.size:
            candidates = cache.take(
                np.searchsorted(cache[0], entries[0]), axis=1, mode="clip"
            )
            has_previous |= (candidates[:2] == entries[:2]).all(axis=0) & (
                candidates[2] < entries[2]
            )
        starts_group = has_next & ~has_previous
        self._noted = np.insert(
            cache,
            np.searchsorted(cache[0], entries[0, starts_group]),
            entries[:, starts_group],
            axis=1,
        )
        is_duplicate, is_first = np.empty((2, len(keys)), bool)
        is_duplicate[sort_order], is_first[sort_order] = has_previous, starts_group
        return is_duplicate, is_first


def extract_occurrences(
    docs: DataFrame, finder: OccurrenceFinder, extra_schema: str
) -> DataFrame:
    """Apply ``finder`` to batches of documents. ``extra_schema`` is the DDL of its additional output columns.

    Pruning depends on row order, so each partition is sorted to keep the output deterministic across task retries.
    """
    schema = f"{DOC_KEY_SCHEMA}, key bigint, settled boolean, {extra_schema}"
    return docs.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(finder, schema)


def filter_repeated_keys(occurrences: DataFrame) -> DataFrame:
    """Return all occurrences of keys that occur more than once."""
    key_count = count("*").over(Window.partitionBy("key"))
    return (
        occurrences.withColumn("twins", key_count)
        .filter("settled OR twins > 1")
        .drop("key", "settled", "twins")
    )


def repeated(occurrences: DataFrame) -> DataFrame:
    """Return the document key and ``start`` of every occurrence except the first for each ``key`` and ``check``."""
    rank = F.rank().over(
        Window.partitionBy("key", "check").orderBy(*DOC_KEY_COLUMNS, "start")
    )
    return (
        occurrences.withColumn("turn", rank)
        .filter("settled OR turn > 1")
        .select(*DOC_KEY_COLUMNS, "start")
    )


def _build_occurrence_batch(
    chunk: pa.RecordBatch,
    row_indices: np.ndarray,
    keys: np.ndarray,
    is_duplicate: np.ndarray,
    is_settled: np.ndarray,
    extra_columns: dict[str, np.ndarray],
) -> pa.RecordBatch:
    columns = {name: chunk[name].to_numpy()[row_indices] for name in DOC_KEY_COLUMNS}
    columns |= {
        "key": np.where(is_duplicate, columns["variant"] + row_indices, keys),
        "settled": is_settled,
    }
    return pa.record_batch(
        columns
        | {name: values.astype(np.int32) for name, values in extra_columns.items()}
    )
