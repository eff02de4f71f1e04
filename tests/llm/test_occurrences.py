"""Tests that map-side pruning reduces hot key occurrences without misclassifying any."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from quaymark.llm.occurrences import OccurrencePruner

HOT_KEY = -5


def chunks():
    """Yield 50 chunks of randomly assigned documents, with one key per document. A third of the documents use ``HOT_KEY``."""
    rng = np.random.default_rng(0)
    for doc_ids in rng.permutation(5000).reshape(50, 100):
        keys = np.where(
            np.sort(doc_ids) % 3 == 0, HOT_KEY, rng.integers(-4000, -1000, 100)
        )
        yield pa.record_batch(
            {"doc": np.sort(doc_ids), "variant": np.sort(doc_ids)}
        ), np.arange(100), keys


def test_shared_key_is_emitted_once_per_task():
    pruner = OccurrencePruner()
    emitted = pa.Table.from_batches(
        pruner.for_shared(*chunk_args, true_key=chunk_args[2])
        for chunk_args in chunks()
    ).to_pylist()
    key_counts = Counter(row["true_key"] for row in emitted)
    assert sum(row["key"] == HOT_KEY for row in emitted) == 1
    assert all(key_counts[row["true_key"]] > 1 for row in emitted if row["settled"])
    assert {row["key"] for row in emitted} >= set(key_counts)


def test_earliest_occurrence_is_never_pruned():
    pruner = OccurrencePruner()
    batches = (
        pruner.for_repeated(chunk, row_indices, keys, keys, keys)
        for chunk, row_indices, keys in chunks()
    )
    emitted = (
        pa.Table.from_batches(batches).sort_by([("doc", "descending")]).to_pylist()
    )
    earliest = {row["start"]: row for row in emitted}
    assert all(
        row["key"] == key and not row["settled"] for key, row in earliest.items()
    )
    assert sum(row["key"] == HOT_KEY for row in emitted) < 10
