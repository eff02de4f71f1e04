"""Task-local operations on word n-grams (shingles) for the Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaymark.llm import occurrences
from quaymark.llm.prefix_tree import PrefixTree
from quaymark.llm.words import (
    WordSpans,
    chunk_slices,
    rebatch_by_text_size,
    enumerate_group_members,
    count_ngram_hashes,
)


@dataclass(frozen=True)
class Shingles:
    """Build sets of hashed n-grams of ``words`` words and compare them at a Jaccard similarity ``threshold``."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list sorted by hash, so the order is consistent across tasks."""
        return pa.concat_arrays(
            [self._sets_of_chunk(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    def sizes(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._sets_of_chunk(texts[chunk]).value_lengths()
                for chunk in chunk_slices(texts)
            ]
        )

    def leading(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's prefix (its lowest hashes) and the overlap with another prefix required for a match.

        Prefix filtering: a similar set can miss only a bounded number of a set's n-grams. A prefix of that length plus
        a margin therefore holds the first margin shared n-grams, and both prefixes overlap by at least the smaller margin.
        """
        pruner = occurrences.OccurrencePruner()
        for chunk in rebatch_by_text_size(batches):
            sets = self._sets_of_chunk(chunk["text"])
            sizes = sets.value_lengths().to_numpy().astype(np.int64)
            min_match_sizes = self._least_overlap(sizes)
            row_indices, positions = enumerate_group_members(
                sizes - min_match_sizes + self._margin(sizes)
            )
            keys = sets.values.to_numpy()[
                sets.offsets.to_numpy()[row_indices] + positions
            ]
            yield pruner.for_shared(
                chunk,
                row_indices,
                keys,
                needed=self._margin(min_match_sizes)[row_indices],
            )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return enough edges between ``label`` values to connect every pair of rows with similar ``shingles``."""
        edges = np.array(
            _build_prefix_tree(tile).links(tile["label"].to_numpy(), self.threshold),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"source": edges[:, 0], "target": edges[:, 1]})

    def pairs(self, tile: pa.Table) -> pa.Table:
        """Return the lower ``label``, higher ``label`` and overlap of every pair of rows with similar ``shingles``."""
        matches = _build_prefix_tree(tile).pairs(self.threshold)
        labels = np.sort(tile["label"].to_numpy()[matches[:, :2]])
        return pa.table(
            {"source": labels[:, 0], "target": labels[:, 1], "overlap": matches[:, 2]}
        )

    def _sets_of_chunk(self, texts: pa.Array) -> pa.ListArray:
        word_spans = WordSpans(pc.ascii_lower(texts))
        hashes, row_indices, _ = count_ngram_hashes(
            word_spans, word_spans.hashes(), self.words
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32),
            hashes,
        )

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _margin(self, sizes: np.ndarray) -> np.ndarray:
        min_overlap = self._least_overlap(sizes)
        return np.minimum(min_overlap, (sizes - min_overlap) // 2 + 4)


def _build_prefix_tree(tile: pa.Table) -> PrefixTree:
    sets = tile["shingles"].combine_chunks()
    return PrefixTree(
        sets.flatten().to_numpy(), sets.value_lengths().to_numpy().astype(np.int64)
    )
