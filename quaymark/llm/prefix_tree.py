"""Jaccard similarity self-join of the sets within one task, using a prefix tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from quaymark.llm.words import counts_to_offsets

# Sets probe the tree in batches. This caps the number of cells in a batch's set-by-token membership matrix.
_BATCH_CELLS = 2**25

# The id of an indexed set, the ids of the probe sets similar to it, and their overlaps with it.
_Match = tuple[int, np.ndarray, np.ndarray]


@dataclass
class _Node:
    """A non-branching run of tokens. ``below`` lists the sets in its subtree, and ``ending`` those that end here."""

    run: np.ndarray
    below: list[int] = field(default_factory=list)
    ending: list[int] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)

    def fork_after(self, length: int) -> None:
        child = _Node(self.run[length:], list(self.below), self.ending, self.children)
        self.run, self.ending, self.children = (
            self.run[:length],
            [],
            {int(child.run[0]): child},
        )


class PrefixTree:
    """A compressed trie of sorted token sets, in which sets with a common prefix share a path.

    ``tokens`` is the concatenation of the sets, each in ascending order. A token unique to one set cannot contribute
    to any overlap, so it counts towards that set's size but is omitted from its path, which tightens the pruning bounds.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        _, ranks, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies > 1
        is_indexed = is_shared[ranks]
        self._sizes = sizes
        self._width = int(is_shared.sum())
        self._tokens = (np.cumsum(is_shared) - 1)[ranks[is_indexed]]
        self._owners = np.repeat(np.arange(len(sizes)), sizes)[is_indexed]
        self._lengths = np.bincount(self._owners, minlength=len(sizes))
        self._bounds = counts_to_offsets(self._lengths)
        self._root = _Node(self._tokens[:0])
        for set_id, path in enumerate(np.split(self._tokens, self._bounds[1:-1])):
            self._insert(set_id, path)

    def links(self, labels: np.ndarray, threshold: Fraction) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest connecting the labels of sets with similarity >= ``threshold``."""
        components, edges = labels.copy(), []
        for set_id, similar_ids, _ in self._matches(components, threshold):
            other_components = np.setdiff1d(components[similar_ids], components[set_id])
            edges += [
                (int(components[set_id]), other) for other in other_components.tolist()
            ]
            components[np.isin(components, other_components)] = components[set_id]
        return edges

    def pairs(self, threshold: Fraction) -> np.ndarray:
        """Return one row per pair of sets with similarity >= ``threshold``: both set ids and their overlap."""
        results = [np.empty((0, 3), np.int64)]
        for set_id, similar_ids, overlaps in self._matches(
            np.arange(len(self._sizes)), threshold
        ):
            results.append(
                np.column_stack(
                    [similar_ids, np.full_like(similar_ids, set_id), overlaps]
                )[similar_ids < set_id]
            )
        return np.concatenate(results)

    def _matches(self, components: np.ndarray, threshold: Fraction) -> Iterator[_Match]:
        batch_size = max(1, _BATCH_CELLS // max(self._width, 1))
        for first in range(0, len(components), batch_size):
            yield from self._walk(
                first, min(first + batch_size, len(components)), components, threshold
            )

    def _insert(self, set_id: int, path: np.ndarray) -> None:
        node = self._root
        while len(path):
            node = node.children.setdefault(int(path[0]), _Node(path))
            min_length = min(len(path), len(node.run))
            mismatches = path[:min_length] != node.run[:min_length]
            prefix_length = int(mismatches.argmax()) if mismatches.any() else min_length
            if prefix_length < len(node.run):
                node.fork_after(prefix_length)
            node.below.append(set_id)
            path = path[prefix_length:]
        node.ending.append(set_id)

    def _walk(
        self, first: int, stop: int, components: np.ndarray, threshold: Fraction
    ) -> Iterator[_Match]:
        """Probe the tree with the sets in ``[first, stop)`` and yield their matches.

        The probes descend together, tracking their overlap with the prefix shared by all sets in the subtree. A probe
        is pruned when that overlap plus the most it could still gain is too small for the subtree's smallest set, or
        when the whole subtree is already in its component. The caller may merge ``components`` during iteration.
        """
        batch_slice = slice(self._bounds[first], self._bounds[stop])
        flat_indices = (self._owners[batch_slice] - first) * self._width + self._tokens[
            batch_slice
        ]
        membership = np.zeros((stop - first, self._width), bool)
        membership.ravel()[flat_indices] = True
        initial_state = (0, np.arange(first, stop), np.zeros(stop - first, np.int64))
        stack = [(child, *initial_state) for child in self._root.children.values()]
        while stack:
            node, depth, probes, overlap = stack.pop()
            subtree_ids, depth = np.array(node.below), depth + len(node.run)
            # Each pair only needs to be compared once, with the lower set id as the probe.
            is_active = probes < subtree_ids[-1]
            if (components[subtree_ids] == components[subtree_ids[0]]).all():
                is_active &= components[probes] != components[subtree_ids[0]]
            if not is_active.any():
                continue
            probes = probes[is_active]
            overlap = overlap[is_active] + membership[
                np.ix_(probes - first, node.run)
            ].sum(axis=1)
            suffix_starts = batch_slice.start + np.searchsorted(
                flat_indices, (probes - first) * self._width + node.run[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                self._bounds[probes + 1] - suffix_starts,
                self._lengths[subtree_ids].max() - depth,
            )
            min_union = (
                self._sizes[probes] + self._sizes[subtree_ids].min() - max_overlap
            )
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            probes, overlap = probes[is_candidate], overlap[is_candidate]
            if not len(probes):
                continue
            for set_id in node.ending:
                union = self._sizes[probes] + self._sizes[set_id] - overlap
                is_similar = (
                    overlap * threshold.denominator >= union * threshold.numerator
                )
                yield set_id, probes[is_similar], overlap[is_similar]
            stack += [
                (child, depth, probes, overlap) for child in node.children.values()
            ]
