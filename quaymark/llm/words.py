"""Vectorized word splitting and hashing, using NumPy over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. This bounds memory usage regardless of Spark's batch size.
CHUNK_BYTES = 2**20

# SplitMix64 constants: the increment and the two finalizer multipliers.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordSpans:
    """Byte spans of the words in an array of non-null texts, split on ASCII whitespace.

    ``data`` holds the concatenated texts, each followed by one space, and ``text_bounds`` holds their byte offsets.
    Word indices are global across texts: text i spans ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = to_utf8_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        edges = np.flatnonzero(
            np.diff((self.data == 32) | (self.data - 9 < 5), prepend=True)
        )
        self.starts = edges[0::2].copy()
        self.stops = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * _GOLDEN
        long_word_indices = np.flatnonzero(lengths > 8)
        group_indices, block_indices = enumerate_group_members(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[group_indices]
        byte_offsets = 8 * (block_indices + 1)
        blocks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            _mix_bits(blocks + byte_offsets.view(np.uint64) * _GOLDEN),
        )
        return _mix_bits(hashes)


def gram_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ngram_size: int, seed: int = 0
) -> np.ndarray:
    """Return a signed 64-bit hash of the n-gram at each of ``starts``. Each seed gives an independent hash function."""
    multipliers = _mix_bits(
        np.arange(1, ngram_size + 1, dtype=np.uint64) * _GOLDEN + np.uint64(seed)
    ) | np.uint64(1)
    hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        hashes += word_hashes[offset:][starts] * multiplier
    return hashes.view(np.int64)


def count_ngram_hashes(
    words: WordSpans, word_hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes in ascending order, with their row indices and frequencies.

    A text with fewer than ``ngram_size`` words yields one n-gram of all its words. A text without words yields none.
    """
    padding = ngram_size - 1
    padded_hashes = np.zeros(len(word_hashes) + padding * len(words.counts), np.uint64)
    padded_hashes[
        np.arange(len(word_hashes))
        + np.repeat(padding * np.arange(len(words.counts)), words.counts)
    ] = word_hashes
    ngram_counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
    row_indices, positions = enumerate_group_members(ngram_counts)
    ngram_hashes = gram_hashes(
        padded_hashes,
        words.bounds[row_indices] + padding * row_indices + positions,
        ngram_size,
    )
    for start, stop in pairwise(counts_to_offsets(ngram_counts).tolist()):
        ngram_hashes[start:stop].sort()
    unique_indices = np.flatnonzero(
        (positions == 0) | (ngram_hashes != np.roll(ngram_hashes, 1))
    )
    return (
        ngram_hashes[unique_indices],
        row_indices[unique_indices],
        np.diff(unique_indices, append=len(ngram_hashes)),
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(dtype: pa.DataType, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string or binary array from the bytes in ``data``, delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly ``chunk_bytes`` each, without splitting any text."""
    chunk_ids = (
        counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit each to roughly ``chunk_bytes`` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], chunk_bytes)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_group_members(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's group index and position within its group, given the group sizes."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))
