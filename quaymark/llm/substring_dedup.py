"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into it by the same offset, smaller
than the period. If short anchors are hashed only at those positions, two identical windows contain an identical anchor
at the same offset, wherever they start. Only the windows around duplicate anchors then need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quaymark.llm import occurrences
from quaymark.llm.documents import (
    DOC_KEY_COLUMNS,
    PassthroughColumns,
    build_doc_key,
    limit_arrow_batches,
    stored,
    text_or_empty,
)
from quaymark.llm.words import (
    WordSpans,
    counts_to_offsets,
    chunk_slices,
    from_bytes,
    gram_hashes,
    rebatch_by_text_size,
    enumerate_group_members,
)
from quaymark.operators.frames import summarise
from quaymark.sources.scratch import Scratch

# Perfect difference sets, keyed by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter anchors would match by chance, and each false positive adds a full period of candidate windows.
_MIN_ANCHOR_LENGTH = 8

_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` consecutive words that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same document. Windows
    are computed on the original input and compared by a 96-bit hash. Words are removed with their trailing whitespace;
    all other text is preserved. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word index ranges).

    All rows are returned. Null text becomes an empty string, and text shorter than the window is unchanged. Null ids
    sort last, different texts with the same id are ordered by hash, and duplicate rows are treated as one document
    and get the same result. Texts are never truncated. Other columns pass through unless an output column has the
    same name. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    limit_arrow_batches(docs)
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or window - period + 1 >= _MIN_ANCHOR_LENGTH
    )
    passthrough = PassthroughColumns(
        docs, **build_doc_key(), doc_id="doc_id", text=text_or_empty()
    )
    texts_df = passthrough.rows.select(*DOC_KEY_COLUMNS, "doc_id", "text")
    anchors_df = occurrences.extract_occurrences(
        texts_df, partial(_find_anchors, window, period), "start int"
    )
    # Position lists grow with the texts, so they need a shuffle join. Both joins can reuse the same shuffle.
    candidates_df = texts_df.join(
        stored(
            _collect_starts_by_document(occurrences.filter_repeated_keys(anchors_df)),
            Scratch(docs.sparkSession),
        ),
        DOC_KEY_COLUMNS,
    )
    windows_df = occurrences.extract_occurrences(
        candidates_df,
        partial(_expand_anchors_to_windows, window, period),
        "check int, start int",
    )
    duplicate_starts_df = _collect_starts_by_document(occurrences.repeated(windows_df))

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[row_slice], starts[row_slice], window)
                for row_slice in chunk_slices(texts)
            ]
        )

    deduplicated_df = passthrough.rows.join(
        duplicate_starts_df, DOC_KEY_COLUMNS, "left"
    ).withColumn("cut", remove_spans_udf("text", "starts"))
    return passthrough.result(
        deduplicated_df,
        doc_id="doc_id",
        **{
            name: f"cut.{name}" for name in deduplicated_df.schema["cut"].dataType.names
        },
    )


def _collect_starts_by_document(occurrences_df: DataFrame) -> DataFrame:
    return summarise(occurrences_df, DOC_KEY_COLUMNS, starts="collect_set(start)")


def _find_anchors(
    window: int, period: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    pruner = occurrences.OccurrencePruner()
    for chunk in map(_deduplicate_and_sort, rebatch_by_text_size(batches)):
        words = WordSpans(chunk["text"])
        row_indices, starts = enumerate_group_members(
            np.where(words.counts >= window, words.counts - anchor_length + 1, 0)
        )
        is_anchor = in_cover[starts % period]
        row_indices = row_indices[is_anchor]
        starts = starts[is_anchor]
        keys = gram_hashes(
            words.hashes(), words.bounds[row_indices] + starts, anchor_length
        )
        yield pruner.for_shared(chunk, row_indices, keys, start=starts)


def _expand_anchors_to_windows(
    window: int, period: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate windows that contain one of their document's duplicate anchors."""
    pruner = occurrences.OccurrencePruner()
    for chunk in map(_deduplicate_and_sort, rebatch_by_text_size(batches)):
        words = WordSpans(chunk["text"])
        row_indices, anchors = _flatten_word_positions(words, chunk["starts"])
        min_starts = np.maximum(anchors - period + 1, words.bounds[row_indices])
        max_starts = np.minimum(anchors, words.bounds[row_indices + 1] - window)
        starts = np.flatnonzero(
            _build_coverage_mask(len(words.starts), min_starts, max_starts + 1)
        )
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        hashes = words.hashes()
        keys = gram_hashes(hashes, starts, window)
        check_hashes = gram_hashes(hashes, starts, window, seed=1) >> 32
        yield pruner.for_repeated(
            chunk, row_indices, keys, check_hashes, starts - words.bounds[row_indices]
        )


def _remove_spans(texts: pa.Array, starts: pa.Array, window: int) -> pa.StructArray:
    words = WordSpans(texts)
    row_indices, span_starts = _flatten_word_positions(words, starts)
    # Leave one unused index after each text so that spans from adjacent texts don't merge.
    removed_mask = _build_coverage_mask(
        len(words.starts) + len(texts),
        span_starts + row_indices,
        span_starts + row_indices + window,
    )
    edges = np.flatnonzero(np.diff(removed_mask, prepend=False))
    row_indices = (
        np.searchsorted(words.bounds + np.arange(len(texts) + 1), edges[0::2], "right")
        - 1
    )
    span_starts = edges[0::2] - row_indices
    span_stops = edges[1::2] - row_indices

    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[span_starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[span_stops], text_ends[row_indices]
    )
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[text_ends] = False

    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    output_offsets = (
        words.text_bounds
        - np.arange(len(texts) + 1)
        - counts_to_offsets(byte_stops - byte_starts)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.bounds[row_indices],
            span_stops - words.bounds[row_indices],
        ],
        ["start", "stop"],
    )
    fields = {
        "text": from_bytes(pa.string(), words.data[keep_mask], output_offsets),
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(span_stops - span_starts)[span_offsets]),
        "removed_spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }
    return pa.record_batch(fields).to_struct_array()


def _deduplicate_and_sort(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per document key, in ascending key order."""
    doc_keys = np.column_stack([chunk[name].to_numpy() for name in DOC_KEY_COLUMNS])
    return chunk.take(np.unique(doc_keys, axis=0, return_index=True)[1])


def _flatten_word_positions(
    words: WordSpans, positions: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text word positions into row indices and global word indices."""
    row_indices = np.repeat(
        np.arange(len(positions)), positions.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, words.bounds[row_indices] + positions.flatten().to_numpy()


def _build_coverage_mask(
    size: int, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indices covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )
