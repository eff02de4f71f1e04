"""Language-agnostic text quality features based on character composition and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from quaymark.llm.words import WordSpans, count_ngram_hashes

# Byte classes. Any byte not listed is classified as a symbol.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "full_stop": b".",
    "exclamation": b"!?",
    "punctuation": b",;:'\"()-",
    "space": b" \t\v\f\r",
    "line_feed": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_LOOKUP = sum(
    class_id * np.isin(np.arange(256), list(class_bytes))
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values())
)

# Inclusive upper bounds of the word length bins, in bytes. Longer words go into an overflow bin.
_WORD_LENGTH_BINS = (1, 3, 6, 12, 24)
_NGRAM_SIZES = (1, 2, 5)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, without truncation. Word-based features are zero for texts without words.

    The features are text size; byte class proportions overall and for the first and last byte of each word; the word
    length distribution; and, for each n-gram size, the distinct ratio and the repeat ratio of the most frequent n-gram.
    """
    words = WordSpans(texts)
    text_sizes = np.diff(words.text_bounds)
    word_lengths = words.stops - words.starts
    class_ids = _BYTE_CLASS_LOOKUP.astype(np.uint8)[words.data]
    inverse_word_counts = 1 / np.maximum(words.counts, 1)
    features = [
        text_sizes - 1,
        words.counts,
        (text_sizes - 1) * inverse_word_counts,
        _compute_class_proportions(class_ids, len(_BYTE_CLASSES), text_sizes),
        _compute_class_proportions(
            class_ids[words.starts], len(_BYTE_CLASSES), words.counts
        ),
        _compute_class_proportions(
            class_ids[words.stops - 1], len(_BYTE_CLASSES), words.counts
        ),
        _compute_class_proportions(
            sum(word_lengths > limit for limit in _WORD_LENGTH_BINS),
            len(_WORD_LENGTH_BINS) + 1,
            words.counts,
        ),
    ]
    hashes = words.hashes()
    for ngram_size in _NGRAM_SIZES:
        _, row_indices, frequencies = count_ngram_hashes(words, hashes, ngram_size)
        max_frequencies = np.zeros(len(texts), np.int64)
        np.maximum.at(max_frequencies, row_indices, frequencies)
        inverse_ngram_counts = 1 / np.maximum(words.counts - ngram_size + 1, 1)
        features += [
            np.bincount(row_indices, minlength=len(texts)) * inverse_ngram_counts,
            np.maximum(max_frequencies - 1, 0) * inverse_ngram_counts,
        ]
    return np.column_stack(features)


def _compute_class_proportions(
    class_ids: np.ndarray, num_classes: int, counts: np.ndarray
) -> np.ndarray:
    """Return each text's class proportions, given the flattened class ids and the item count per text."""
    flat_indices = np.repeat(np.arange(len(counts)) * num_classes, counts) + class_ids
    class_counts = np.bincount(
        flat_indices, minlength=len(counts) * num_classes
    ).reshape(len(counts), num_classes)
    return class_counts / np.maximum(counts, 1)[:, None]
