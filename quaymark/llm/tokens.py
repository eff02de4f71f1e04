"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from quaymark.llm.documents import limit_arrow_batches, text_or_empty
from quaymark.llm.words import (
    counts_to_offsets,
    from_bytes,
    rebatch_by_text_size,
    enumerate_group_members,
    to_utf8_buffer,
)

# Each task clears its cache of encoded words once it exceeds this many bytes.
_MEMORY_BYTES = 48 * 2**20
_WORDS_PER_RUN = 256

# Each chunk requires a lookup against the entire cache, so use larger chunks to amortize the cost.
_CHUNK_BYTES = 5 * 2**20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the ids into pieces if they exceed ``capacity``.

    The first piece holds the remainder, so all others are full. Returns ``doc_id``, the zero-based ``piece`` index,
    the piece's ``start`` and ``length`` within its document's ids, and the ``ids`` as little-endian uint32 values.
    ``tokenizer_file`` uses the tokenizers library format and only needs to exist on the driver.

    Null or empty text produces one piece containing only ``end_id``. All rows are encoded, including those with null
    or duplicate ids. Other columns are dropped. Empty input produces empty output.
    """
    limit_arrow_batches(docs)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id), schema
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer never merges across the space after a word, so a text's ids are the concatenation of its
    words' ids. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = _token_bytes(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
                [len(token_ids) for token_ids in ids]
            )
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = _find_safe_token_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes(pa.string(), data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenized(uncached_words)])
        return self._ids.take(cache_indices)

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in runs concatenated at safe token boundaries, which is a third faster than one at a time."""
        data, word_offsets = to_utf8_buffer(words)
        is_run_boundary = ~_find_safe_token_boundaries(data)[word_offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = from_bytes(pa.string(), data, word_offsets[is_run_boundary]).to_pylist()
        encoded_runs = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids
            for run in runs
        )
        ids = np.fromiter(chain.from_iterable(encoded_runs), np.uint32)
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_unsafe_tokens = any(
        re.search(r"[,.]|[^!-~]", token.content) or token.lstrip or token.rstrip
        for token in added_tokens
    )
    if not is_plain_byte_level or has_unsafe_tokens or tokenizer.normalizer is not None:
        return None
    vocabulary = tokenizer.get_vocab()
    return np.bincount(
        list(vocabulary.values()), [len(token) for token in vocabulary]
    ).astype(np.int64)


def _find_safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark the bytes guaranteed to start a token: a space after non-whitespace, or a comma or period after a-z.

    Non-ASCII whitespace in UTF-8 is either two bytes starting with 0xC2 or three bytes starting with 0xE1 to 0xE3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    current, previous = data[1:], data[:-1]
    is_boundary[1:-1] = (current == ord(" ")) & (previous > ord(" "))
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - 0xE1 > 2
    is_boundary[1:-1] |= ((current == ord(",")) | (current == ord("."))) & (
        previous - ord("a") < 26
    )
    return is_boundary


def _tokenize_batches(
    definition: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        encoder = encoder or CachingEncoder(definition)
        yield _cut(chunk["doc_id"], *encoder.encode(chunk["text"]), capacity, end_id)
        pa.default_memory_pool().release_unused()
    # The Python worker is reused across tasks and would otherwise retain this memory.
    del encoder
    pa.default_memory_pool().release_unused()


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets) + 1
    row_indices, piece_indices = enumerate_group_members(-(-token_counts // capacity))
    stops = (token_counts[row_indices] - 1) % capacity + 1 + piece_indices * capacity
    lengths = np.minimum(stops, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": from_bytes(
                pa.binary(), ids.view(np.uint8), 4 * counts_to_offsets(lengths)
            ),
        }
    )
