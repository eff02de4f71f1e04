"""Tests that token IDs match the tokenizer and pieces are packed efficiently, without gaps or overlaps."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quaymark.llm import tokens
from quaymark.llm.packing import best_fit, pack, assemble_sequences
from quaymark.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows, generate_words


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece["sequence_id"]].append(
            (piece["offset"], piece["length"])
        )
    for offsets, lengths in (
        zip(*sorted(spans), strict=True) for spans in spans_by_sequence.values()
    ):
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100_000)
    fragments = [
        *"    \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000aé語😀1.,'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = CachingEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    for batch_size in (1, 1, 2, 500, 500, 2000, 500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, min(batch_size, 30))))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit([6, 7, 3, 4, 1], capacity=10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_merging_residuals_consolidates_underfilled_bins(spark_at_scale):
    pieces = spark_at_scale.range(3000).selectExpr(
        "id", "1 + pmod(xxhash64(id), 20) AS length"
    )
    packed = collect_rows(pack(pieces, 2048, group_items=64, fan_in=4))
    lengths = get_sequence_lengths(packed)
    assert sorted(piece["id"] for piece in packed) == list(range(3000))
    assert (
        max(lengths) <= 2048
        and len(lengths) <= 1.4 * math.ceil(sum(lengths) / 2048) < 3000 / 64
    )


def test_packs_all_pieces_when_none_can_share_a_bin(spark):
    pieces = spark.range(500).selectExpr("6 AS length")
    assert (
        get_sequence_lengths(collect_rows(pack(pieces, 10, group_items=100, fan_in=5)))
        == [6] * 500
    )


def test_handles_edge_case_lengths_and_column_name_collisions(spark):
    pieces = spark.sql("VALUES (NULL), (0), (5), (5), (25)").toDF("length")
    packed = collect_rows(
        pack(corpus.with_clashing_columns(pieces, "offset", "bin"), 10)
    )
    corpus.assert_columns_preserved(packed)
    assert sorted(
        get_sequence_lengths(
            [piece | {"length": piece["length"] or 0} for piece in packed]
        )
    ) == [10, 25]


def test_edge_case_documents_round_trip_through_packing(spark):
    long_text = " ".join(generate_words(random.Random(1), 50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, " a" * 63),
        (4, " a" * 64),
        (5, long_text),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows), "length", "ids")
    packed = pack(tokenize_into_pieces(docs, tokenizer_file(), capacity=64), 64)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in collect_rows(assemble_sequences(packed))
    }
    actual = Counter(
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            *sequences[row["sequence_id"]][row["offset"] :][: row["length"]],
        )
        for row in collect_rows(packed)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *reversed(range(len(ids), 0, -64))]
        expected.update(
            (doc_id, piece, start, *ids[start:stop])
            for piece, (start, stop) in enumerate(pairwise(boundaries))
        )
    assert actual == expected and max(map(len, sequences.values())) == 64


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(pack(tokenize_into_pieces(documents(spark, []), tokenizer_file())))
        == []
    )
