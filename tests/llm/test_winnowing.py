"""Tests that winnowing matches the reference algorithm and meets its match detection guarantee."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, transform, xxhash64

from quaymark.llm.documents import split_words
from quaymark.llm.winnowing import Winnowing, jaccard_similarity
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows, generate_words

UINT64_MASK = 2**64 - 1


def compute_rolling_hashes(word_hashes: list[int], ngram_size: int) -> list[int]:
    """Compute the rolling hash of each n-gram. Non-empty input shorter than one n-gram is zero-padded."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | (value & UINT64_MASK) >> 64 - bits) & UINT64_MASK

    rolling_hash, hashes = 0, []
    for pos, incoming in enumerate(
        word_hashes and word_hashes + [0] * (ngram_size - len(word_hashes))
    ):
        outgoing = (
            rotate_left(word_hashes[pos - ngram_size], ngram_size)
            if pos >= ngram_size
            else 0
        )
        rolling_hash = rotate_left(rolling_hash, 1) ^ incoming & UINT64_MASK ^ outgoing
        hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    return hashes[ngram_size - 1 :]


def select_fingerprints(hashes: list[int], window_size: int) -> list[dict]:
    windows = [
        range(len(hashes))[start : start + window_size]
        for start in range(max(len(hashes) - window_size + 1, 1))
    ]
    positions = {
        min(window, key=lambda pos: (hashes[pos] >> 32, -pos))
        for window in windows
        if window
    }
    return [{"hash": hashes[pos], "position": pos} for pos in sorted(positions)]


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (1, 1), (6, 3)])
def test_selects_rightmost_minimum_of_each_window(spark, gram, window):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, length, vocab_size))
        for length in range(40)
        for vocab_size in (1, 2, 1000)
    ]
    docs_df = documents(spark, enumerate(texts))
    docs_df = docs_df.withColumn(
        "hashes", transform(split_words(col("text")), lambda word: xxhash64(word))
    )
    for row in collect_rows(Winnowing(gram, window).fingerprints(docs_df)):
        assert row["fingerprint"] == select_fingerprints(
            compute_rolling_hashes(row["hashes"], gram), window
        )


@pytest.mark.parametrize("by_character", [False, True])
def test_shared_passage_at_guarantee_threshold_yields_aligned_fingerprint(
    spark, by_character
):
    rng = random.Random(1)

    def generate_tokens(count: int) -> list[str]:
        return [chr(rng.randrange(0x1F300, 0x1F600)) for _ in range(count)]

    passage = generate_tokens(5 + 8 - 1)
    rows = [
        (
            offset,
            ("" if by_character else " ").join(
                generate_tokens(offset) + passage + generate_tokens(offset % 7)
            ),
        )
        for offset in range(60)
    ]
    actual = collect_rows(
        Winnowing(by_character=by_character).fingerprints(documents(spark, rows))
    )
    aligned = [
        {
            (entry["hash"], entry["position"] - row["doc_id"])
            for entry in row["fingerprint"]
        }
        for row in actual
    ]
    assert set.intersection(*aligned)


def test_jaccard_similarity_of_identical_overlapping_and_disjoint_texts(spark):
    words = generate_words(random.Random(2), 3000)
    pairs = [
        (None, ""),
        (words, words),
        (words[:2000], words[1000:]),
        (words[:1000], words[1000:]),
        (words, None),
    ]
    rows = [
        (doc_id, *(tokens and " ".join(tokens) for tokens in pair))
        for doc_id, pair in enumerate(pairs)
    ]
    left, right = (Winnowing().fingerprint(col(name)) for name in ("text", "source"))
    actual = (
        documents(spark, rows)
        .select("doc_id", jaccard_similarity(left, right))
        .collect()
    )
    assert [similarity for _, similarity in sorted(actual)] == [
        1,
        1,
        pytest.approx(1 / 3, abs=0.03),
        0,
        0,
    ]


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "short"), (2, "short"), (3, "same " * 300_000)]
    actual = collect_rows(
        Winnowing().fingerprints(
            corpus.with_clashing_columns(documents(spark, rows), "fingerprint")
        )
    )
    corpus.assert_columns_preserved(actual)
    assert [len(row["fingerprint"]) for row in actual] == [0, 0, 1, 1, 300_000 - 11]
    assert collect_rows(Winnowing().fingerprints(documents(spark, []))) == []
