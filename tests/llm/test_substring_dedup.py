"""Tests that anchor-and-extend deduplication removes the same words as a brute-force comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quaymark.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows, generate_words, words


def removed_by_brute_force(texts: list[str | None], window: int) -> list[set[int]]:
    seen, removed = set(), []
    for tokens in map(words, texts):
        removed.append(set())
        for start in range(len(tokens) - window + 1):
            if (passage := tuple(tokens[start : start + window])) in seen:
                removed[-1].update(range(start, start + window))
            seen.add(passage)
    return removed


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize(
    ("session", "window"), [("spark", 3), ("spark_at_scale", 20), ("spark", 50)]
)
def test_removes_duplicate_passages_at_every_alignment(request, session, window):
    rng, texts = random.Random(window), []
    for offset_a in range(14):
        for offset_b in range(32):
            passage = generate_words(rng, window + rng.choice([-1, 0, 0, 0, 9]))
            texts += [
                generate_words(rng, offset)
                + passage
                + generate_words(rng, rng.choice([0, 5]))
                for offset in (offset_a, offset_b)
            ]
    shared_passage = generate_words(rng, 3 * window)
    texts += [
        shared_passage[rng.randrange(window) :]
        + generate_words(rng, 3)
        + shared_passage[: 2 * window]
        for _ in range(200)
    ]
    texts += [
        generate_words(rng, 4 * window, vocab_size) for vocab_size in (1, 1, 2, 2)
    ]
    rng.shuffle(texts)
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(text))
        for doc_id, text in enumerate(texts)
    ]
    expected = removed_by_brute_force([text for _, text in rows], window)

    actual = collect_rows(
        remove_repeated_passages(
            documents(request.getfixturevalue(session), rows), window
        )
    )
    assert sorted(row["doc_id"] for row in actual) == list(range(len(rows)))
    for row in actual:
        tokens, removed = texts[row["doc_id"]], expected[row["doc_id"]]
        assert {
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["stop"])
        } == removed
        assert words(row["text"]) == [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(tokens), len(removed))


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b c"),
        (1, None),
        (2, ""),
        (3, " a b\nc"),
        (3, " a b\nc"),
        (4, "x\n\na b c  y"),
    ]
    rows.append((5, "z " * 400_000))
    docs_df = corpus.with_clashing_columns(documents(spark, rows), "n_words", "cut")
    actual = collect_rows(remove_repeated_passages(docs_df, window=3))
    corpus.assert_columns_preserved(actual)
    assert Counter(
        (row["doc_id"], row["text"], row["n_words"], row["n_removed"]) for row in actual
    ) == Counter(
        [
            (None, "", 3, 3),
            (1, "", 0, 0),
            (2, "", 0, 0),
            (3, " a b\nc", 3, 0),
            (3, " a b\nc", 3, 0),
        ]
        + [(4, "x\n\ny", 5, 3), (5, "z ", 400_000, 399_999)]
    )


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    actual = collect_rows(
        remove_repeated_passages(
            documents(spark, [(1, "a b c d"), (1, "a b c e")]), window=3
        )
    )
    assert sorted(row["n_removed"] for row in actual) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
