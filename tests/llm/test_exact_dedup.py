"""Tests for exact deduplication by progressive refinement."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quaymark.llm.exact_dedup import mark_exact_duplicates
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows


def count_dedup_decisions(rows: list[dict]) -> Counter:
    return Counter(
        (row["doc_id"], row["keep_id"], row["group_size"], row["kept"]) for row in rows
    )


@pytest.mark.parametrize(
    ("session", "filter_words"), [("spark", 2**20), ("spark_at_scale", 1)]
)
def test_groups_only_identical_texts(request, session, filter_words):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aA ", k=rng.randint(0, 6))) for _ in range(400)] + [
        "hot"
    ] * 200
    docs = documents(request.getfixturevalue(session), enumerate(texts))
    keep_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, keep_ids[text], texts.count(text), doc_id == keep_ids[text])
        for doc_id, text in enumerate(texts)
    ]
    assert count_dedup_decisions(
        collect_rows(
            mark_exact_duplicates(docs, prefix_chars=2, filter_words=filter_words)
        )
    ) == Counter(expected)


def test_marks_duplicates_in_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (None, "x"),
        (None, "y"),
        (None, "y"),
    ]
    rows += [(4, long_text + "a"), (-5, long_text + "a"), (4, long_text + "b")]
    actual = collect_rows(
        mark_exact_duplicates(
            corpus.with_clashing_columns(documents(spark, rows), "KEPT", "size")
        )
    )
    corpus.assert_columns_preserved(actual)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert count_dedup_decisions(actual) == Counter(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 3, True),
            (3, 3, 3, False),
            (None, 3, 3, False),
        ]
        + [
            (None, None, 2, True),
            (None, None, 2, False),
            (4, 4, 2, True),
            (-5, 4, 2, False),
            (4, 4, 1, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    result = mark_exact_duplicates(documents(spark, []), with_text=False)
    assert (result.columns, collect_rows(result)) == (
        ["doc_id", "source", "keep_id", "group_size", "kept"],
        [],
    )
