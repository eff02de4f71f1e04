"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaymark.llm import prefix_tree
from quaymark.llm.jaccard_join import JaccardJoin
from quaymark.llm.prefix_tree import PrefixTree
from tests.comparing import collect_sorted_tuples
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    collect_rows,
    brute_force_components,
    generate_words,
    shingle_set,
)


def cluster_by_tree(sets: list[set[int]], threshold: Fraction) -> list[int]:
    tree = PrefixTree(
        np.array([token for tokens in sets for token in sorted(tokens)]),
        np.array([len(tokens) for tokens in sets]),
    )
    labels = list(range(len(sets)))
    for i, j in tree.links(np.arange(len(sets)), threshold):
        merged = {labels[i], labels[j]}
        assert len(merged) == 2
        labels = [min(merged) if label in merged else label for label in labels]
    return labels


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11)), min_size=1, max_size=14), st.integers(1, 10)
)
def test_prefix_tree_matches_brute_force(sets, tenths):
    assert cluster_by_tree(sets, Fraction(tenths, 10)) == brute_force_components(
        sets, Fraction(tenths, 10)
    )


def test_batched_probing_matches_brute_force(monkeypatch):
    monkeypatch.setattr(prefix_tree, "_BATCH_CELLS", 100)
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(5, 12))) for _ in range(80)]
    assert cluster_by_tree(sets, Fraction(4, 5)) == brute_force_components(
        sets, Fraction(4, 5)
    )


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate edit chains, template variants near the similarity threshold, texts sharing only a passage, and very short texts."""
    texts = []
    for length in (12, 30, 60, 200):
        revision = generate_words(rng, length)
        for _ in range(10):
            texts.append(
                revision := apply_random_edits(
                    rng, revision, rng.randint(0, 1 + length // 50)
                )
            )
    template = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    texts += [apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(90)]
    texts += [passage + generate_words(rng, rng.randint(0, 25)) for _ in range(50)]
    texts += [generate_words(rng, rng.randint(0, 6), vocabulary=2) for _ in range(40)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    ("session", "join"),
    [
        ("spark", JaccardJoin(5, 0.8)),
        ("spark_at_scale", JaccardJoin(4, 0.85, piece_shingles=3000)),
    ],
    ids=["whole blocks", "divided blocks"],
)
def test_components_match_brute_force(request, session, join):
    texts = generate_near_duplicates(random.Random(1))
    sets = [shingle_set(text, join.shingle_words) for text in texts]
    expected = zip(
        range(len(texts)),
        map(len, sets),
        brute_force_components(sets, Fraction(str(join.threshold))),
        strict=True,
    )
    actual = collect_rows(
        join.components(documents(request.getfixturevalue(session), enumerate(texts)))
    )
    assert sorted(
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in actual
    ) == list(expected)


def test_pairs_link_similar_texts_and_map_exact_duplicates_to_first_occurrence(spark):
    texts = generate_near_duplicates(random.Random(3))
    sets = {texts.index(text): shingle_set(text, 5) for text in texts if text}
    similarities = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    duplicate_pairs = [
        (texts.index(text), doc_id, 1.0)
        for doc_id, text in enumerate(texts)
        if text and doc_id not in sets
    ]
    actual = JaccardJoin(piece_shingles=8000).pairs(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(actual) == sorted(
        [pair for pair in similarities if pair[2] >= 0.8] + duplicate_pairs
    )


LONG_DOCUMENT_WORDS = generate_words(random.Random(2), 150_000, vocabulary=10**9)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two WORDS"),
    (4, "Two WORDS"),
    (5, "two\twords "),
    (None, "two words"),
    (None, "all alone"),
    (6, "É"),
    (7, "é"),
    (7, " ".join(LONG_DOCUMENT_WORDS)),
    (-8, " ".join(LONG_DOCUMENT_WORDS[:-10_000])),
]


def test_assigns_components_to_edge_case_rows(spark):
    docs = corpus.with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS), "component_id", "leader"
    )
    actual = collect_rows(JaccardJoin().components(docs))
    corpus.assert_columns_preserved(actual)
    assert Counter(
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in actual
    ) == Counter(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (4, 1, 4),
            (5, 1, 4),
            (None, 1, 4),
            (None, 1, None),
        ]
        + [(6, 1, 6), (7, 1, 7), (7, 149_996, -8), (-8, 139_996, -8)]
    )


def test_keeps_exactly_one_row_per_component(spark):
    deduplicated = collect_rows(
        JaccardJoin().keep_one_of_each(documents(spark, EDGE_CASE_ROWS))
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [1, 2, 3, 4, None, 6, 7, -8]
    )


def test_empty_input_returns_no_components(spark):
    assert collect_rows(JaccardJoin().components(documents(spark, []))) == []
