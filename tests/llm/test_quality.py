"""Tests that the quality classifier separates prose from low-quality text on unseen documents."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from quaymark.llm.boosting import GradientBoosting
from quaymark.llm.quality import QualityClassifier
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows, generate_words


def test_boosting_learns_feature_interaction_and_matches_manual_tree_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (samples[:, 0] ** 2 + samples[:, 1] * samples[:, 2] > 0.7).astype(float)
    model = GradientBoosting().fit(samples[:3000], labels[:3000])
    probabilities = model.probabilities(samples[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.92

    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[3000, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert probabilities[0] == pytest.approx(1 / (1 + math.exp(-margin)))


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    rng = random.Random(0)
    # Every third document is synthetic low-quality text that repeats a single word.
    rows = [
        (n, " ".join(generate_words(rng, rng.randint(20, 200), 5000 if n % 3 else 1)))
        for n in range(300)
    ]
    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "int(id % 3 > 0) AS quality"
    )
    dirty_labels_df = spark.sql("VALUES (NULL, 1), (1, NULL), (1, 1), (3, 7)")
    return QualityClassifier.fit(
        documents(spark, rows + rows[:9]),
        labels_df.union(dirty_labels_df),
        max_examples=120,
    )


def test_training_sample_is_capped_at_max_examples(classifier):
    assert classifier.examples == 120


def test_scores_all_edge_case_rows(spark, classifier):
    good_text = " ".join(generate_words(random.Random(1), 100))
    rows = [
        (1, None),
        (2, ""),
        (None, good_text),
        (3, good_text),
        (3, good_text),
        (4, "junk " * 1_000_000),
    ]
    actual = collect_rows(
        classifier.score(corpus.with_clashing_columns(documents(spark, rows), "score"))
    )
    corpus.assert_columns_preserved(actual)
    scores = [row["score"] for row in actual]
    assert 0 <= scores[0] == scores[1] <= 1 and scores[2] == scores[3] == scores[4]
    assert [row["predicted"] for row in actual[2:]] == [1, 1, 1, 0]
    assert collect_rows(classifier.score(documents(spark, []))) == []


def test_score_is_one_half_without_training_examples(spark):
    untrained = QualityClassifier.fit(
        documents(spark, []), spark.sql("SELECT 1L AS doc_id, 1 AS quality")
    )
    assert [
        row["score"]
        for row in collect_rows(untrained.score(documents(spark, [(1, "text")])))
    ] == [0.5]
