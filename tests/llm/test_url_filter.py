"""Tests that URLs are classified by a matching rule, or otherwise by their tokens. All URLs here are fictitious."""

from __future__ import annotations

import math
import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from quaymark.llm.segmentation import viterbi, count_words
from quaymark.llm.url_filter import UrlRule, classify_urls
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows


def run_url_filter(spark, urls, rules, suspect_words=(), **labels) -> list[dict]:
    page_ids = pa.array([i or None for i in range(len(urls))], pa.int64())
    pages_df = spark.createDataFrame(
        pa.table({"page_id": page_ids, "url": pa.array(urls, pa.string()), **labels})
    ).coalesce(2)
    word_counts = count_words(
        documents(spark, [(1, "Cheap pills, city news; casino online."), (2, None)])
    )
    pages_df = corpus.with_clashing_columns(pages_df, "host", "address")
    rows = collect_rows(
        classify_urls(
            pages_df, rules, word_counts, *labels, suspect_words=suspect_words
        )
    )
    corpus.assert_columns_preserved(rows)
    assert len(rows) == len(urls)
    return sorted(rows, key=lambda row: urls.index(row["url"]))


def test_viterbi_finds_most_likely_segmentation():
    rng = random.Random(0)
    word_counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 50)
        for _ in range(25)
    }

    def likelihood(words: list[str]) -> float:
        return math.prod(
            word_counts.get(word, 0.1 ** len(word)) / 1001 for word in words
        )

    for text in ("".join(rng.choices("abc", k=9)) for _ in range(50)):
        segmentations = (
            pairwise([0, *splits, 9])
            for count in range(9)
            for splits in combinations(range(1, 9), count)
        )
        max_likelihood = max(
            likelihood([text[start:stop] for start, stop in spans])
            for spans in segmentations
        )
        actual = viterbi(text, word_counts, 1000)
        assert "".join(actual) == text and likelihood(
            actual
        ) / max_likelihood == pytest.approx(1)


def test_learned_tokens_generalize_to_unseen_hosts(spark_at_scale):
    urls = [
        "a://cheappills/",
        "a://casinoonline/pills",
        "a://citynews/",
        "a://cheapcasino/",
        "a://newscity/x",
    ]
    labels = pa.array([None, "block", None, None, None] + [None] * 40)
    rules = [UrlRule("block", "cheappills"), UrlRule("allow", "citynews")]
    actual = run_url_filter(spark_at_scale, urls + urls[-1:] * 40, rules, known=labels)
    assert [row["verdict"] for row in actual[:5]] == [
        "block",
        "block",
        "allow",
        "block",
        "allow",
    ]
    # The training examples have seven tokens: five in the two blocked URLs and two in the allowed one.
    odds = (2 + 1) / (1 + 1) * ((2 / 12) / (1 / 9)) ** 2
    assert actual[3]["block_score"] == pytest.approx(odds / (1 + odds))


def test_learns_tokens_that_cooccur_with_suspect_words(spark):
    suspect_urls = [
        f"a://cheap{word}online/{page}"
        for word in ("poker", "pills")
        for page in range(5)
    ]
    benign_urls = [f"a://citynews/{page}" for page in range(20)]
    urls = ["a://cheaponline/", "a://newscity/", *suspect_urls, *benign_urls]
    actual = run_url_filter(
        spark, urls, [UrlRule("block", "citynews")], suspect_words=["poker", "pills"]
    )
    assert [row["verdict"] for row in actual] == ["block", "allow"] + ["block"] * 30


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    rules = [
        UrlRule("allow", "com"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
    ]
    long_host = "x" * 100_000
    expected = {
        None: ("", "", None),
        "example.com/en/": ("", "", None),
        "http://A.Example.COM/en/É?x=://b#c": (
            "a.example.com",
            "/en/É",
            "example.com/en/",
        ),
        "http://www.example.com/en/#/x": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "://É.com:80/\n": ("É.com:80", "/\n", None),
        f"http://{long_host}/{'a/' * 50_000}": (long_host, "/" + "a/" * 50_000, None),
    }
    actual = run_url_filter(spark, [*expected, None], rules)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"]) for row in actual
    } == expected
    verdict_by_rule = {str(rule): rule.verdict for rule in rules}
    for row in actual:
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["block_score"] > 0.5 else "allow"
        )


def test_allows_urls_without_training_examples(spark):
    assert [
        (row["verdict"], row["block_score"])
        for row in run_url_filter(spark, ["a://casino/"], [])
    ] == [("allow", 0.5)]
    assert run_url_filter(spark, [], []) == []
