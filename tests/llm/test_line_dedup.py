"""Tests that boilerplate lines are removed by exact site count, even when sketch estimates are inconclusive."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quaymark.llm.line_dedup import remove_boilerplate
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows


@pytest.mark.parametrize(
    ("session", "min_sites", "sketch_bits"),
    [("spark", 10, 10), ("spark_at_scale", 150, 7)],
)
def test_min_sites_threshold_is_exact(request, session, min_sites, sketch_bits):
    rng = random.Random(0)
    pages = [[] for _ in range(400)]
    for site_count in range(1, 400):
        for page in rng.sample(pages, site_count):
            page.append(site_count)
    rows = [
        (site, "\n".join(f"on {site_count} sites" for site_count in page), str(site))
        for site, page in enumerate(pages)
    ]
    docs = documents(request.getfixturevalue(session), rows)
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_rows(
            remove_boilerplate(docs, "source", min_sites, sketch_bits)
        )
    }
    assert actual == {
        site: "\n".join(
            f"on {site_count} sites" for site_count in page if site_count < min_sites
        )
        for site, page in enumerate(pages)
    }


def test_removes_boilerplate_from_edge_case_rows(spark):
    long_text = "\n".join(f"line {line_no}\nshared" for line_no in range(100_000))
    rows = [
        (1, "own\n\n shared\r\nown", "a"),
        (1, "own\n\n shared\r\nown", "a"),
        (None, "shared\n\n", None),
    ]
    rows += [(1, "shared", None), (2, None, "b"), (3, "", "b"), (4, long_text, "a")]
    docs = corpus.with_clashing_columns(
        documents(spark, rows), "n_removed", "removed", "site", "line"
    )
    actual = collect_rows(remove_boilerplate(docs, min_sites=2))
    corpus.assert_columns_preserved(actual)
    assert Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_removed"]) for row in actual
    ) == Counter(
        [
            (1, "own\n\nown", 4, 1),
            (1, "own\n\nown", 4, 1),
            (None, "\n", 3, 1),
            (1, "", 1, 1),
            (2, "", 0, 0),
        ]
        + [(3, "", 0, 0), (4, long_text.replace("\nshared", ""), 200_000, 100_000)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_boilerplate(documents(spark, []))) == []
