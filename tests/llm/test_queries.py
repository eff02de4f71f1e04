"""Tests for the corpus queries against the sample tables."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quaymark.duckdb_sql import load_sql
from quaymark.llm import queries
from quaymark.llm.url_filter import SUSPECT_WORDS
from tests.comparing import assert_same_table
from tests.llm.corpus import collect_rows
from tests.stopping import run_with_shuffle_loss

QUERIES_WITH_SQL = (
    "exact_copies",
    "similar_documents",
    "texts_without_boilerplate",
    "repeated_passages",
)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_with_shuffle_loss(
        spark, {name: getattr(queries, name) for name in QUERIES_WITH_SQL}, sample_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_despite_shuffle_loss(results, sample_dir, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert_same_table(
            results[name].result(), connection.sql(load_sql(name)).to_arrow_table()
        )


def test_packing_sequence_count_is_near_optimal(spark, sample_dir):
    chunks = collect_rows(queries.packed_pieces(spark, sample_dir))
    min_sequences = math.ceil(
        sum(chunk["length"] for chunk in chunks) / queries.SEQUENCE_TOKENS
    )
    assert len({chunk["sequence_id"] for chunk in chunks}) <= 1.005 * min_sequences


def test_quality_scores_are_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    scores = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, sample_dir))
    }
    assert all(
        scores[row["doc_id"]]["held_out"] == (row["doc_id"] in held_out)
        for row in labels
    )
    assert sum(
        scores[doc_id]["predicted"] == label for doc_id, label in held_out.items()
    ) >= 0.98 * len(held_out)

    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, str(tmp_path)))
    } == scores


def test_source_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    rows = collect_rows(queries.source_mix(spark, sample_dir))
    sampled_words = Counter()
    for row in rows:
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for (source, target), word_count in sampled_words.items():
        assert (
            abs(word_count - target)
            <= max(row["size"] for row in rows if row["source"] == source) / 2
        )


def test_every_page_gets_a_verdict(spark, sample_dir):
    rows = collect_rows(queries.url_verdicts(spark, sample_dir))
    page_count = pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    assert len({row["page_id"] for row in rows}) == len(rows) == page_count
    unmatched = [row for row in rows if row["rule"] is None]
    assert {row["verdict"] for row in unmatched} == {"allow", "block"}
    assert all(
        (row["verdict"] == "block")
        == any(word in row["host"] for word in SUSPECT_WORDS)
        for row in unmatched
    )
