"""Tests for the corpus pipeline stages, including edge-case rows and column name collisions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, length

import corpus_pipeline
from quaymark.llm import stages
from quaymark.sources.scratch import Scratch
from tests.llm import corpus
from tests.llm.corpus import documents, collect_rows, generate_words

FOOTER = "all rights reserved by nobody"
JUNK_DOC_IDS = range(0, 120, 4)
OUTPUT_NAMES = ("score", "n_removed", "shard")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a labeled synthetic corpus: prose and repeated-word junk with a shared footer, near and exact duplicates, and edge cases."""
    rng = random.Random(0)
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        " ".join(
            generate_words(rng, rng.randint(80, 200), 1 if n in JUNK_DOC_IDS else 5000)
        )
        for n in range(122)
    ]
    rows = [
        (n, f"{text}\n{FOOTER}", f"site {n % 13}") for n, text in enumerate(texts[:120])
    ]
    rows += [
        (200, f"{texts[1]} appended", None),
        rows[2],
        (None, texts[120], None),
        (3, texts[121], "site 0"),
    ]
    rows += [
        (201, " ".join(generate_words(rng, 100_000, 10**9)), "site 1"),
        (202, None, None),
        (203, "", "site 1"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    corpus.with_clashing_columns(docs, *OUTPUT_NAMES).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = spark.range(120).select(
        col("id").alias("doc_id"), expr("int(id % 4 > 0) AS quality")
    )
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs, rows_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    with Scratch(spark) as scratch:
        for name, stage in corpus_pipeline.STAGES[:-1]:
            input_docs, docs = docs, scratch.keep(stage(spark, docs, folder))
            rows_by_stage[name] = [row for row in collect_rows(docs) if row["text"]]
            assert docs.dtypes == input_docs.dtypes
            assert all(
                row[column] == column
                for row in rows_by_stage[name]
                for column in (*corpus.CLASHING_COLUMNS, *OUTPUT_NAMES)
            )
    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in rows_by_stage.items()
    }

    assert id_counts["quality_filter"] == Counter(
        [*(n for n in range(120) if n not in JUNK_DOC_IDS), 200, 2, None, 3, 201]
    )
    assert id_counts["line_dedup"] == id_counts["quality_filter"]
    assert [
        row["doc_id"] for row in rows_by_stage["line_dedup"] if FOOTER in row["text"]
    ] == [1]
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows_by_stage["line_dedup"]
    )
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == Counter([200, 2])
    assert set(
        Counter(row["text"] for row in rows_by_stage["source_mix"]).values()
    ) == {1, 2}
    first_pieces = (
        corpus_pipeline.run(spark, folder).filter("piece = 0").select("doc_id")
    )
    assert (
        Counter(row["doc_id"] for row in collect_rows(first_pieces))
        == id_counts["source_mix"]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert collect_rows(stage(spark, documents(spark, []), folder)) == []


def test_deduplicates_mirrored_pages_and_retains_blank_documents(spark, folder):
    rows = [
        *((n, f"{FOOTER}\n ", str(n)) for n in range(10)),
        (10, None, None),
        (11, " ", "0"),
    ]
    actual = collect_rows(stages.cut_boilerplate(spark, documents(spark, rows), folder))
    assert sorted((row["doc_id"], row["text"]) for row in actual) == [
        rows[0][:2],
        (10, ""),
        (11, " "),
    ]


def test_quality_filter_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    docs = documents(spark, [(1, "any text")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert stages.keep_good_documents(spark, docs, str(tmp_path)).count() == 1
