"""Exact text deduplication in stages: compare by length, then by prefix hash, then by full-text hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    octet_length,
    substring,
    xxhash64,
)

from quaymark.llm.documents import PassthroughColumns, stored, text_or_empty
from quaymark.operators.frames import summarise, union_all
from quaymark.operators.joins import lookup_join
from quaymark.sources.scratch import Scratch


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    with_text: bool = True,
    prefix_chars: int = 128,
    filter_words: int = 2**20,
) -> DataFrame:
    """Add ``keep_id`` (the largest id among rows with the same text), ``group_size`` and a ``kept`` flag.

    Only candidates, texts that share their length and first ``prefix_chars`` characters with another, are fully hashed
    with SHA-256 and regrouped. The scan identifies them with a Bloom filter of ``filter_words`` 64-bit words, so no
    text is shuffled for comparison. False positives cost extra hashing but don't affect the result. If ``with_text``
    is false, the text column is omitted from the result and is never written or shuffled.

    All rows are preserved, and exactly one per group is ``kept``, even with duplicate ids or rows. Null text equals
    empty text. A row with a null id is kept only if its group has no non-null id. Texts are never truncated.
    Other columns pass through unless an output column has the same name, and empty input yields empty output.
    """
    spark, text = docs.sparkSession, text_or_empty()
    prefix_hash = xxhash64(substring(text, 1, prefix_chars))
    passthrough = PassthroughColumns(
        docs, doc_id="doc_id", text=text, length=octet_length(text), prefix=prefix_hash
    )
    if not with_text:
        passthrough.leave_out("text")
    result_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        signatures = stored(
            passthrough.rows.select("doc_id", "length", "prefix"), scratch
        )
        same_length = lookup_join(
            signatures,
            stored(_find_duplicate_keys(signatures, "length"), scratch),
            "length",
            "left_semi",
            row_id="doc_id",
        )
        same_prefix = _with_bloom_filter_bit(
            _find_duplicate_keys(same_length, "length", "prefix"), filter_words
        )
        bloom_filter = broadcast(summarise(same_prefix, ["word"], bits="bit_or(bit)"))
        df = _with_bloom_filter_bit(passthrough.rows, filter_words).join(
            bloom_filter, "word", "left"
        )
        df = df.withColumn(
            "digest", expr("if(bits & bit != 0, unhex(sha2(text, 256)), NULL)")
        )
        df = df.drop("text", "length", "prefix", "word", "bit", "bits")
        df = stored(df.withColumn("row", monotonically_increasing_id()), result_scratch)
    candidates = df.filter("digest IS NOT NULL")
    groups = summarise(
        candidates, ["digest"], size="count(*)", stays="max(struct(doc_id, row))"
    ).filter("size > 1")
    with_groups = lookup_join(
        candidates, stored(groups, result_scratch), "digest", "left", row_id="row"
    )
    return passthrough.result(
        union_all([with_groups, df.filter("digest IS NULL")]),
        keep_id="coalesce(stays.doc_id, doc_id)",
        group_size="coalesce(size, 1)",
        kept="coalesce(stays.row = row, true)",
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").drop("count")


def _with_bloom_filter_bit(df: DataFrame, n_words: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(length, prefix), {n_words}) AS word",
        "shiftleft(1L, pmod(hash(length, prefix), 64)) AS bit",
    )
