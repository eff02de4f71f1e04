"""Corpus pipeline stages. Each takes a SparkSession, the current documents, and the data directory.

Every stage except the last preserves the input columns, regardless of their names. Empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from quaymark.llm.documents import WORD_PATTERN, PassthroughColumns
from quaymark.llm.jaccard_join import JaccardJoin
from quaymark.llm.line_dedup import remove_boilerplate
from quaymark.llm.packing import pack
from quaymark.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_documents,
    train_quality_classifier,
    build_training_mix,
)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows scoring below 0.7 with a quality classifier trained on the labelled documents in ``data_dir``.

    Null text is scored as an empty string, and duplicate rows get the same result. If there are no labelled
    documents to train on, all rows are kept.
    """
    classifier = train_quality_classifier(spark, data_dir)
    if not classifier.examples:
        return docs
    passthrough = PassthroughColumns(docs, text="text")
    return passthrough.result(
        classifier.score(passthrough.rows, threshold=0.7).filter("predicted = 1")
    )


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources, except in their first document, and update ``n_chars`` if present.

    A row is dropped only if it is entirely boilerplate. Null text becomes an empty string, and duplicate rows are kept.
    """
    passthrough = PassthroughColumns(
        docs, doc_id="doc_id", source="source", text="text"
    )
    cleaned_df = remove_boilerplate(
        passthrough.rows, site="source", min_sites=10, keep_first=True
    )
    filtered_df = cleaned_df.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    length_columns = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return passthrough.result(filtered_df, text="text", **length_columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Clusters are connected by a Jaccard similarity of at least 0.8 over five-word shingles. Null ids sort last, and
    duplicate rows are kept once. Each text that is null or has no words forms its own cluster.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample rows into shuffled shards according to the training mix, each at most twice.

    A null source is treated as a separate source, duplicate rows count individually, and texts without words are
    never sampled.
    """
    passthrough = PassthroughColumns(
        docs, doc_id="doc_id", source="source", text="text"
    )
    return passthrough.result(build_training_mix(passthrough.rows).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row and assign its pieces of token ``ids`` to positions in 2048-token sequences.

    A document sampled twice is packed twice. Null or empty text produces only the end token.
    """
    pieces_df = tokenize_documents(docs)
    return pack(pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)
