"""Queries that run each corpus operator with its production settings over a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, regexp_replace, sha2, trim

from quaymark.llm.documents import text_or_empty
from quaymark.llm.exact_dedup import mark_exact_duplicates
from quaymark.llm.jaccard_join import JaccardJoin
from quaymark.llm.line_dedup import remove_boilerplate
from quaymark.llm.mixing import MixtureSampler
from quaymark.llm.packing import pack
from quaymark.llm.quality import QualityClassifier
from quaymark.llm.segmentation import count_words
from quaymark.llm.substring_dedup import remove_repeated_passages
from quaymark.llm.tokens import tokenize_into_pieces
from quaymark.llm.url_filter import SUSPECT_WORDS, UrlRule, classify_urls

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the placement of each document piece."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = train_quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents"), threshold=0.7
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("digest")
    )
    marked_docs = mark_exact_duplicates(docs, with_text=False)
    return marked_docs.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    components = JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), site="source", min_sites=10
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and return each document's removed word count and remaining text hash."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalised_text = trim(regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, along with its source's target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).report()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, segmenting names with word frequencies from the pages."""
    pages = read_table(spark, data_dir, "pages")
    page_texts = pages.select(regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    classified = classify_urls(
        pages.select("page_id", "url"),
        URL_RULES,
        count_words(page_texts),
        suspect_words=SUSPECT_WORDS,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokenize_into_pieces(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), SEQUENCE_TOKENS
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the labels of about 75% of the document ids, holding out the rest."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def build_training_mix(docs: DataFrame) -> MixtureSampler:
    """Sample 1.5 times the corpus size, cycling weights 5, 2 and 1 over the sources, with at most two epochs each."""
    return MixtureSampler(docs, (5, 2, 1), budget=1.5, max_epochs=2)


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2")
