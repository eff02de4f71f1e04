"""Small synthetic corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "doc",
    "variant",
    "key",
    "count",
    "item",
    "row",
    "starts",
    "digest",
    "_salt",
    "_carried_0",
    "a.b",
    "c `d`",
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).coalesce(partitions)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def assert_columns_preserved(rows: Iterable[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"wörd{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = generate_words(rng, rng.choice([1, 1, 2]))
    return edited


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def brute_force_components(sets: Sequence[set], threshold: Fraction) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            merged = {labels[i], labels[j]}
            labels = [min(merged) if label in merged else label for label in labels]
    return labels
