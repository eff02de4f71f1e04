"""Segment names written without spaces into their most likely words, using a unigram model."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, lower, regexp_extract_all

from quaymark.llm.documents import stored, text_or_empty
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join
from quaymark.sources.scratch import Scratch

# Names are limited to the maximum DNS label length. Longer runs of letters are split into multiple names.
MAX_NAME_LENGTH = 63
MAX_WORD_LENGTH = 24

_COMMON_WORD_FREQUENCY = 2e-4


def extract_names(text: Column) -> Column:
    """Extract the runs of letters in ``text``, lowercased."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{MAX_NAME_LENGTH}}}"), 0)


def count_words(docs: DataFrame) -> DataFrame:
    """Build the unigram model: the ``count`` of each ``word`` across all texts. Null texts are treated as empty."""
    return (
        docs.select(explode(extract_names(text_or_empty())).alias("word"))
        .groupBy("word")
        .count()
    )


def segment(
    names: DataFrame,
    word_counts: DataFrame,
    scratch: Scratch,
    common_words: Collection[str] = (),
) -> DataFrame:
    """Segment each distinct ``name`` into ``words``.

    The model stays distributed, so it can be any size: each name looks up the counts of its substrings with a join.
    ``common_words`` get a fixed, fairly high frequency even if they are rare in the model.
    """
    word_counts = stored(word_counts, scratch)
    total_count = word_counts.selectExpr("sum(count)").first()[0] or 1
    count_overrides = dict.fromkeys(
        common_words, math.ceil(total_count * _COMMON_WORD_FREQUENCY)
    )
    lengths_expr = f"sequence(1, least({MAX_WORD_LENGTH}, length(name) - start + 1))"
    substrings_expr = f"transform(sequence(1, length(name)), start -> transform({lengths_expr}, n -> substr(name, start, n)))"
    word_expr = f"explode(array_distinct(flatten({substrings_expr}))) AS word"
    candidates = stored(
        names.select("name").distinct().selectExpr("name", word_expr), scratch
    )
    matched_counts = stored(
        lookup_join(
            word_counts, candidates.select("word").distinct(), "word", "left_semi"
        ),
        scratch,
    )
    candidate_counts = lookup_join(
        candidates, matched_counts, "word", "left", row_id="name"
    )
    counts_by_name = summarise(
        candidate_counts,
        ["name"],
        known="collect_list(if(count > 0, struct(word, count), NULL))",
    )

    @arrow_udf("array<string>")
    def segment_names(names: pa.Array, substring_counts: pa.Array) -> pa.Array:
        count_maps = (
            {entry["word"]: entry["count"] for entry in entries.as_py()}
            for entries in substring_counts
        )
        models = (ChainMap(count_overrides, count_map) for count_map in count_maps)
        words = [
            viterbi(name, model, total_count)
            for name, model in zip(names.to_pylist(), models, strict=True)
        ]
        return pa.array(words, pa.list_(pa.string()))

    return counts_by_name.select("name", segment_names("name", "known").alias("words"))


def viterbi(name: str, word_counts: Mapping[str, int], total_count: int) -> list[str]:
    """Return the segmentation of ``name`` that maximises the product of word frequencies.

    An out-of-vocabulary word gets a pseudocount of ``0.1 ** len(word)``.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        counts = (
            word_counts.get(name[start:stop], 0.1 ** (stop - start))
            for start in range(stop)
        )
        best.append(
            min(
                (best[start][0] + math.log((total_count + 1) / count), start)
                for start, count in enumerate(counts)
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]
