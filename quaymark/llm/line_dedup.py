"""Remove boilerplate: lines that appear on many distinct sites, regardless of their frequency within a site."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    lit,
    md5,
    nullif,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from quaymark.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    PassthroughColumns,
    build_doc_key,
    let,
    stored,
    text_or_empty,
)
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join
from quaymark.sources.scratch import Scratch

# An estimate is trusted only if it is at least this many standard errors from the threshold.
_SKETCH_ERROR_MULTIPLIER = 8

_DOC_KEY_EXPR = "struct(doc, variant)"


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 10,
    *,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that occur with at least ``min_sites`` distinct values of the ``site`` column.

    Text is split on line feeds, and lines are trimmed and compared by MD5. Blank lines are always kept. Adds
    ``n_lines`` (the original line count) and ``n_removed``. With ``keep_first``, each boilerplate line is kept in the
    document with the smallest id, so a page mirrored on many sites isn't lost.

    All rows are preserved, even if every line is removed, and empty input yields empty output. Null text becomes an
    empty string with zero lines. Null sites count as one site. Duplicate rows and ids don't affect the counts. Texts
    are never truncated, and other columns pass through unless an output column has the same name.
    """
    site_key = xxhash64(col(site), col(site).isNull())
    passthrough = PassthroughColumns(
        docs, **build_doc_key(), site=site_key, text=text_or_empty()
    )
    digests = posexplode(transform(_split_lines(), _hash_line)).alias("number", "line")
    with Scratch(docs.sparkSession) as scratch:
        lines = stored(
            passthrough.rows.select(*DOC_KEY_COLUMNS, "site", digests).filter(
                "line IS NOT NULL"
            ),
            scratch,
        )
        boilerplate = stored(
            _find_boilerplate_lines(lines, min_sites, sketch_bits, scratch), scratch
        )
        matches = lookup_join(lines, boilerplate, "line", row_id=_DOC_KEY_EXPR)
        if keep_first:
            matches = matches.filter(f"{_DOC_KEY_EXPR} != first")
        removals = stored(
            summarise(matches, DOC_KEY_COLUMNS, removed="collect_set(number)"),
            Scratch(docs.sparkSession),
        )
    removed = col("removed")
    return passthrough.result(
        lookup_join(passthrough.rows, removals, DOC_KEY_COLUMNS, "left"),
        text=when(removed.isNull(), col("text")).otherwise(
            let(_split_lines(), lambda lines: _drop_lines(lines, removed))
        ),
        n_lines=r"bigint(if(text = '', 0, octet_length(text) - octet_length(replace(text, '\n')) + 1))",
        n_removed="bigint(coalesce(array_size(removed), 0))",
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Return each ``line`` that occurs on at least ``min_sites`` distinct sites, with its ``first`` document.

    Site counts are estimated by merging per-task HyperLogLog sketches of 2 ** ``sketch_bits`` registers, so even a
    line that appears on every page costs one small row per task. Only lines whose estimate is within the error margin
    of the threshold are counted exactly, and those have few sites.
    """
    margin = 1 + math.ceil(
        min_sites * _SKETCH_ERROR_MULTIPLIER * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(site, {sketch_bits}))"
    approx_counts = summarise(
        lines, ["line"], sites=estimate_expr, first=f"min({_DOC_KEY_EXPR})"
    )
    candidates = stored(approx_counts.filter(f"sites >= {min_sites - margin}"), scratch)
    above_margin = col("sites") >= min_sites + margin
    borderline = lookup_join(
        lines,
        candidates.filter(~above_margin).select("line"),
        "line",
        "left_semi",
        row_id=_DOC_KEY_EXPR,
    )
    exact_counts = summarise(
        borderline,
        ["line"],
        sites="count(DISTINCT site)",
        first=f"min({_DOC_KEY_EXPR})",
    )
    return (
        candidates.filter(above_margin)
        .union(exact_counts.filter(f"sites >= {min_sites}"))
        .drop("sites")
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_line(line: Column) -> Column:
    return unhex(md5(nullif(btrim(line, lit(WHITE_SPACE)), lit(""))))


def _drop_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    return array_join(transform(keep_indices, lambda index: lines[index]), "\n")
