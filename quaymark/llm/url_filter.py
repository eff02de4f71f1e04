"""Allow or block URLs by rule, falling back to a classifier over the words in the host and path.

Names like ``cheappillsonline`` are first segmented into words. Multinomial naive Bayes then learns which words predict
blocking, so it also catches names that merely co-occur with known bad ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from quaymark.llm.documents import PassthroughColumns, stored
from quaymark.llm.segmentation import extract_names, segment
from quaymark.operators.frames import summarise
from quaymark.operators.joins import flag_key_exists, lookup_join
from quaymark.sources.scratch import Scratch

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Keywords that indicate adult, gambling, drug, piracy and advertising sites.
SUSPECT_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "gambling", "jackpot", "poker"),
    *("cialis", "pills", "viagra"),
    *("keygen", "warez"),
    *("ads", "adserver", "spam"),
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    word_counts: DataFrame,
    label_column: str | None = None,
    suspect_words: Sequence[str] = (),
) -> DataFrame:
    """Classify each ``url``, adding its ``host``, ``path``, matching ``rule``, ``block_score`` and ``verdict``.

    The host follows the first ``://`` and has ASCII letters lowercased; the path excludes any query or fragment. The
    longest matching rule applies, with ties broken by input order. If no rule matches, a URL is blocked when its
    score, the predicted block probability, exceeds 0.5. ``word_counts`` is the unigram model used for word
    segmentation.

    The classifier is trained on URLs labelled allow or block in ``label_column`` and on those matched by a rule. If
    ``suspect_words`` is given, it replaces the rules as a source of labels: URLs containing a keyword are labelled
    block, and the rest allow. Use this when the rules are site-specific and should not generalize.

    All rows are returned, and empty input produces empty output. Duplicate URLs get the same verdict and count as one
    training example; the nullable ``page_id`` is only used to distribute them across tasks. A URL that is null or
    lacks ``://`` has an empty host and path, so its score is the class prior. With no training examples, every score
    is 0.5 and the URL is allowed. URLs are never truncated. Other columns pass through unless an output column has
    the same name.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    input_label = (col(label_column) if label_column else lit(None)).cast("string")
    passthrough = PassthroughColumns(
        pages,
        page_id="page_id",
        host=host,
        path=regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        judged=input_label,
    )
    urls_df = passthrough.rows.withColumns(
        {"ruling": _match_rule(rules), "address": expr("unhex(md5(host || path))")}
    )
    with Scratch(pages.sparkSession) as scratch:
        label_source = "judged" if suspect_words else "coalesce(ruling.verdict, judged)"
        label_expr = f"max(CASE {label_source} WHEN 'block' THEN true WHEN 'allow' THEN false END)"
        addresses_df = stored(
            summarise(urls_df, ["address", "host", "path"], blocked=label_expr), scratch
        )
        segmented_df = stored(
            segment(
                _names(addresses_df).dropna(subset="name"),
                word_counts,
                scratch,
                suspect_words,
            ),
            scratch,
        )
        if suspect_words:
            addresses_df = stored(
                _label_by_keywords(addresses_df, segmented_df, suspect_words, scratch),
                scratch,
            )
        scores_df = stored(
            _compute_block_scores(addresses_df, segmented_df, scratch),
            Scratch(pages.sparkSession),
        )
    return passthrough.result(
        lookup_join(urls_df, scores_df, "address", row_id="page_id"),
        host="host",
        path="path",
        rule="ruling.rule",
        verdict="coalesce(ruling.verdict, if(block_score > 0.5, 'block', 'allow'))",
        block_score="block_score",
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    def build_when_clause(rule: UrlRule) -> tuple[Column, Column]:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return is_match, struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )

    no_match = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    return reduce(
        lambda acc, rule: acc.when(*build_when_clause(rule)),
        sorted(rules, key=lambda rule: -len(str(rule))),
        no_match,
    )


def _names(addresses_df: DataFrame) -> DataFrame:
    """Explode each address into one row per ``name`` in each ``field``. A field with no names yields a null name."""
    names_by_field = create_map(
        lit("host"), extract_names(col("host")), lit("path"), extract_names(col("path"))
    )
    names_df = addresses_df.select(
        "address", "blocked", explode(names_by_field).alias("field", "names")
    )
    return names_df.select(
        "address", "blocked", "field", explode_outer("names").alias("name")
    )


def _label_by_keywords(
    addresses_df: DataFrame,
    segmented_df: DataFrame,
    keywords: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    suspect_names_df = stored(
        segmented_df.filter(arrays_overlap("words", lit(list(keywords)))).select(
            "name"
        ),
        scratch,
    )
    suspect_addresses_df = lookup_join(
        _names(addresses_df), suspect_names_df, "name", "left_semi", row_id="address"
    ).select("address")
    flagged_df = flag_key_exists(
        addresses_df, stored(suspect_addresses_df.distinct(), scratch), "is_suspect"
    )
    return flagged_df.withColumn("blocked", coalesce("blocked", "is_suspect"))


def _compute_block_scores(
    addresses_df: DataFrame, segmented_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the ``block_score`` of each ``address``. The same word in the host and path counts as distinct tokens."""
    names_df = stored(_names(addresses_df), scratch)

    # Aggregate names before joining to their words, so a name shared by most URLs is one row and can't skew the join.
    label_count_exprs = {
        "in_blocked": "count_if(blocked)",
        "in_allowed": "count_if(NOT blocked)",
    }
    name_counts_df = stored(
        summarise(
            names_df.filter("name IS NOT NULL"), ["field", "name"], **label_count_exprs
        ),
        scratch,
    )
    tokens_df = stored(
        name_counts_df.join(segmented_df, "name").select(
            *name_counts_df.columns, explode("words").alias("word")
        ),
        scratch,
    )
    weights_df = stored(_compute_log_odds(tokens_df, scratch), scratch)
    weighted_tokens_df = lookup_join(
        tokens_df, weights_df, ["field", "word"], row_id="name"
    )
    name_log_odds_df = stored(
        summarise(weighted_tokens_df, ["field", "name"], log_odds="sum(log_odds)"),
        scratch,
    )

    blocked_count, allowed_count = summarise(
        addresses_df, [], **label_count_exprs
    ).first()
    log_odds_expr = f"{math.log((blocked_count + 1) / (allowed_count + 1))}D + coalesce(sum(log_odds), 0)"
    scored_df = lookup_join(
        names_df, name_log_odds_df, ["field", "name"], "left", row_id="address"
    )
    return summarise(
        scored_df, ["address"], block_score=f"(1 + tanh(({log_odds_expr}) / 2)) / 2"
    )


def _compute_log_odds(tokens_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each training token's contribution to the log-odds of blocking, with add-one smoothing.

    Weights are cast to decimal so their sums are deterministic regardless of row order.
    """
    counts_df = summarise(
        tokens_df,
        ["field", "word"],
        in_blocked="sum(in_blocked)",
        in_allowed="sum(in_allowed)",
    )
    counts_df = stored(counts_df.filter("in_blocked + in_allowed > 0"), scratch)
    blocked_total, allowed_total = counts_df.selectExpr(
        "sum(in_blocked + 1)", "sum(in_allowed + 1)"
    ).first()
    log_odds_expr = f"ln((in_blocked + 1) / {blocked_total or 1}) - ln((in_allowed + 1) / {allowed_total or 1})"
    return counts_df.selectExpr(
        "field", "word", f"cast({log_odds_expr} AS decimal(15, 12)) AS log_odds"
    )
