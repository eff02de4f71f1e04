"""Render conversations as training text with a loss mask, using a chat template that can be parsed back losslessly."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

from quaymark.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns, make_turn
from quaymark.llm.documents import PassthroughColumns, let

# Opening and closing markers for each role's turns. For any other role, the role name is written between the first
# two ``FALLBACK_ROLE_MARKERS``.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *(marker for markers in ROLE_MARKERS.values() for marker in markers),
    *FALLBACK_ROLE_MARKERS,
)


def format_chats(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Add the columns of ``normalize_turns``, the ``formatted`` conversation, and its ``loss_mask``.

    The mask has one digit per code point of the formatted text: 1 for assistant text and 0 elsewhere. With
    ``learn_to_stop`` it is also 1 for the closing marker of each assistant turn. Text is escaped, so its content
    can't inject turn markers and ``parse_turns`` recovers every turn.

    Turns may have any roles in any order. Both columns are null if a record's turns are unknown. Turns with empty
    text keep their markers. Malformed rows, empty input and other columns are handled as in ``normalize_turns``.
    """

    def render_turn(turn: Column) -> Column:
        role, (role_marker, text_marker, end_marker) = turn["role"], map(
            lit, FALLBACK_ROLE_MARKERS
        )
        opening = concat(role_marker, escape(role), text_marker)
        closing = end_marker
        for name, markers in ROLE_MARKERS.items():
            opening = when(role == name, markers[0]).otherwise(opening)
            closing = when(role == name, markers[1]).otherwise(closing)
        mask = when(role == "assistant", "1").otherwise("0")
        no_loss = lit("0")
        parts = (
            (opening, no_loss),
            (escape(turn["text"]), mask),
            (closing, mask if learn_to_stop else no_loss),
        )
        return array(
            *(struct(text.alias("text"), digit.alias("digit")) for text, digit in parts)
        )

    passthrough = PassthroughColumns(
        normalize_turns(records, layouts),
        parts=flatten(transform("turns", render_turn)),
    )
    return passthrough.result(
        passthrough.rows,
        formatted="array_join(parts.text, '')",
        loss_mask="array_join(transform(parts, part -> repeat(part.digit, length(part.text))), '')",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original roles and texts."""
    role_marker, text_marker, _ = map(re.escape, FALLBACK_ROLE_MARKERS)
    turn_pattern = "|".join(
        ".*?".join(map(re.escape, markers))
        for markers in (*ROLE_MARKERS.values(), FALLBACK_ROLE_MARKERS)
    )

    def unwrap(segment: Column, opening: Column, closing: str) -> Column:
        return unescape(
            substring(
                segment,
                length(opening) + 1,
                length(segment) - length(opening) - len(closing),
            )
        )

    def parse_fallback(segment: Column, opening: Column) -> Column:
        return make_turn(
            unwrap(opening, lit(FALLBACK_ROLE_MARKERS[0]), FALLBACK_ROLE_MARKERS[1]),
            unwrap(segment, opening, FALLBACK_ROLE_MARKERS[2]),
        )

    def parse_turn(segment: Column) -> Column:
        parsed = let(
            regexp_extract(segment, f"(?s)^{role_marker}.*?{text_marker}", 0),
            lambda header: parse_fallback(segment, header),
        )
        for role, (opening, closing) in ROLE_MARKERS.items():
            role_turn = make_turn(lit(role), unwrap(segment, lit(opening), closing))
            parsed = when(segment.startswith(opening), role_turn).otherwise(parsed)
        return parsed

    return transform(
        regexp_extract_all(formatted, lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def escape(text: Column) -> Column:
    """Insert a backslash after each backslash and after the first character of each control string."""
    marker_starts = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    first_characters = re.escape(
        "".join(sorted({marker[0] for marker in CONTROL_STRINGS}))
    )
    return regexp_replace(
        text, rf"(?=[\\{first_characters}])(?:\\|{marker_starts})", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")
