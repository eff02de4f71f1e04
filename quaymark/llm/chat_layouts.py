"""Normalize chat data from different layouts, detected by a fingerprint of each record's field paths."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get_json_object,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from quaymark.llm.documents import PassthroughColumns, let, limit_arrow_batches, stored
from quaymark.llm.running_totals import with_exclusive_running_total
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join
from quaymark.sources.scratch import Scratch

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class FixedRoleTurnSpec:
    """Builds one fixed-role turn by joining the fields at ``paths`` with blank lines. Omitted if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        def build_turns(parts: Column) -> Column:
            text = array_join(array_remove(parts, ""), "\n\n")
            return when(
                exists(parts, isnotnull), array(make_turn(lit(self.role), text))
            )

        return let(
            array(*(get_json_object(record, f"$.{path}") for path in self.paths)),
            build_turns,
        )


@dataclass(frozen=True)
class TurnListSpec:
    """Extracts turns from the array at ``path`` using the given field names. ``roles`` maps aliases to canonical roles.

    If ``part`` is set, the text may also be an array of objects, whose fields of that name are concatenated.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        schema = f"array<struct<`{self.role}`: string, `{self.text}`: string>>"
        return transform(
            from_json(get_json_object(record, f"$.{self.path}"), schema), self._turn
        )

    def _turn(self, entry: Column) -> Column:
        role, text = entry[self.role], entry[self.text]
        for alias, canonical in self.roles.items():
            role = when(entry[self.role] == alias, canonical).otherwise(role)
        if self.part:
            parts = from_json(
                when(text.startswith("[{"), text),
                f"array<struct<`{self.part}`: string>>",
            )
            text = coalesce(array_join(parts[self.part], ""), text)
        return make_turn(role, text)


@dataclass(frozen=True)
class ChatLayout:
    """A layout's required field paths (``[]`` denotes array elements) and the specs that extract its turns."""

    name: str
    required: tuple[str, ...]
    sources: tuple[FixedRoleTurnSpec | TurnListSpec, ...]

    def turns(self, record: Column) -> Column:
        return flatten(
            array_compact(array(*(source.turns(record) for source in self.sources)))
        )


_SYSTEM_TURN = FixedRoleTurnSpec("system", ("system", "system_prompt"))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _make_qa_layout(question: str, answer: str) -> ChatLayout:
    specs = (
        _SYSTEM_TURN,
        FixedRoleTurnSpec("user", (question, "input", "context")),
        FixedRoleTurnSpec("assistant", (answer,)),
    )
    return ChatLayout(f"{question}_{answer}", (question, answer), specs)


LAYOUTS = (
    ChatLayout(
        "turns",
        ("turns[].role", "turns[].text"),
        (TurnListSpec("turns", "role", "text"),),
    ),
    ChatLayout(
        "message_parts",
        ("messages[].role", "messages[].content[].text"),
        (
            _SYSTEM_TURN,
            TurnListSpec(
                "messages", "role", "content", part="text", roles=_ROLE_ALIASES
            ),
        ),
    ),
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            _SYSTEM_TURN,
            TurnListSpec("messages", "role", "content", roles=_ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            TurnListSpec("conversations", "from", "value", roles=_ROLE_ALIASES),
        ),
    ),
    _make_qa_layout("instruction", "output"),
    _make_qa_layout("instruction", "response"),
    _make_qa_layout("prompt", "response"),
    _make_qa_layout("prompt", "completion"),
    _make_qa_layout("question", "answer"),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON ``record`` column and add its ``fingerprint``, detected ``layout`` and normalized ``turns``.

    The fingerprint is a hash of the record's nested field paths, independent of their order and values. The first
    layout whose required paths are all present is used. Group by the fingerprint to profile a new source.

    All rows are preserved, including duplicates, and empty input yields empty output. Null records, invalid JSON and
    unknown layouts get a null layout and null turns. A null role or text in a turn list becomes an empty string.
    Records are never truncated. Other columns pass through unless an output column has the same name.
    """
    limit_arrow_batches(records)
    requirements = [(layout.name, set(layout.required)) for layout in layouts]

    @arrow_udf("fingerprint string, layout string")
    def detect_layout(texts: pa.Array) -> pa.Array:
        layout_cache, results = {}, []
        for paths in map(field_paths, texts.to_pylist()):
            fingerprint = hashlib.blake2b(
                json.dumps(sorted(paths)).encode(), digest_size=16
            ).hexdigest()
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (name for name, required in requirements if required <= paths), None
                )
            results.append((fingerprint, layout_cache[fingerprint]))
        return pa.array(
            results, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        )

    passthrough = PassthroughColumns(records, record="string(record)")
    cases = [
        (col("shape.layout") == layout.name, layout.turns(col("record")))
        for layout in layouts
    ]
    turns = reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))
    df = passthrough.rows.withColumn("shape", detect_layout("record"))
    return passthrough.result(
        df,
        fingerprint="shape.fingerprint",
        layout="shape.layout",
        turns=turns.cast(TURNS_SCHEMA),
    )


def records_from_rows(df: DataFrame, part_turns: int = 256) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation and ``part``.

    Each output row has the ``turns`` and an equivalent JSON ``record`` that can be combined with other sources.

    A part is a ``span`` of ``part_turns`` turn numbers, or one chunk (``piece``) of a span with over twice that many
    rows. This spreads a very long conversation across tasks, even if all its rows are identical. Formatting the parts
    and concatenating them in order is equivalent to formatting the whole conversation.

    Every row becomes a turn, including duplicates. Null turn numbers sort last, and ties are broken by role and text.
    A null role or text becomes an empty string, and rows with a null id form one conversation. Other columns are
    dropped.
    """
    entries = df.select(
        "conv_id",
        expr(f"coalesce(bigint(turn) div {part_turns}, {2**63 - 1}) AS span"),
        struct(
            "turn",
            make_turn(col("role").cast("string"), col("text").cast("string")).alias(
                "said"
            ),
        ).alias("entry"),
    )
    parts = _assign_chunks(entries, part_turns).withColumn(
        "part", struct("span", "piece")
    )
    aggregated = summarise(
        parts, ["conv_id", "part"], turns="sort_array(collect_list(entry)).said"
    )
    return aggregated.selectExpr("*", "to_json(struct(turns)) AS record")


def field_paths(record: str | None) -> set[str]:
    """Return the paths of all scalars in a JSON string, e.g. ``messages[].role``, or an empty set if parsing fails."""
    try:
        stack = [("", json.loads(record or "{}"))]
    except (ValueError, RecursionError):
        return set()
    paths = set()
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name}" if path else name, child)
                for name, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        else:
            paths.add(path)
    return paths


def _assign_chunks(entries: DataFrame, size: int) -> DataFrame:
    """Add a chunk index, ``piece``. Rows of oversized spans are sorted globally and split into chunks of ``size``.

    Duplicate rows are shuffled as a single row with a ``copies`` count, and only expanded again within each chunk.
    """
    scratch = Scratch(entries.sparkSession)
    keyed = entries.selectExpr("*", "xxhash64(conv_id, span) AS key", "0L AS piece")
    hot_keys = stored(
        keyed.groupBy("key").count().filter(f"count > {2 * size}").select("key"),
        scratch,
    )
    if hot_keys.isEmpty():
        return keyed.drop("key")
    regular, skewed = (
        lookup_join(keyed, hot_keys, "key", how, row_id="entry").drop("key")
        for how in ("left_anti", "left_semi")
    )
    counts = stored(summarise(skewed, entries.columns, copies="count(*)"), scratch)
    chunks = with_exclusive_running_total(
        counts, struct(*entries.columns), col("copies"), scratch
    ).selectExpr(
        "*",
        f"explode(sequence(before div {size}, (before + copies - 1) div {size})) AS piece",
    )
    copies_in_chunk = expr(
        f"int(least(before + copies, (piece + 1) * {size}) - greatest(before, piece * {size}))"
    )
    expanded = chunks.repartition("piece").withColumn(
        "entry", explode(array_repeat("entry", copies_in_chunk))
    )
    return regular.union(expanded.select(*regular.columns))
