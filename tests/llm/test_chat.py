"""Tests for chat layout normalization and chat template round trips.

All conversations are synthetic.
"""

from __future__ import annotations

import json
import random

import pyarrow as pa
from pyspark.sql.functions import col

from quaymark.llm.chat_layouts import (
    ChatLayout,
    TurnListSpec,
    normalize_turns,
    records_from_rows,
)
from quaymark.llm.chat_template import CONTROL_STRINGS, format_chats, parse_turns
from tests.llm import corpus
from tests.llm.corpus import collect_rows

ROWS_SCHEMA = "conv_id long, turn long, role string, text string"


def create_records_df(spark, records):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    return spark.createDataFrame(
        pa.table({"record": pa.array(texts, pa.string())})
    ).coalesce(2)


def pairs(turns: list[dict]) -> list[tuple[str, str]]:
    return [(turn["role"], turn["text"]) for turn in turns]


def test_all_layouts_normalize_to_same_turns(spark):
    prompt = "Add\n\n1 and 1"
    parts = [
        {"type": "text", "text": "Add\n\n"},
        {"type": "image"},
        {"text": "1 and 1"},
    ]
    records_by_layout = {
        "turns": {
            "turns": [
                {"role": "user", "text": prompt},
                {"role": "assistant", "text": "2"},
            ]
        },
        "messages": {
            "prompt": "",
            "messages": [
                {"role": "user", "content": prompt},
                {"content": 2, "role": "model"},
            ],
        },
        "message_parts": {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "2"},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": prompt},
                {"from": "gpt", "value": "2"},
            ]
        },
        "instruction_output": {
            "instruction": "Add",
            "input": "1 and 1",
            "output": "2",
            "meta": {"id": 7},
        },
        "instruction_response": {
            "instruction": "Add",
            "context": "1 and 1",
            "response": "2",
        },
        "prompt_response": {
            "prompt": prompt,
            "input": "",
            "response": "2",
            "system": None,
        },
        "prompt_completion": {"prompt": prompt, "completion": "2"},
        "question_answer": {"question": prompt, "answer": 2},
    }
    actual = collect_rows(
        normalize_turns(create_records_df(spark, records_by_layout.values()))
    )
    assert [row["layout"] for row in actual] == list(records_by_layout)
    assert all(
        pairs(row["turns"]) == [("user", prompt), ("assistant", "2")] for row in actual
    )


def test_fingerprint_depends_on_json_paths_and_selects_custom_layout(spark):
    layout = ChatLayout(
        "log",
        ("data.log[].who",),
        (TurnListSpec("data.log", "who", "said", roles={"me": "user"}),),
    )
    logs = [
        [{"who": "me", "said": "a"}],
        [{"said": None, "who": "x"}] * 2,
        [{"who": "me"}],
    ]
    actual = collect_rows(
        normalize_turns(
            create_records_df(spark, [{"data": {"log": log}} for log in logs]), [layout]
        )
    )
    assert (
        actual[0]["fingerprint"] == actual[1]["fingerprint"] != actual[2]["fingerprint"]
    )
    assert [pairs(row["turns"]) for row in actual] == [
        [("user", "a")],
        [("x", "")] * 2,
        [("user", "")],
    ]


def test_loss_mask_covers_assistant_text(spark):
    chat_df = create_records_df(
        spark, [{"system": "S", "prompt": "[/INST]", "response": "é😀"}]
    )
    (default,), (with_stop,) = collect_rows(format_chats(chat_df)), collect_rows(
        format_chats(chat_df, learn_to_stop=True)
    )
    assert default["formatted"] == "<<SYS>>S<</SYS>>[INST][\\/INST][/INST]<s>é😀</s>"
    assert (default["loss_mask"], with_stop["loss_mask"]) == (
        "0" * 40 + "110000",
        "0" * 40 + "111111",
    )


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *'\\\\<[/>]\n\r\x00$"é😀 ', "s>", "INST]", "null"]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "system", "tool"]
    chats = [
        [
            (rng.choice([*roles, generate_text()]), generate_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(400)
    ]
    records = [
        {"turns": [{"role": role, "text": text} for role, text in chat]}
        for chat in chats
    ]
    actual = collect_rows(
        format_chats(create_records_df(spark, records)).withColumn(
            "again", parse_turns(col("formatted"))
        )
    )
    assert [pairs(row["again"]) for row in actual] == chats
    for chat, row in zip(chats, actual, strict=True):
        assert len(row["loss_mask"]) == len(row["formatted"])
        assert row["formatted"].count("</s>") == sum(
            role == "assistant" for role, _ in chat
        )


def test_unrecognized_records_are_retained_with_null_turns(spark):
    long_record = {"prompt": "", "response": "<s>" * 500_000}
    records = [
        None,
        "",
        "{broken",
        "[" * 100_000,
        [1],
        {"title": "x"},
        {"title": "x"},
        long_record,
    ]
    actual = collect_rows(
        format_chats(
            corpus.with_clashing_columns(
                create_records_df(spark, records), "turns", "parts", "shape"
            )
        )
    )
    corpus.assert_columns_preserved(actual)
    assert [(row["layout"], row["turns"], row["formatted"]) for row in actual[:-1]] == [
        (None, None, None)
    ] * 7
    assert actual[-1]["loss_mask"].count("1") == 4 * 500_000
    assert collect_rows(format_chats(create_records_df(spark, []))) == []


def test_edge_case_rows_are_grouped_into_ordered_parts(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, -3, None, None),
    ]
    turns_df = corpus.with_clashing_columns(
        spark.createDataFrame([*rows, (None, 0, "user", "x")], ROWS_SCHEMA), "part"
    )
    actual = collect_rows(
        normalize_turns(records_from_rows(turns_df, part_turns=2)).orderBy(
            "conv_id", "part"
        )
    )
    assert [(row["conv_id"], pairs(row["turns"])) for row in actual] == [
        (None, [("user", "x")]),
        (1, [("", "")]),
        (1, [("user", "a"), ("user", "a"), ("user", "b")]),
        (1, [("user", "last")]),
    ]
    assert collect_rows(records_from_rows(turns_df.limit(0))) == []


def test_rows_with_same_turn_number_are_split_into_bounded_parts(spark_at_scale):
    tied = [(None, 0, "user", f"{n:03}") for n in range(100)]
    repeated = [
        (1, 0, "user", "a"),
        *[(1, 1, "user", "b")] * 203,
        (1, 2, "user", "c"),
        (1, 50, "user", "d"),
    ]
    rows = [*tied, *repeated, *[(1, None, "user", "e")] * 40, (2, 0, "user", "f")]
    turns_df = spark_at_scale.createDataFrame(
        random.Random(0).sample(rows, len(rows)), ROWS_SCHEMA
    )
    actual = collect_rows(
        records_from_rows(turns_df, part_turns=8).orderBy("conv_id", "part")
    )
    assert max(len(row["turns"]) for row in actual) <= 16
    ordered_turns = [
        (row["conv_id"], turn["text"]) for row in actual for turn in row["turns"]
    ]
    assert ordered_turns == [(conv_id, text) for conv_id, _, _, text in rows]
