"""Tests for chat formatting: segments, turn order and exact round trips. All turns are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from marketbars.llm import chat, plans, tables
from marketbars.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, Role
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    random_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted


def format_chat_rows(spark, rows, *args, **kwargs):
    turns_df = with_extra_columns(
        table(spark, "conversations", rows), "key", "part", "segments", "turns"
    )
    return chat.format_conversations(turns_df, *args, **kwargs)


def test_loss_applies_only_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "4</s>"),
        (1, 0, "system", None),
        (1, 1, "user", "2+2?"),
    ]
    [result] = format_chat_rows(spark, rows).collect()
    assert [segment.text for segment in result.segments] == [
        *("<s>", "<<SYS>>", "", "<</SYS>>", "[INST]", "2+2?", "[/INST]"),
        *("[REPLY]", "4␛h", "</s>"),
    ]
    assert [segment.text for segment in result.segments if segment.loss] == ["4␛h"]


@pytest.mark.parametrize("part_turns", [1, 2, 1024])
def test_validation_matches_reference_for_all_role_sequences(spark, part_turns):
    roles = ["system", "user", "assistant", None]
    sequences = [
        sequence for size in range(1, 6) for sequence in product(roles, repeat=size)
    ]
    rows = [
        (n, *turn, "")
        for n, sequence in enumerate(sequences)
        for turn in enumerate(sequence)
    ]

    def validate_roles(sequence):
        state = INSTRUCTION_TEMPLATE.start
        for turn, role in enumerate(sequence):
            if not (state := INSTRUCTION_TEMPLATE.transitions[state].get(role)):
                return False, turn, False
        return True, None, state == "answered"

    result = chat.join_parts(format_chat_rows(spark, rows, part_turns=part_turns)).drop(
        "segments"
    )
    assert collect_sorted(result) == [
        (n, *validate_roles(sequence)) for n, sequence in enumerate(sequences)
    ]


def test_markers_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = [*INSTRUCTION_TEMPLATE.markers, *"␛␛abh<>[]/\n", "INST]", "</s", "<<"]
    fuzzed = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)]
    texts = [*fuzzed, *EDGE_CASE_TEXTS, random_text(1, 100_000)]
    turns = [
        (rng.choice(["user", "assistant", "system", rng.choice(fuzzed)]), t)
        for t in texts
    ]
    parts_df = format_chat_rows(
        spark, [(None, n, *turn) for n, turn in enumerate(turns)], part_turns=100
    )
    assert collect_sorted(parts_df, "part", "n_parts") == [(n, 7) for n in range(7)]

    segments = F.col("segments")
    joined_df = chat.join_parts(parts_df)
    [(parsed_turns, loss_text, segment_rows)] = joined_df.select(
        chat.parse_turns(chat.formatted_text(segments)),
        chat.loss_text(segments),
        segments,
    ).collect()
    assert list(map(tuple, parsed_turns)) == [
        (role, text or "") for role, text in turns
    ]
    assert loss_text == "".join(
        text or "" for role, text in turns if role == "assistant"
    )
    assert not any(
        marker in row.text
        for row in segment_rows
        if row.loss
        for marker in INSTRUCTION_TEMPLATE.markers
    )


def test_custom_template_with_tool_roles_and_closing_loss(spark):
    template = ChatTemplate(
        begin="<|go|>",
        roles={
            "call": Role("<|call|>", "<|end|>", loss=True, closing_loss=True),
            "tool": Role("<|tool|>", "<|end|>"),
        },
        transitions={"idle": {"call": "waiting"}, "waiting": {"tool": "idle"}},
        start="idle",
        accepting=["idle"],
    )
    result = format_chat_rows(
        spark, [(1, -3, "call", "f()"), (1, None, "tool", "7")], template
    )
    segments = F.col("segments")
    assert collect_sorted(
        result.select(
            chat.formatted_text(segments), chat.loss_text(segments, template), "valid"
        )
    ) == [
        ("<|go|><|call|>f()<|end|>", "f()<|end|>", True),
        ("<|tool|>7<|end|>", "", True),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "[INST]"},
        {"begin": "##"},
        {"begin": "go>"},
        {"begin": ""},
        {"start": "nowhere"},
    ],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)


def test_plan_scans_text_once_without_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        plans.conversation_digests(tables.read(spark, sample_dir, "conversations"))
    )
    assert plan.count("text:string>") == 1
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
