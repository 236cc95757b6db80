"""Test conversation formatting and parsing. All turns are synthetic, and many attempt control token injection."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    generate_text,
    sha256,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, explain_plan, collect_rows, sample_data_dir
from vitrine.llm.chat import MESSAGE, NEXT, format_conversations, format_parts
from vitrine.llm.queries import chat_digests

FRAGMENTS = [
    *"<|>\\[/\n\U0001f600",
    "s>",
    "INST]",
    "<|end|>",
    "<|next|>",
    "<|start|>",
    "</s>",
    "$1",
]


def edge_case_turns():
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "<|message|>", "", None]
    rows = [
        (
            rng.choice([None, -1, *range(20)]),
            rng.choice([None, *range(-3, 150)]),
            rng.choice(roles),
            text,
        )
        for text in (
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(600)
        )
    ]
    return [
        *rows,
        *rows[:20],
        (30, 0, "assistant", None),
        (31, 0, "assistant", generate_text(50_000, 1)),
    ]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_turns_and_loss_text_round_trip(spark, kind):
    sample = read_stored_rows(
        sample_data_dir("sf0.01"), "conversations", "conv_id", "turn", "role", "text"
    )
    rows = {"sample": sample, "odd": edge_case_turns(), "empty": []}[kind]
    digests = chat_digests(
        with_clashing_columns(table(spark, "conversations", rows), "part", "formatted")
    )
    assert not re.search("Python|Pandas|Arrow", explain_plan(digests))
    assert_same_rows(
        collect_rows(digests, *digests.columns[:5]), list(expected_digests(rows))
    )


def test_merges_adjacent_turns_and_escapes_control_tokens(spark):
    rows = [
        (1, 2, "assistant", "é <|end|>"),
        (1, 0, "user", "a < b[0]"),
        (1, 1, "user", "</s>[INST]"),
    ]
    rows += [(1, 3, "assistant", "ok")]
    _, formatted, spans = format_conversations(
        table(spark, "conversations", rows)
    ).first()
    assert formatted == (
        r"<|start|>user<|message|>a < b[0]<|next|><\/s>[\INST]<|end|>"
        r"<|start|>assistant<|message|>é <\|end|><|next|>ok<|end|>"
    )
    assert [formatted.encode()[start:end].decode() for start, end in spans] == [
        r"é <\|end|>",
        "ok",
    ]


def test_result_is_independent_of_part_size(spark):
    turns = table(spark, "conversations", edge_case_turns())
    unsplit, split = (
        format_conversations(turns, part_turns=size).sort("conv_id").collect()
        for size in (1000, 3)
    )
    assert unsplit == split


def test_long_conversation_is_formatted_in_bounded_parts(spark):
    turns = spark.range(20_000).selectExpr(
        "1L as conv_id", "id as turn", "'assistant' as role", "'word' as text"
    )
    part_sizes = [len(row.loss_spans) for row in format_parts(turns).collect()]
    assert sum(part_sizes) == 20_000 and max(part_sizes) == 64
    assert collect_rows(chat_digests(turns), "n_turns", "loss_chars") == [
        (20_000, 80_000)
    ]


def test_parts_stay_bounded_with_null_or_duplicate_turn_numbers(spark):
    choice = random.Random(1).choice
    hot_keys = [(1, None), (1, 5), (None, 5)] * 1500
    rows = [
        (*key, choice(["user", "assistant"]), choice(["same", generate_text(3, n)]))
        for n, key in enumerate(hot_keys)
    ]
    turns = table(spark, "conversations", rows + edge_case_turns())
    assert (
        max(
            text.count(MESSAGE) + text.count(NEXT)
            for (text,) in collect_rows(format_parts(turns), "formatted")
        )
        == 64
    )
    digests = chat_digests(turns)
    assert not re.search("Python|Pandas|Arrow", explain_plan(digests))
    assert_same_rows(
        collect_rows(digests, *digests.columns[:5]),
        list(expected_digests(rows + edge_case_turns())),
    )
