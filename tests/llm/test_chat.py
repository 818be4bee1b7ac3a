"""Tests for chat formatting. All chat turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from cabcompass.llm.chat import WindowBudget, format_conversations, parse_windows
from cabcompass.llm.chat_template import (
    CONTROL_STRINGS,
    TURN_OVERHEAD_TOKENS,
    escape,
    parse_turns,
    unescape,
)
from tests.builders import (
    apply_column_function,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpora import with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "\\",
    "|end|>",
    "/s>",
    "INST]",
    "<|end|",
    "\n",
    "🚕",
    "$1",
    "ok ",
]


def random_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))


def brute_force_windows(turns, budget):
    """Return the repeated turn indices, new turn indices and token count for each window."""
    system_indices = [0] if turns[0][0] == "system" else []

    def count_tokens(indices):
        return sum(len(turns[i][1]) + TURN_OVERHEAD_TOKENS for i in set(indices))

    windows = []
    for i in range(len(turns)):
        fits_budget = (
            i and count_tokens([*windows[-1][0], *windows[-1][1], i]) <= budget.tokens
        )
        if i % budget.most_turns and (fits_budget or (system_indices and i == 1)):
            windows[-1][1].append(i)
            continue
        history = list(range(max(0, i - budget.history_turns), i))
        while history and (
            count_tokens(history) > budget.history_tokens
            or count_tokens([*system_indices, *history, i]) > budget.tokens
        ):
            history.pop(0)
        windows.append((sorted({*system_indices, *history} - {i}), [i]))
    return [(repeated, new, count_tokens(repeated + new)) for repeated, new in windows]


def test_escape_removes_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    texts = ["a < b \\ [c]", *(random_adversarial_text(rng) for _ in range(3000))]
    escaped = apply_column_function(spark, "string", texts, escape)
    assert escaped[0] == texts[0] and not [
        text for text in escaped if any(control in text for control in CONTROL_STRINGS)
    ]
    assert apply_column_function(spark, "string", escaped, unescape) == texts


@pytest.mark.parametrize(
    "budget",
    [WindowBudget(120, 60, 3, most_turns=16), WindowBudget(40, 0, 0, most_turns=1000)],
)
def test_windows_and_loss_masks_match_brute_force(spark, as_if_large, budget):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", "<|text|>\n"]
    chats = [
        [(rng.choice(roles), random_adversarial_text(rng)) for _ in range(length)]
        for length in [*range(1, 40), 600]
    ]
    chats[-1][0] = ("system", "Be brief.")
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows = parse_windows(
        format_conversations(make_df(spark, SCHEMA, rows), budget, F.length)
    )
    actual = sorted(windows.withColumn("shown", parse_turns(col("text"))).collect())
    for (_, conv_windows), turns in zip(
        groupby(actual, lambda window: window.conv_id), chats, strict=True
    ):
        for window, (repeated, new, num_tokens) in zip(
            conv_windows, brute_force_windows(turns, budget), strict=True
        ):
            assert window[1:5] == (
                new[0],
                len(repeated),
                num_tokens,
                num_tokens > budget.tokens,
            )
            assert window.shown == [turns[i] for i in repeated + new]
            assert window.new_turns == [turns[i] for i in new]
            assert window.targets == [
                turns[i][1] for i in new if turns[i][0] == "assistant"
            ]
    assert not [
        operator
        for operator in ("Python", "Arrow")
        if operator in get_physical_plan(windows)
    ]


def test_formats_null_duplicate_and_oversized_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 0, None, None),
        (1, None, "assistant", long_text),
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
    ]
    conversations = with_clashing_columns(
        make_df(spark, SCHEMA, rows), "position", "turns", "system", "_run"
    )
    windows = format_conversations(conversations)
    assert collect_sorted_rows(
        windows, "conv_id", "first_turn", "over_budget", "text", "loss_spans"
    ) == [
        (None, 0, False, "<|turn|><|text|><|end|>", []),
        (1, 0, False, "<|turn|>user<|text|>hi<|end|>" * 2, []),
        (
            1,
            2,
            True,
            f"<|turn|>assistant<|text|>{long_text}<|end|>",
            [(25, len(long_text))],
        ),
    ]


def test_grouping_windows_by_segment_adds_no_shuffle(spark):
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, length in enumerate([4, 9])
        for turn in range(length)
    ]
    windows = format_conversations(
        make_df(spark, SCHEMA, rows), WindowBudget(10, 0, 0, most_turns=4)
    )
    segments = windows.groupBy("conv_id", "segment").agg(
        sort_array(collect_list("first_turn"))
    )
    assert get_physical_plan(segments).count("Exchange") == get_physical_plan(
        windows
    ).count("Exchange")
    assert collect_sorted_rows(segments) == [
        (0, None, [0, 2]),
        (1, 0, [0, 2]),
        (1, 1, [4, 6]),
        (1, 2, [8]),
    ]


def test_empty_input_returns_no_windows(spark):
    assert format_conversations(make_df(spark, SCHEMA, [])).isEmpty()
