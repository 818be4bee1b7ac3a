"""Format conversations (`conv_id`, `turn`, `role`, `text`) as training windows using only built-in functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    md5,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from cabcompass.llm.chat_template import (
    END,
    TURN_OVERHEAD_TOKENS,
    escape,
    opening,
    parse_turns,
    unescape,
)
from cabcompass.operators.joins import broadcast_if_small
from cabcompass.operators.ordering import with_row_index

SYSTEM, ASSISTANT = "system", "assistant"


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total `tokens` and its overlap with earlier turns.

    A new window also starts every `most_turns` turns, so very long conversations can be split across tasks.
    """

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2
    most_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.most_turns:
            raise ValueError("history_turns must lie from 0 to below most_turns")


def estimated_tokens(text: Column) -> Column:
    """Estimate one token per four characters of each word, rounded up, plus one per other non-whitespace character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a `segment`, replicating the system turn and history into later segments as `borrowed` rows.

    Only multi-segment conversations are indexed, in sorted ranges distributed across tasks.
    The new columns are null for all other conversations.
    """
    last_segment = floor((count("*") - 1) / budget.most_turns).alias("last_segment")
    long_convs = (
        turns.groupBy(col("conv_id").alias("long_id"))
        .agg(last_segment)
        .filter(col("last_segment") > 0)
    )
    long_convs = broadcast_if_small(long_convs)
    join_condition = col("conv_id").eqNullSafe(col("long_id"))

    position = col("position")
    is_system = (position == 0) & (col("role") == SYSTEM)
    base_segment, overlap_segment = (
        floor(index / budget.most_turns)
        for index in (position, position + budget.history_turns)
    )
    segments = sequence(
        base_segment, least("last_segment", when(~is_system, overlap_segment))
    )
    long_conv_turns = with_row_index(
        turns.join(long_convs, join_condition),
        ["order"],
        "position",
        within=["conv_id"],
    )
    long_conv_turns = long_conv_turns.withColumn("segment", explode(segments)).select(
        *turns.columns,
        "segment",
        (base_segment < col("segment")).alias("borrowed"),
        is_system.alias("is_system")
    )
    return long_conv_turns.unionByName(
        turns.join(long_convs, join_condition, "left_anti"), allowMissingColumns=True
    )


def _prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums of an array, followed by its total."""
    initial = array(lit(0).cast("bigint"))
    return aggregate(
        values, initial, lambda acc, x: concat(acc, array(element_at(acc, -1) + x))
    )


def _format_turn(turn: Column) -> Column:
    return concat(turn["opening"], turn["body"], lit(END))


def _build_segments(
    conversations: DataFrame,
    budget: WindowBudget,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Collect each segment's formatted `turns` into a bounded array, with prefix sums of token and character counts."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sort_key = struct(col("turn").isNull(), "turn", role, md5(text)).alias("order")
    turn = struct(
        "order",
        "role",
        opening(col("role")).alias("opening"),
        escape(col("text")).alias("body"),
        (count_tokens(col("text")) + TURN_OVERHEAD_TOKENS).alias("tokens"),
    )
    turns = col("turns")
    return (
        _assign_segments(conversations.select("conv_id", sort_key, role, text), budget)
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            count_if("borrowed").cast("int").alias("borrowed"),
            bool_or("is_system").alias("has_system"),
        )
        .withColumns(
            {
                "has_system": coalesce("has_system", turns[0]["role"] == SYSTEM),
                "tokens_before": _prefix_sums(turns["tokens"]),
                "characters_before": _prefix_sums(
                    transform(turns, lambda turn: length(_format_turn(turn)))
                ),
            }
        )
    )


def _needs_system_turn(start: Column) -> Column:
    """Check whether the system turn must be prepended to a window beginning at index `start` of the segment."""
    return col("has_system") & (start > 0)


def _window_size(prefix_sum_col: str, start: Column, end: Column) -> Column:
    """Return the size of a window over the segment's turns `[start, end)`, including any prepended system turn."""
    prefix_sums = col(prefix_sum_col)
    return (
        when(_needs_system_turn(start), prefix_sums[1]).otherwise(0)
        + prefix_sums[end]
        - prefix_sums[start]
    )


def _window_tokens(start: Column, last: Column) -> Column:
    return _window_size("tokens_before", start, last + 1)


def _window_spans(budget: WindowBudget) -> Column:
    """Compute a segment's windows as turn indices: history from `start`, and new turns from `first` through `last`."""
    turns = col("turns")

    def open_window(first: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_tokens = col("tokens_before")[first] - col("tokens_before")[start]
            return (history_tokens <= budget.history_tokens) & (
                _window_tokens(start, first) <= budget.tokens
            )

        earliest_start = array_min(
            F.filter(
                sequence(greatest(first - budget.history_turns, lit(0)), first),
                fits_budget,
            )
        )
        return struct(
            coalesce(earliest_start, first).alias("start"), first.alias("first")
        )

    def add_turn(windows: Column, turn_index: Column) -> Column:
        current_window = try_element_at(windows, lit(-1))
        follows_system = (
            current_window.isNotNull() & col("has_system") & (turn_index == 1)
        )
        extends_window = follows_system | (
            _window_tokens(current_window["start"], turn_index) <= budget.tokens
        )
        return when(extends_window, windows).otherwise(
            concat(windows, array(open_window(turn_index)))
        )

    def close_windows(windows: Column) -> Column:
        def get_last_turn_index(window_index: Column) -> Column:
            return coalesce(get(windows, window_index + 1)["first"], size(turns)) - 1

        return transform(
            windows,
            lambda window, index: window.withField("last", get_last_turn_index(index)),
        )

    new_turn_indices = sequence(col("borrowed"), size(turns) - 1)
    return aggregate(
        new_turn_indices,
        array().cast("array<struct<start int, first int>>"),
        add_turn,
        close_windows,
    )


def _render_windows(spans: DataFrame, budget: WindowBudget) -> DataFrame:
    turns, start, first, last = map(col, ("turns", "start", "first", "last"))
    system_prefix = when(_needs_system_turn(start), _format_turn(turns[0]))

    def build_loss_span(turn_index: Column) -> Column:
        turn = turns[turn_index]
        body_offset = (
            _window_size("characters_before", start, turn_index)
            + length(turn["opening"])
        ).cast("int")
        return struct(body_offset.alias("start"), length(turn["body"]).alias("length"))

    window_turns = F.slice(turns, start + 1, last - start + 1)
    target_indices = F.filter(
        sequence(first, last), lambda index: turns[index]["role"] == ASSISTANT
    )
    return spans.select(
        "conv_id",
        (
            coalesce("segment", lit(0)) * budget.most_turns + first - col("borrowed")
        ).alias("first_turn"),
        (first - start + _needs_system_turn(start).cast("int")).alias("n_repeated"),
        _window_tokens(start, last).alias("n_tokens"),
        (_window_tokens(start, last) > budget.tokens).alias("over_budget"),
        concat_ws("", system_prefix, transform(window_turns, _format_turn)).alias(
            "text"
        ),
        transform(target_indices, build_loss_span).alias("loss_spans"),
        "segment",
    )


def format_conversations(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Split conversations into training windows, returning one row per window.

    Output columns are `conv_id`, `first_turn`, `n_repeated`, `n_tokens`, `over_budget`, `text`,
    `loss_spans` and `segment`.

    Each window greedily packs whole turns, starting at position `first_turn` of its conversation.
    They are preceded by `n_repeated` context turns: the system turn, if the conversation begins with one,
    and as much recent history as the budget allows. `loss_spans` (zero-based `start` and `length`, in
    code points) mark assistant messages, excluding repeated ones, so each is a target exactly once.

    `segment` indexes the chunks of `most_turns` turns in conversations exceeding that limit, and is
    null otherwise. Grouping the windows by `conv_id` and `segment` requires no additional shuffle.

    Turns are never truncated or dropped: an oversized turn gets its own window, flagged `over_budget`.
    A null role or text becomes an empty string, null turn numbers sort last, and rows with a null `conv_id`
    form one conversation. Rows with duplicate turn numbers are all kept, ordered by role and the MD5 of
    their text. Other columns are ignored.
    """
    return _render_windows(
        _build_segments(conversations, budget, count_tokens).select(
            "*", inline(_window_spans(budget))
        ),
        budget,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its unescaped `new_turns` and the `targets` covered by its loss spans."""

    def extract_target(span: Column) -> Column:
        return unescape(substr(col("text"), span["start"] + 1, span["length"]))

    new_turns = F.filter(
        parse_turns(col("text")), lambda _, index: index >= col("n_repeated")
    )
    return windows.withColumns(
        {"new_turns": new_turns, "targets": transform("loss_spans", extract_target)}
    )
