"""Column expressions for the chat template `<|turn|>role<|text|>text<|end|>`.

Roles and texts are escaped to prevent marker injection: a backslash is inserted after the first character
of every control string. Strings that already have backslashes there get one more, so escaping is reversible.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
# This template's markers, plus the special tokens of tokenizers built for other templates.
CONTROL_STRINGS = (
    TURN,
    TEXT,
    END,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)
# The three markers and the role.
TURN_OVERHEAD_TOKENS = 4


def _control_escape_pattern(infix: str) -> str:
    """Build a regex that matches `infix` between a control string's first character and its escaped remainder."""
    return "|".join(
        rf"(?<={re.escape(control[0])}){infix}(?=\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )


def _rewrite_control_strings(text: Column, infix: str, replacement: str) -> Column:
    first_chars = "".join(
        sorted({re.escape(control[0]) for control in CONTROL_STRINGS})
    )
    rewritten = regexp_replace(text, _control_escape_pattern(infix), replacement)
    return when(text.rlike(f"[{first_chars}]"), rewritten).otherwise(text)


def escape(text: Column) -> Column:
    return _rewrite_control_strings(text, "", r"\\")


def unescape(text: Column) -> Column:
    return _rewrite_control_strings(text, r"\\", "")


def opening(role: Column) -> Column:
    """Return the prefix that precedes a turn's text."""
    return concat(lit(TURN), escape(role), lit(TEXT))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT, 1), lit(len(TURN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, TEXT, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, re.escape(END)), ""), parse_turn)
