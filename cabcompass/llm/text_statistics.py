"""Per-document text statistics, computed with built-in functions only and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cabcompass.functions.evaluation import let
from cabcompass.functions.missing import named

_WHITESPACE_EXCEPT_SPACE = r"[\x09-\x0D]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Character classes to count, keyed by output column name.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_sentence_marks": r"[.!?]",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that repeats within the text. Sorting makes duplicate trigrams adjacent."""
    n_words = size(words)

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("run"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        dup_idx = F.filter(
            sequence(lit(1), n_words - 3),
            lambda i: trigrams[i]["run"] == trigrams[i - 1]["run"],
        )
        starts = transform(
            array_union(dup_idx, transform(dup_idx, lambda i: i - 1)),
            lambda i: trigrams[i]["start"],
        )
        return size(
            array_distinct(
                flatten(
                    transform(starts, lambda start: array(start, start + 1, start + 2))
                )
            )
        )

    sorted_trigrams = sort_array(
        transform(sequence(lit(0), n_words - 3), build_trigram)
    )
    return when(n_words > 3, let(sorted_trigrams, count_covered_words)).otherwise(0)


def _text_counts_struct(parts: Column) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_distinct_words": size(array_distinct(words)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    return struct(*(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over the full `text`. All counts are 0 for null text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Lines are split on
    line feeds and blank ones are ignored; `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by a repeated trigram, including its first occurrence.
    Input columns are preserved unless an output column has the same name.
    """
    text = coalesce("text", lit(""))
    words = array_remove(
        split(regexp_replace(text, _WHITESPACE_EXCEPT_SPACE, " "), " "), ""
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    parts = struct(text.alias("text"), words.alias("words"), lines.alias("lines"))
    return docs.select(
        *map(named, docs.drop(*COUNT_COLUMNS).columns),
        inline(transform(array(parts), _text_counts_struct))
    )


def text_ratios() -> dict[str, Column]:
    """Return length-normalized ratios of the `COUNT_COLUMNS`, keyed by name. All are 0 for a text with no words."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
    }
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in ratios.items()
    }
