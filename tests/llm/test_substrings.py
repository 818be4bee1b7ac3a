import random
from collections import Counter

import pyarrow as pa
import pytest

from cabcompass.llm.substrings import (
    DIFFERENCE_COVERS,
    AnchorScheme,
    remove_repeated_passages,
)
from cabcompass.llm.words import Words
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    documents,
    apply_random_edits,
    random_text,
    word_ngrams,
    with_clashing_columns,
    words_of,
)


def check_against_brute_force(spark, texts, window):
    ngram_counts = Counter(
        ngram for text in texts for ngram in word_ngrams(words_of(text), window)
    )
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, window))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append((doc_id, remaining_words, len(words), len(removed_positions)))
    actual = collect_sorted_rows(
        remove_repeated_passages(documents(spark, texts, partitions=7), window)
    )
    assert [
        (doc_id, words_of(text), *counts) for doc_id, text, *counts in actual
    ] == expected


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_anchor_density_is_below_one_quarter():
    assert len(AnchorScheme(35).anchors(Words.of(pa.array(["word " * 2000])))) < 500


def test_detects_single_window_match_at_every_alignment(spark):
    rng, texts = random.Random(0), []
    for left_offset in range(21):
        for right_offset in range(21):
            passage = random_text(rng, 35)
            texts += [
                f"{random_text(rng, left_offset)} {passage}",
                f"{random_text(rng, right_offset)}\n{passage} {random_text(rng, right_offset % 3)}",
            ]
    check_against_brute_force(spark, texts, 35)


def test_edge_case_texts_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    short_text = random_text(rng, 34)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 50_000)
    texts = [
        f"{random_text(rng, offset)} {short_text} {random_text(rng, 5)}"
        for offset in range(25)
    ] + [short_text] * 2
    texts += (
        [f"{random_text(rng, 9)} {passage}"] * 40
        + [apply_random_edits(rng, passage, 1) for _ in range(10)]
        + [passage.upper()]
    )
    texts += [
        long_text,
        long_text[-400:],
        (random_text(rng, 40) + "\t") * 2,
        "a " * 35,
        "b " * 36,
        None,
        "",
        "\r\n",
        "x\xa0y\x1cz",
    ]
    check_against_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window", [1, 5, 12, 17, 50])
def test_repetitive_text_matches_brute_force_across_window_sizes(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [6, 1], k=rng.randrange(150))) for _ in range(40)
    ]
    check_against_brute_force(spark, texts, window)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "one\n\ntwo p q r\tthree"),
        (2, "p q r"),
        (3, " s t u "),
        (3, " s t u "),
        (4, None),
        (None, "s t u"),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOC_SCHEMA, rows), "positions", "others", "n_words"
    )
    cleaned = remove_repeated_passages(docs, window=3)
    assert cleaned.columns == [
        "doc_id",
        "text",
        "positions",
        "others",
        "odd.name",
        "n_words",
        "n_removed",
    ]
    assert collect_sorted_rows(cleaned, "doc_id", "text", "positions") == [
        (1, "one\n\ntwo three", "mine"),
        (2, "", "mine"),
        (3, " s t u ", "mine"),
        (4, None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    check_against_brute_force(spark, [], 35)
