import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabcompass.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from cabcompass.llm.segmentation import STRETCH_BYTES, Lattice, PieceTrie
from cabcompass.llm.vocabularies import PIECE_VOCABULARY, get_tokenizer_path
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import DOC_SCHEMA, documents, with_clashing_columns

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aab",
    b" ab",
    b"\xc3",
    b"\xa9",
    "é".encode(),
]
# Synthetic languages. The first two have identical letter frequencies, so only longer subword pieces distinguish them.
SYLLABLES = {
    "one": ["the", "ing", "on", "er"],
    "two": ["het", "gin", "no", "re"],
    "three": ["жа", "до", "港"],
}


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def random_language_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def fit(spark, rows):
    return fit_language_model(
        make_df(spark, "lang string, text string", rows),
        get_tokenizer_path(PIECE_VOCABULARY),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (language, random_language_text(rng, language, 60))
        for language in SYLLABLES
        for _ in range(20)
    ]
    return fit(
        spark, [*rows, rows[0], (None, "the"), ("none", None), ("digits", "12 34")]
    )


def test_lattice_sums_over_all_segmentations():
    words = ["a", "abaab", "baéab", "aaaaaab"]
    piece_probs = np.random.default_rng(1).dirichlet([1] * len(PIECES), 2).T
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    paths_by_word = [
        list(enumerate_segmentations(f" {word}".encode())) for word in words
    ]
    likelihoods = np.array(
        [
            sum(piece_probs[path].prod(axis=0) for path in paths)
            for paths in paths_by_word
        ]
    )
    assert lattice.log_likelihoods(
        np.log(piece_probs)[lattice.pieces]
    ) == pytest.approx(np.log(likelihoods))

    expected = Counter()
    for paths, likelihood in zip(paths_by_word, likelihoods[:, 0]):
        for path in paths:
            for piece_id in path:
                expected[piece_id] += piece_probs[path, 0].prod() / likelihood
    actual = np.bincount(
        lattice.pieces,
        lattice.edge_probabilities(np.log(piece_probs)[lattice.pieces, 0]),
    )
    assert actual == pytest.approx(
        [expected[piece_id] for piece_id in range(len(PIECES))]
    )


def test_lattice_scores_every_byte_of_very_long_word():
    lattice = Lattice(
        PieceTrie([b" ", b"b"]), pa.array(["b" * (9 * STRETCH_BYTES + 5), "b"])
    )
    assert lattice.log_likelihoods(np.full(len(lattice.pieces), -1.0)).tolist() == [
        -9 * STRETCH_BYTES - 6,
        -2,
    ]


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 40
    predictions = identify_languages(
        documents(
            spark,
            [random_language_text(rng, language, 6).upper() for language in languages],
        ),
        model,
    )
    assert [
        language
        for _, language in collect_sorted_rows(predictions, "doc_id", "lang_pred")
    ] == languages
    assert model.languages == sorted(SYLLABLES)
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)


def test_quotation_in_another_script_does_not_change_prediction(spark, model):
    text = f"{random_language_text(random.Random(4), 'one', 30)} {'港жадо ' * 8}"
    assert collect_sorted_rows(
        identify_languages(documents(spark, [text]), model), "lang_pred"
    ) == [("one",)]


def test_handles_empty_long_and_unknown_language_texts(spark, model):
    rng = random.Random(3)
    mixed_text = f"{random_language_text(rng, 'one', 20_000)} {random_language_text(rng, 'two', 300_000)}"
    texts = [
        None,
        "",
        " 12 ?! \u0301",
        mixed_text,
        "the" * 300_000,
        "কোনো শেখা ভাষা নয়",
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in predictions[:5]] == [("und", 0.0)] * 3 + [
        ("two", 1.0),
        ("one", 1.0),
    ]
    assert predictions[5][1] in SYLLABLES and predictions[5][2] < 0.01
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    rows = [
        (None, "theing on"),
        (1, "hetgin no"),
        (2, None),
        (3, "the the"),
        (3, "the the"),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOC_SCHEMA, rows), "score", "lang_pred", "row"
    )
    assert collect_sorted_rows(
        filter_by_language(docs, model, ["one"])
    ) == collect_sorted_rows(docs.filter("text LIKE 'the%'"))


def test_predicts_first_language_on_tie_and_undetermined_without_training_data(spark):
    docs = documents(spark, ["same"])
    predictions = identify_languages(docs, fit(spark, [("b", "same"), ("a", "same")]))
    # An unknown language has prior odds of 1 in 1,000 and can only generate the word as a loanword.
    unknown_odds = 0.001 * (0.01 * 2 / 3) / (0.99 + 0.01 * 2 / 3)
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [
        ("a", pytest.approx(0.5 / (1 + unknown_odds)))
    ]
    assert collect_sorted_rows(
        identify_languages(docs, fit(spark, [])), "lang_pred", "score"
    ) == [("und", 0.0)]
