import random
from collections import Counter

from pyspark.sql.functions import col, pmod, xxhash64

from cabcompass.llm.decision_lists import learn_decision_list
from cabcompass.llm.quality import apply_quality_rules, learn_quality_rules
from cabcompass.llm.text_statistics import with_text_counts
from tests.builders import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    documents,
    random_text,
    word_ngrams,
    with_clashing_columns,
    words_of,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def brute_force_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_counts = Counter(word_ngrams(words, 3))
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 3))
        if ngram_counts[ngram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "a b",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "🚕",
        "#",
        "<>",
        "\xa0",
        "\x85",
    ]
    texts = [
        None,
        "",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        random_text(rng, 30_000) * 2,
        "x " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    doc_stats = with_text_counts(documents(spark, texts))
    actual = collect_sorted_rows(
        doc_stats,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (doc_id, *brute_force_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = random.Random(1)

    def make_examples(num_rows, noise_rate):
        points = [
            (rng.random(), rng.uniform(-1, 1), rng.choice([None, rng.random()]))
            for _ in range(num_rows)
        ]
        rows = [
            (
                x,
                y,
                z,
                (x > 0.8 or (x <= 0.3 and y <= -0.2)) != (rng.random() < noise_rate),
            )
            for x, y, z in points
        ]
        return make_df(spark, "x double, y double, useless double, bad boolean", rows)

    features = {name: col(name) for name in ("x", "y", "useless")}
    model = learn_decision_list(
        make_examples(4000, 0.05), features, col("bad"), pmod(xxhash64("x"), 3) == 0
    )
    predicted = model.first_match(features).isNotNull()
    assert make_examples(2000, 0).filter(predicted != col("bad")).count() < 80
    assert len(model.rules) <= 4
    assert any(
        {"x", "y"} == {condition.feature for condition in rule.conditions}
        for rule in model.rules
    )


def test_learned_rules_reject_only_low_quality_text_missed_by_base_rules(spark):
    rng = random.Random(2)
    texts = [
        random_text(rng, rng.randint(60, 90)).replace(
            " ", "## " if doc_id % 4 == 0 else " "
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (0, 1),
        (0, 0),
        (None, 0),
        (250, None),
        (999, 0),
    ]
    doc_stats = with_text_counts(make_df(spark, DOC_SCHEMA, enumerate(texts)))
    actual = apply_quality_rules(
        doc_stats, learn_quality_rules(doc_stats, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert collect_sorted_rows(actual, "doc_id", "base_failed", "kept") == [
        (doc_id, False, doc_id % 4 > 0) for doc_id in range(300)
    ]
    assert not [
        operator
        for operator in ("Python", "Arrow", "Exchange")
        if operator in get_physical_plan(actual)
    ]


def test_applies_only_base_rules_without_labels(spark):
    rng = random.Random(3)
    at_threshold, over_threshold = (
        f"{random_text(rng, 100 - repeats)} {'x ' * repeats}" for repeats in (50, 51)
    )
    rows = [
        (None, at_threshold),
        (1, over_threshold),
        (2, random_text(rng, 49)),
        (3, random_text(rng, 50)),
        (4, None),
        (4, None),
    ]
    doc_stats = with_text_counts(
        with_clashing_columns(
            make_df(spark, DOC_SCHEMA, rows), "n_words", "kept", "quality"
        )
    )
    actual = apply_quality_rules(
        doc_stats, learn_quality_rules(doc_stats, make_df(spark, LABEL_SCHEMA, []))
    )
    assert [
        row[1:] for row in collect_sorted_rows(actual, "doc_id", "kept", "quality")
    ] == [(is_kept, "mine") for is_kept in (True, False, False, True, False, False)]


def test_empty_input_returns_no_rows(spark):
    doc_stats = with_text_counts(documents(spark, []))
    assert apply_quality_rules(
        doc_stats,
        learn_quality_rules(doc_stats, make_df(spark, LABEL_SCHEMA, [(1, 0)])),
    ).isEmpty()
