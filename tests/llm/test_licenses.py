import random

import pytest

from cabcompass.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from cabcompass.llm.licenses import scan_licenses
from tests.builders import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    documents,
    apply_random_edits,
    random_text,
    word_ngrams,
    with_clashing_columns,
)


def test_distinguishes_similar_licenses_at_any_offset(spark):
    rng = random.Random(0)
    templates = [template for template in COMMON_LICENSES for _ in range(6)]
    texts = [
        f"{random_text(rng, rng.randrange(150))}\n{template.text}.\n{random_text(rng, rng.randrange(9))}"
        for template in templates
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses", "restricted"
    )
    assert actual == [
        (doc_id, [template.license], template.restricted)
        for doc_id, template in enumerate(templates)
    ]


def test_altered_notices_match_brute_force(spark):
    rng = random.Random(1)
    templates = [
        LicenseTemplate(f"made-up-{length}", False, random_text(rng, length))
        for length in (3, 17, 35, 66, 400)
    ]
    cases = [
        (
            template,
            apply_random_edits(
                rng, template.text, rng.randint(0, len(template.text) // 50)
            ),
        )
        for template in templates * 40
    ]
    texts = [
        f"{random_text(rng, rng.randrange(900))} {notice} {random_text(rng, 20)}"
        for _, notice in cases
    ]

    def get_expected_notices(template, text):
        template_shingles = set(word_ngrams(template.text.split(), 3))
        containment = len(template_shingles & set(word_ngrams(text.split(), 3))) / len(
            template_shingles
        )
        return [(template.license, containment)] if containment >= 0.8 else []

    actual = collect_sorted_rows(
        scan_licenses(documents(spark, texts), templates), "doc_id", "notices"
    )
    notices = [
        [(notice.license, notice.containment) for notice in doc_notices]
        for _, doc_notices in actual
    ]
    assert notices == [
        get_expected_notices(template, text)
        for (template, _), text in zip(cases, texts)
    ]
    assert [] in notices


def test_locates_multiple_notices_in_long_text(spark):
    text = f"# RELEASED under the\n# MIT license {random_text(random.Random(2), 400_000)} (c) All rights reserved."
    [row] = scan_licenses(documents(spark, [text])).collect()
    assert [(notice.first_word, notice.n_words) for notice in row.notices] == [
        (1, 4),
        (400_006, 3),
    ]
    assert row.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"] and row.restricted


def test_scan_preserves_null_and_duplicate_rows_without_shuffle(spark):
    rows = [
        (None, "CC BY 4.0"),
        (1, None),
        (1, None),
        (2, ""),
        (3, "rights reserved for all"),
    ]
    scanned = scan_licenses(
        with_clashing_columns(make_df(spark, DOC_SCHEMA, rows), "notices", "Licenses")
    )
    assert scanned.columns == [
        "doc_id",
        "text",
        "odd.name",
        "notices",
        "licenses",
        "restricted",
    ]
    assert collect_sorted_rows(scanned, "doc_id", "licenses") == [
        (None, ["CC-BY-4.0"]),
        (1, []),
        (1, []),
        (2, []),
        (3, []),
    ]
    assert "Exchange" not in get_physical_plan(scanned)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("MIT", False, "MIT License")]
        )
