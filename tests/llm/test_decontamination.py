import random

import pyarrow as pa
import pytest
import regex

from cabcompass.llm.containment import ContainmentIndex
from cabcompass.llm.decontamination import (
    ContaminationConfig,
    contained_items,
    contamination_report,
    drop_contaminated,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    documents,
    apply_random_edits,
    random_text,
    word_ngrams,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(texts, items):
    def get_shingles(text):
        return set(
            word_ngrams(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()), 5)
        )

    item_shingles = [
        (item_id, shingles)
        for item_id, shingles in enumerate(map(get_shingles, items))
        if shingles
    ]
    doc_shingles = enumerate(map(get_shingles, texts))
    scores = (
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    )
    return [match for match in scores if match[2] >= 0.8]


@pytest.mark.parametrize("index_bytes", [1 << 30, 60_000])
def test_contained_items_match_brute_force_across_item_sizes(spark, index_bytes):
    rng = random.Random(0)
    items = [
        random_text(rng, length)
        for length in (5, 6, 9, 14, 20, 21, 37, 68, 69, 300)
        for _ in range(3)
    ]
    texts = [
        None,
        "",
        "too few words",
        "la " * 9,
        f"{random_text(rng, 80_000)} {items[0]}",
        random_text(rng, 500),
    ]
    for item in items:
        midpoint = item.index(" ", len(item) // 2)
        variants = [
            item,
            item.title().replace(" ", ",\n"),
            apply_random_edits(rng, item, 1),
            apply_random_edits(rng, item, 2),
            item[:midpoint],
        ]
        variants.append(f"{item[:midpoint]} {random_text(rng, 400)} {item[midpoint:]}")
        texts += [
            f"{random_text(rng, rng.randrange(200))} {variant} {random_text(rng, rng.randrange(3))}"
            for variant in variants
        ]
    items += [None, "", "too few words", "la " * 40, items[3]]
    benchmark = make_df(spark, ITEM_SCHEMA, enumerate(items))
    actual = contained_items(
        documents(spark, texts), benchmark, index_bytes=index_bytes
    )
    assert collect_sorted_rows(actual) == brute_force_contamination(texts, items)


def test_window_stride_and_banding_depend_on_item_size():
    rng = random.Random(1)
    index = ContainmentIndex(
        ContaminationConfig().shingles(
            pa.array([random_text(rng, 12), random_text(rng, 69)])
        ),
        0.8,
        1e-6,
        128,
    )
    small, large = index.partitions
    assert (small.stride, large.stride) == (
        8,
        128,
    ) and small.banding.bands < large.banding.bands


def test_report_and_drop_handle_nulls_duplicates_and_column_collisions(spark):
    item = random_text(random.Random(2), 20)
    benchmark = with_clashing_columns(
        make_df(spark, ITEM_SCHEMA, [(None, item), (1, item), (1, item)]), "doc_id"
    )
    rows = [(None, item), (1, item), (1, item), (2, None), (3, "clean"), (3, "clean")]
    docs = with_clashing_columns(
        make_df(spark, DOC_SCHEMA, rows),
        "item_id",
        "matches",
        "containment",
        "found_id",
    )
    contaminated = (True, 2, 1.0)
    clean = (False, 0, 0.0)
    expected = [
        (None, *contaminated),
        (1, *contaminated),
        (1, *contaminated),
        (2, *clean),
        (3, *clean),
        (3, *clean),
    ]
    assert collect_sorted_rows(contamination_report(docs, benchmark)) == expected
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.filter("doc_id > 1"))


def test_empty_tables_have_no_matches(spark):
    text = random_text(random.Random(3), 20)
    assert contained_items(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, text)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [text]), make_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
