import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabcompass.llm.bayesian_pruning import BayesianPruner, posterior
from cabcompass.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from cabcompass.llm.tiles import find_min_neighbours, assign_tiles, find_shared_buckets
from cabcompass.scratch import Workspace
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


def brute_force_near_duplicates(texts, threshold=0.8, shingle_size=5):
    shingles = [
        set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in map(words_of, texts)
    ]
    class_ids, link_counts = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            link_counts.update((a, b))
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = (
                [min_id if class_id == max_id else class_id for class_id in class_ids]
                if min_id < max_id
                else class_ids
            )
    return [
        (doc_id, class_ids[doc_id], link_counts[doc_id]) for doc_id in range(len(texts))
    ]


def test_classes_and_link_counts_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    base_text = random_text(rng, 120)
    long_text = random_text(rng, 60_000)
    passage = random_text(rng, 80)
    short_text = random_text(rng, 12)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(90)]
        + [base_text] * 70
        + edit_chain
    )
    texts += [f"{passage} {random_text(rng, rng.randrange(40))}" for _ in range(30)]
    texts += [
        short_text,
        f"{short_text} at threshold",
        f"just below it {short_text}",
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts += [f"{long_text[:200_000]} {random_text(rng, 30_000)}"]
    texts += [None, None, "", " \n", "a b", "a\tb ", "A b", "x " * 9, "x " * 50]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        jaccard_join(documents(spark, texts), block_size=16)
    ) == brute_force_near_duplicates(texts)


def test_dedup_keeps_one_document_per_class_with_large_clusters(spark):
    rng = random.Random(4)
    base_texts = [random_text(rng, 150), random_text(rng, 90)]
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(7))
        for base_text in base_texts
        for _ in range(80)
    ]
    rng.shuffle(texts)
    deduplicated = drop_near_duplicates(documents(spark, texts), block_size=8)
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (doc_id,)
        for doc_id, class_id, _ in brute_force_near_duplicates(texts)
        if doc_id == class_id
    ]


def test_threshold_and_shingle_size_are_configurable(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcd", k=12)) for _ in range(60)]
    actual = jaccard_join(
        documents(spark, texts), SimilarityConfig(threshold=0.6, shingle_words=2)
    )
    assert collect_sorted_rows(actual) == brute_force_near_duplicates(texts, 0.6, 2)


def test_dedup_keeps_one_document_per_class_and_preserves_columns(spark):
    text = random_text(random.Random(2), 50)
    rows = [
        (7, text),
        (-3, f"{text} more"),
        (-3, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = with_clashing_columns(
        make_df(spark, DOC_SCHEMA, rows),
        "class_id",
        "tile",
        "signature",
        "count",
        "row",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "class_id") == [
        (-3, "mine"),
        (8, "mine"),
        (9, "mine"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_no_links(spark, texts):
    assert collect_sorted_rows(
        jaccard_join(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


@pytest.mark.parametrize("core", [0, 190])
def test_skewed_bucket_splits_into_tiles_covering_each_non_core_pair_once(spark, core):
    rows = [
        (bucket, doc_id, 10) for bucket in range(5) for doc_id in range(bucket, 200)
    ]
    with Workspace(spark, "test") as workspace:
        members = find_shared_buckets(
            make_df(spark, "bucket bigint, doc_id bigint, n_words bigint", rows)
        )
        min_neighbours = find_min_neighbours(members).withColumn(
            "in_core", col("doc_id") < core
        )
        assignments = assign_tiles(members, min_neighbours, 20, workspace).collect()
    tiles = {
        tile: [row for row in assignments if row.tile == tile]
        for tile in {row.tile for row in assignments}
    }
    pair_counts = Counter(
        frozenset((a.doc_id, b.doc_id))
        for tile_rows in tiles.values()
        for a, b in combinations(tile_rows, 2)
        if a.side == -b.side
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(200), 2) if max(pair) >= core
    )
    assert max(map(len, tiles.values())) <= 80


def test_posterior_matches_beta_tail_probability():
    rates = np.linspace(0, 1, 400_001)
    density = rates**24 * (1 - rates) ** 8
    assert posterior(32, 0.8)[24] == pytest.approx(
        density[rates >= 0.8 + 0.2 / 256].sum() / density.sum(), abs=1e-4
    )


@pytest.mark.parametrize(("similarity", "survivors"), [(0.8, 5000), (0.5, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, survivors
):
    rng = np.random.default_rng(3)
    signatures = rng.integers(256, size=(5001, 256), dtype=np.uint8)
    signatures = np.where(
        rng.random(signatures.shape) < similarity, signatures[0], signatures
    )
    left, _ = BayesianPruner(0.8, 1e-6, 256).survivors(
        signatures, np.zeros(5000, dtype=int), np.arange(1, 5001)
    )
    assert len(left) == survivors
