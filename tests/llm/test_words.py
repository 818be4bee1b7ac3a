import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabcompass.llm.arrays import sizes_to_offsets
from cabcompass.llm.corpus import dedup_by_id
from cabcompass.llm.memo import WordCache
from cabcompass.llm.minhash import Banding, compute_signatures
from cabcompass.llm.words import NOT_LETTERS_OR_DIGITS, Words
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import word_ngrams, words_of

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0\0", max_size=30), max_size=6
)


def decode_words(words: Words) -> list[list[str]]:
    return pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.codes)
    ).to_pylist()


@settings(max_examples=200)
@given(TEXTS)
def test_shingle_hashes_match_iff_words_match(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_words(words) == [words_of(text) for text in texts]
    expected = [ngram for text in texts for ngram in word_ngrams(words_of(text), 2)]
    hashes = words.shingles(2).hashes.tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_normalization_lowercases_and_strips_punctuation():
    words = Words.of(pa.array(["CC BY-NC 4.0, Éé!", "?!", None])).folded(
        NOT_LETTERS_OR_DIGITS
    )
    assert decode_words(words) == [["cc", "by", "nc", "4", "0", "éé"], [], []]


def test_minhash_match_counts_have_binomial_mean_and_variance():
    rng = np.random.default_rng(0)
    num_pairs = 2000
    num_hashes = 256
    union = rng.integers(1 << 64, size=(num_pairs, 50), dtype=np.uint64)
    left, right = (
        compute_signatures(sets.ravel(), sizes_to_offsets([45] * num_pairs), num_hashes)
        for sets in (union[:, :45], union[:, 5:])
    )
    match_counts = (left == right).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * num_hashes, rel=0.005)
    assert match_counts.var() == pytest.approx(0.8 * 0.2 * num_hashes, rel=0.15)


@pytest.mark.parametrize("similarity", [0.02, 0.2, 0.8, 1.0])
def test_banding_meets_target_collision_probability(similarity):
    assert (
        Banding.for_similarity(similarity, 1e-6, 256).collision_probability(similarity)
        >= 1 - 1e-6
    )


@pytest.mark.parametrize(("capacity", "computed"), [(1000, "a bb c"), (0, "a bb c a")])
def test_word_cache_avoids_recomputation_until_full(capacity, computed):
    seen = []

    def compute_lengths(words):
        seen.extend(words.to_pylist())
        return pa.compute.binary_length(words)

    cache = WordCache(compute_lengths, capacity)
    assert [
        cache(pa.array(words)).to_pylist() for words in (["a", "bb"], ["c", "a"])
    ] == [[1, 2], [1, 1]]
    assert seen == computed.split()


def test_dedup_by_id_drops_null_ids_and_duplicates(spark):
    rows = [
        (None, "x", 0),
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
    ]
    docs = make_df(spark, "doc_id int, text string, row int", rows)
    assert collect_sorted_rows(dedup_by_id(docs)) == [(1, "b", 2), (2, None, 4)]
