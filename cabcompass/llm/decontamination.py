"""Detect and remove documents that contain test items from a benchmark (`item_id`, `text`)."""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, octet_length, pmod, xxhash64

from cabcompass.llm.containment import ContainmentIndex
from cabcompass.llm.corpus import Columns, valid_utf8_text, with_text_columns
from cabcompass.llm.words import NOT_LETTERS_OR_DIGITS, Shingles, Words
from cabcompass.scratch import stage

_NUM_HASHES = 128
# Rough upper bound on index size per item: its band keys, plus two hashes for every two bytes of text.
_INDEX_BYTES_PER_ITEM = 12 * _NUM_HASHES
_INDEX_BYTES_PER_BYTE = 8


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching documents against benchmark items.

    A document matches if it contains at least a `threshold` fraction of an item's `shingle_words`-word shingles.
    Words are lowercased alphanumeric sequences, so formatting and punctuation do not affect matching.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def shingles(self, texts: pa.Array) -> Shingles:
        return (
            Words.of(texts).folded(NOT_LETTERS_OR_DIGITS).shingles(self.shingle_words)
        )


def _find_matches(
    docs: DataFrame, items: pa.Table, config: ContaminationConfig
) -> DataFrame:
    """Match documents against a broadcast index of one block of benchmark items."""
    patterns = config.shingles(items["text"].combine_chunks())
    index = ContainmentIndex(
        patterns, config.threshold, config.miss_probability, _NUM_HASHES
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].to_pylist())
    )

    def match_texts(texts: pa.Array) -> Columns:
        (index, item_ids), shingles = broadcast_index.value, config.shingles(texts)
        candidates_by_text = defaultdict(set)
        for candidate in index.candidates(shingles):
            candidates_by_text[candidate.text].update(candidate.patterns.tolist())
        matches = [[] for _ in range(len(texts))]
        for text_index, pattern_ids in candidates_by_text.items():
            shingle_set = np.unique(shingles.of(text_index))
            scores = (
                (item_ids[pattern_id], index.containment(pattern_id, shingle_set))
                for pattern_id in pattern_ids
            )
            matches[text_index] = [
                (item_id, score)
                for item_id, score in scores
                if score >= config.threshold
            ]
        return (matches,)

    docs_with_matches = with_text_columns(
        docs, match_texts, "matches array<struct<item_id bigint, containment double>>"
    )
    return docs_with_matches.select("doc_id", inline("matches"))


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    index_bytes: int = 128 << 20,
) -> DataFrame:
    """Return one row per matching (`doc_id`, `item_id`) pair, with the exact `containment` over the full text.

    Texts and items that are null or shorter than a shingle never match. Rows with the same id, including
    null, are grouped and report their maximum containment. Other columns are ignored.

    The corpus is not shuffled. The benchmark is split into blocks with an estimated index size of at most
    about `index_bytes`, and each block is broadcast for one scan of the corpus.
    """
    docs, items = (
        docs.select("doc_id", "text"),
        benchmark.select("item_id", valid_utf8_text()).distinct(),
    )
    estimated_bytes = F.sum(
        octet_length("text").cast("bigint") * _INDEX_BYTES_PER_BYTE
        + _INDEX_BYTES_PER_ITEM
    )
    num_blocks = max(
        1, math.ceil((items.agg(estimated_bytes).first()[0] or 0) / index_bytes)
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_matches = [
        _find_matches(docs, items.filter(block_id == i).toArrow(), config)
        for i in range(num_blocks)
    ]
    pairs = reduce(DataFrame.unionByName, block_matches).groupBy("doc_id", "item_id")
    return stage(
        pairs.agg(F.max("containment").alias("containment")), "contained-items"
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count `n_items` and maximum `containment` (0 if none)."""
    matches = contained_items(docs, benchmark, config).groupBy(
        col("doc_id").alias("found_id")
    )
    matches = matches.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    joined = docs.select("doc_id").join(
        matches, col("doc_id").eqNullSafe(col("found_id")), "left"
    )
    report = joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "containment",
    )
    return report.fillna(0, ["n_items", "containment"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows whose `doc_id` has a match in `contained_items`, preserving all columns."""
    contaminated_ids = contained_items(docs, benchmark, config).select("doc_id")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
