"""Exact substring deduplication: remove passages that occur more than once in a corpus.

A *difference cover* is a set of residues whose differences take every value modulo a period. For
any two positions, some common offset smaller than the period therefore reaches a cover position in
both texts. So two equal windows always share an *anchor*: a shorter word n-gram that starts at a
cover position in each. Only anchors are hashed and shuffled for the whole corpus, and duplicate
anchors are then extended to the windows that contain them.
"""

import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    struct,
)

from cabcompass.functions.missing import named
from cabcompass.llm.arrays import (
    coverage_mask,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from cabcompass.llm.corpus import (
    Columns,
    batch_builder,
    map_chunks,
    dedup_by_id,
    valid_utf8_text,
)
from cabcompass.llm.words import Words
from cabcompass.scratch import Workspace

# Perfect difference sets keyed by period: every difference occurs once, so no cover is sparser.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}
# Shorter n-grams repeat by chance, and every match has to be extended to full windows.
_MIN_ANCHOR_WORDS = 10
_WORD_AND_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class AnchorScheme:
    """The sparsest anchor sampling in which any two equal windows of `window` words share an anchor."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, self.window - _MIN_ANCHOR_WORDS + 1)
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        """Return the anchor start offsets in the chunk. Texts shorter than a window have no anchors."""
        counts = np.where(
            words.counts >= self.window, words.counts - self.anchor_words + 1, 0
        )
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return concat_ranges(words.offsets[:-1], counts)[
            in_cover[concat_ranges(np.zeros_like(counts), counts) % self.period]
        ]

    def windows_around(self, words: Words, anchors: pa.ListArray) -> np.ndarray:
        """Return the start offsets in the chunk of all windows that contain one of their text's `anchors`."""
        doc_idx = parent_indices(anchors.value_lengths().to_numpy())
        anchor_starts = words.offsets[doc_idx] + anchors.flatten().to_numpy()
        first = np.maximum(anchor_starts - self.period + 1, words.offsets[doc_idx])
        last = np.minimum(anchor_starts, words.offsets[doc_idx + 1] - self.window)
        return np.flatnonzero(coverage_mask(first, last + 1, len(words.codes)))


def _hash_ngrams(
    ids: pa.Array, words: Words, starts: np.ndarray, length: int
) -> Columns:
    """Return each n-gram's `doc_id`, `position`, `seen_twice` flag and 96-bit hash, split into `key` and `check`.

    An n-gram that repeats within the chunk is already a known duplicate. One occurrence keeps its key
    so that other chunks can match it, and the rest are salted to avoid hot keys in the shuffle.
    """
    key = words.run_hashes(starts, length)
    check = (words.run_hashes(starts, length, 1) >> 32).astype(np.uint32)
    order = np.argsort(key, kind="stable")
    dup_ranks = np.flatnonzero(
        ~(run_start_mask(key[order]) | run_start_mask(check[order]))
    )
    seen_twice = np.zeros(len(starts), dtype=bool)
    seen_twice[order[dup_ranks]] = seen_twice[order[dup_ranks - 1]] = True

    doc_idx = np.searchsorted(words.offsets, starts, side="right") - 1
    doc_id = ids.to_numpy().astype(np.int64)[doc_idx]
    position = starts - words.offsets[doc_idx]
    dup_idx = order[dup_ranks]
    key[dup_idx] = mix64(
        mix64(key[dup_idx] + doc_id[dup_idx].view(np.uint64))
        + position[dup_idx].view(np.uint64)
    )
    return (
        doc_id,
        position.astype(np.int32),
        seen_twice,
        key.view(np.int64),
        check.view(np.int32),
    )


_OCCURRENCE_SCHEMA = (
    "doc_id bigint, position int, seen_twice boolean, key bigint, check int"
)


def _find_repeated_positions(occurrences: DataFrame, *key_cols: str) -> DataFrame:
    """Return the `positions` in each document of the n-grams that occur more than once."""
    with_counts = occurrences.withColumn(
        "times", count("*").over(Window.partitionBy(*key_cols))
    )
    repeated = with_counts.filter(col("seen_twice") | (col("times") > 1))
    return repeated.groupBy("doc_id").agg(collect_list("position").alias("positions"))


def find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the starting word `positions` of the repeated windows for each `doc_id`. Ids must be unique."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select("doc_id", "text")
    scheme = AnchorScheme(window)

    def hash_anchors(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"])
        return _hash_ngrams(
            chunk["doc_id"], words, scheme.anchors(words), scheme.anchor_words
        )

    def hash_windows(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(chunk["text"])
        return _hash_ngrams(
            chunk["doc_id"],
            words,
            scheme.windows_around(words, chunk["positions"]),
            window,
        )

    with Workspace(docs.sparkSession, "substrings") as workspace:
        # An anchor hash collision only adds candidate windows to check, so `key` alone is enough here.
        repeated_anchors = workspace.stage(
            _find_repeated_positions(
                map_chunks(docs, hash_anchors, _OCCURRENCE_SCHEMA), "key"
            )
        )
        candidates = workspace.stage(docs.join(repeated_anchors, "doc_id"))
        return workspace.keep(
            _find_repeated_positions(
                map_chunks(candidates, hash_windows, _OCCURRENCE_SCHEMA), "key", "check"
            )
        )


def _remove_windows(
    text: bytes | None, positions: np.ndarray | None, window: int
) -> tuple[bytes | None, int, int]:
    """Return the text without the given windows, its original word count, and the number of words removed."""
    if positions is None:
        return text, len((text or b"").split()), 0
    words = _WORD_AND_WHITESPACE_PATTERN.findall(text)
    removed = coverage_mask(positions, positions + window, len(words))
    return (
        b"".join(compress(words, (~removed).tolist())).rstrip(),
        len(words),
        int(removed.sum()),
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a repeated window, and add the `n_words` and `n_removed` columns.

    A window is `window` consecutive words, split on ASCII whitespace and compared without normalization.
    It is repeated if it occurs anywhere else in the input, including the same text; all occurrences are
    removed. Remaining words keep their trailing whitespace, and texts with no repeats, including nulls,
    are unchanged. Null and duplicate ids are handled as in `dedup_by_id`. Other input columns are
    preserved unless an output column has the same name.
    """
    docs = dedup_by_id(docs)
    schema = "text string, n_words bigint, n_removed bigint"
    to_batch = batch_builder(schema)

    @arrow_udf(schema)
    def clean_texts(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = zip(
            texts.cast(pa.binary()).to_pylist(), starts.to_numpy(zero_copy_only=False)
        )
        return to_batch(
            zip(*(_remove_windows(text, positions, window) for text, positions in rows))
        ).to_struct_array()

    passthrough_cols = docs.drop("text", "n_words", "n_removed").columns
    packed = docs.select(
        "doc_id", "text", struct(*map(named, passthrough_cols)).alias("others")
    )
    with_positions = packed.join(find_repeated_windows(docs, window), "doc_id", "left")
    cleaned = with_positions.select(
        "others.*", inline(array(clean_texts(valid_utf8_text(), "positions")))
    )
    return cleaned.select(
        *map(named, docs.drop("n_words", "n_removed").columns), "n_words", "n_removed"
    )
