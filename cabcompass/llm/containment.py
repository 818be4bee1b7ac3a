"""A MinHash index that finds short patterns inside long texts.

A pattern's Jaccard similarity to a long text that contains it is near zero, but its similarity to a window
of comparable size has a known lower bound. Patterns are therefore partitioned by size, as in Zhu et al.,
"LSH Ensemble: Internet-Scale Domain Search" (2016). Each partition scans a text with overlapping windows
of its own width, using LSH bands tuned to its minimum similarity.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cabcompass.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
)
from cabcompass.llm.minhash import Banding, compute_signatures
from cabcompass.llm.words import Shingles

_PREFILTER_BITS = 22
_MINIMA_PER_BATCH = 1 << 20


class Candidate(NamedTuple):
    """Patterns that share a band key with the window [`start`, `end`) of a text's shingles."""

    text: int
    start: int
    end: int
    patterns: np.ndarray


def _next_power_of_two(size: int) -> int:
    return 1 << (size - 1).bit_length()


class _SizePartition:
    """LSH index for patterns of at most `stride` shingles. Every occurrence fits in a window of two strides."""

    def __init__(
        self,
        stride: int,
        pattern_ids: list[int],
        shingle_sets: list[np.ndarray],
        banding: Banding,
    ):
        self.stride, self.banding = stride, banding
        signatures = compute_signatures(
            np.concatenate(shingle_sets),
            sizes_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
            banding.hashes,
        )
        keys = banding.keys(signatures).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = np.array(pattern_ids, dtype=np.int32)[order // banding.bands]

    def candidates(
        self, shingles: Shingles, indexed_prefix_sums: np.ndarray
    ) -> Iterator[Candidate]:
        window_counts = -(-np.diff(shingles.offsets) // self.stride)
        text_indices = parent_indices(window_counts)
        starts = shingles.offsets[text_indices] + self.stride * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        ends = np.minimum(starts + 2 * self.stride, shingles.offsets[text_indices + 1])
        # A MinHash collision requires a shared shingle, so skip windows with no indexed shingles.
        candidate_windows = np.flatnonzero(
            indexed_prefix_sums[ends] > indexed_prefix_sums[starts]
        )
        for batch_slice in slice_by_size(
            np.full(len(candidate_windows), self.banding.hashes), _MINIMA_PER_BATCH
        ):
            windows = candidate_windows[batch_slice]
            yield from self._collisions(
                shingles, text_indices[windows], starts[windows], ends[windows]
            )

    def _collisions(
        self,
        shingles: Shingles,
        text_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[Candidate]:
        sizes = ends - starts
        signatures = compute_signatures(
            shingles.hashes[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
            self.banding.hashes,
        )
        keys = self.banding.keys(signatures)
        match_starts = np.searchsorted(self._keys, keys)
        match_counts = np.searchsorted(self._keys, keys, side="right") - match_starts
        for window in np.flatnonzero(match_counts.any(axis=1)):
            text_offset = shingles.offsets[text_indices[window]]
            pattern_ids = np.unique(
                self._patterns[
                    concat_ranges(match_starts[window], match_counts[window])
                ]
            )
            yield Candidate(
                int(text_indices[window]),
                int(starts[window] - text_offset),
                int(ends[window] - text_offset),
                pattern_ids,
            )


class ContainmentIndex:
    """Retrieves candidate patterns whose containment in a text window may reach `threshold`.

    Containment is the fraction of a pattern's distinct shingles found in the window. The false negative
    rate is at most `miss_probability`. Increasing `num_hashes` makes the bands more selective and the
    index larger. A pattern without shingles is never retrieved.
    """

    def __init__(
        self,
        patterns: Shingles,
        threshold: float,
        miss_probability: float,
        num_hashes: int,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")
        self.sets = [
            np.unique(patterns.of(pattern_id))
            for pattern_id in range(len(patterns.offsets) - 1)
        ]
        self._known = np.unique(patterns.hashes)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
        self._sieve[self._known >> (64 - _PREFILTER_BITS)] = True

        patterns_by_size = defaultdict(list)
        for pattern_id, shingle_set in enumerate(self.sets):
            if len(shingle_set):
                stride = _next_power_of_two(len(patterns.of(pattern_id)))
                patterns_by_size[stride, _next_power_of_two(len(shingle_set))].append(
                    pattern_id
                )
        self.partitions = []
        for (stride, _), pattern_ids in patterns_by_size.items():
            shingle_sets = [self.sets[pattern_id] for pattern_id in pattern_ids]
            min_size = min(map(len, shingle_sets))
            min_similarity = (
                threshold * min_size / (2 * stride + (1 - threshold) * min_size)
            )
            banding = Banding.for_similarity(
                min_similarity, miss_probability, num_hashes
            )
            self.partitions.append(
                _SizePartition(stride, pattern_ids, shingle_sets, banding)
            )

    def candidates(self, shingles: Shingles) -> Iterator[Candidate]:
        is_indexed = self._sieve[shingles.hashes >> (64 - _PREFILTER_BITS)]
        prefiltered = shingles.hashes[is_indexed]
        is_indexed[np.flatnonzero(is_indexed)] = (
            self._known.take(np.searchsorted(self._known, prefiltered), mode="clip")
            == prefiltered
        )
        indexed_prefix_sums = sizes_to_offsets(is_indexed)
        for partition in self.partitions:
            yield from partition.candidates(shingles, indexed_prefix_sums)

    def containment(self, pattern_id: int, sorted_shingles: np.ndarray) -> float:
        """Return the exact fraction of a pattern's distinct shingles that occur in `sorted_shingles`."""
        pattern_shingles = self.sets[pattern_id]
        return np.count_nonzero(
            sorted_shingles.take(
                np.searchsorted(sorted_shingles, pattern_shingles), mode="clip"
            )
            == pattern_shingles
        ) / len(pattern_shingles)
