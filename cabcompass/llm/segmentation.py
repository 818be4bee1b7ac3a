"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabcompass.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

# Longer words, as in scripts without spaces, are split into blocks of this many bytes.
STRETCH_BYTES = 256
_STOP = 256


class PieceTrie:
    """A byte trie stored as a transition table. Node 0 is the root; a child value of 0 means no transition."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        self._children = np.zeros(
            (len(prefixes), _STOP + 1), dtype=np.min_scalar_type(len(prefixes))
        )
        for prefix in prefixes[1:]:
            self._children[node_by_prefix[prefix[:-1]], prefix[-1]] = node_by_prefix[
                prefix
            ]
        self._piece_at = np.full(len(prefixes), -1, dtype=np.int32)
        self._piece_at[[node_by_prefix[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def occurrences(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every match in `symbols`, which must end with `_STOP`."""
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), dtype=np.int64)
        matches = []
        while len(starts):
            length = len(matches) + 1
            nodes = self._children[nodes, symbols[starts + length - 1]]
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            matches.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    piece_ids[is_terminal],
                )
            )
        return tuple(np.concatenate(column) for column in zip(*matches))


class Lattice:
    """The segmentation lattice of one or more words, each prefixed with a space.

    Nodes are byte boundaries and edges are pieces. Traversal is vectorized across words, one byte per step.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        sizes = pc.binary_length(words).to_numpy() + 1
        n_blocks = -(-sizes // STRETCH_BYTES)
        self._first_stretch = sizes_to_offsets(n_blocks)[:-1]
        self._word_of_stretch = parent_indices(n_blocks)
        block_offsets = STRETCH_BYTES * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        lengths = np.minimum(
            sizes[self._word_of_stretch] - block_offsets, STRETCH_BYTES
        )
        self._first_nodes = sizes_to_offsets(lengths + 1)[:-1]
        self._last_nodes = self._first_nodes + lengths
        self._stretch_of_node = parent_indices(lengths + 1)

        symbols = np.full(len(self._stretch_of_node), _STOP, dtype=np.uint16)
        word_bytes = b" " + b" ".join(
            words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        symbols[concat_ranges(self._first_nodes, lengths)] = np.frombuffer(
            word_bytes, dtype=np.uint8
        )
        self._starts, self._ends, self.pieces = trie.occurrences(symbols)

    @property
    def word_of_edge(self) -> np.ndarray:
        return self._word_of_stretch[self._stretch_of_node[self._starts]]

    def _path_sums(
        self,
        weights: np.ndarray,
        origins: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each node from its block's origin."""
        steps = np.abs(heads - origins[self._stretch_of_node[heads]])
        order = np.argsort(steps * len(self._stretch_of_node) + heads)
        sums = np.zeros((len(self._stretch_of_node), *weights.shape[1:]))
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(steps[order])), len(order)]
        ):
            edges = order[start:end]
            group_starts = np.flatnonzero(run_start_mask(heads[edges]))
            sums[heads[edges[group_starts]]] = np.logaddexp.reduceat(
                sums[tails[edges]] + weights[edges], group_starts
            )
        return sums

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Compute each word's marginal log-likelihood from edge log-probabilities (forward algorithm)."""
        forward = self._path_sums(weights, self._first_nodes, self._starts, self._ends)
        return np.add.reduceat(forward[self._last_nodes], self._first_stretch)

    def edge_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Compute the posterior probability that each edge is in its word's segmentation (forward-backward algorithm)."""
        forward = self._path_sums(weights, self._first_nodes, self._starts, self._ends)
        backward = self._path_sums(weights, self._last_nodes, self._ends, self._starts)
        log_normalizer = forward[self._last_nodes][self._stretch_of_node[self._starts]]
        return np.exp(
            forward[self._starts] + weights + backward[self._ends] - log_normalizer
        )
