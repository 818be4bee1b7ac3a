"""Memoize an expensive per-word function across the chunks and tasks of a Python worker."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# New entries are appended as Arrow chunks to avoid copying the cache on every call.
_MAX_PARTS = 256


class WordCache:
    """A cache that calls `compute` only for uncached words and is cleared once it exceeds `capacity` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 48 << 20
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = self._nothing = self._computed(pa.array([], pa.string()))

    def _computed(self, words: pa.Array) -> pa.Table:
        return pa.table(
            {"word": words.cast(pa.string()), "value": self._compute(words)}
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word. The words must be distinct."""
        if self._known.nbytes > self._capacity:
            self._known = self._nothing
        elif self._known["word"].num_chunks > _MAX_PARTS:
            self._known = self._known.combine_chunks()
        # Build the hash table on the requested words rather than the cached ones to keep it small.
        request_indices = pc.index_in(self._known["word"], words)
        hits = self._known["value"].filter(request_indices.is_valid()).combine_chunks()
        value_indices = np.full(len(words), -1)
        value_indices[request_indices.drop_null().to_numpy()] = np.arange(len(hits))

        is_miss = value_indices < 0
        new_entries = self._computed(words.filter(is_miss))
        value_indices[is_miss] = len(hits) + np.arange(len(new_entries))
        self._known = pa.concat_tables([self._known, new_entries])
        # Cached chunks are interleaved with freed buffers, which Arrow's memory pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([hits, *new_entries["value"].chunks]).take(
            value_indices
        )
