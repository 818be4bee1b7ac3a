"""MinHash signatures and LSH banding. Two sets share a MinHash value with probability equal to their Jaccard similarity."""

import math
from dataclasses import dataclass

import numpy as np

from cabcompass.llm.arrays import mix64


def _odd_constants(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a signature of `num_hashes` values per list of 64-bit hashes. `offsets` must delimit non-empty lists."""
    values = (hashes >> 32).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    signatures = np.empty((num_hashes, len(offsets) - 1), dtype=np.uint32)
    for multiplier, row in zip(
        _odd_constants(num_hashes).astype(np.uint32), signatures
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[:-1], out=row
        )
    return signatures.T


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two signatures collide if all `rows` values match in at least one of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_probability: float, max_hashes: int
    ) -> "Banding":
        """Return the most selective banding whose false negative rate at `similarity` is at most `miss_probability`.

        Uses at most `max_hashes` hashes, unless even single-row bands require more.
        """
        if not (0 < similarity <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "the similarity must lie in (0, 1] and the probability of a miss in (0, 1)"
            )

        def with_rows(rows: int) -> "Banding":
            min_bands = (
                math.log(miss_probability) / math.log1p(-(similarity**rows))
                if similarity < 1
                else 1
            )
            return cls(math.ceil(min_bands), rows)

        rows = 1
        while with_rows(rows + 1).hashes <= max_hashes:
            rows += 1
        return with_rows(rows)

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per signature and band. The same values hash differently in each band."""
        weighted = signatures[:, : self.hashes] * _odd_constants(self.hashes)
        return mix64(
            weighted.reshape(len(signatures), self.bands, self.rows).sum(axis=2)
        )
