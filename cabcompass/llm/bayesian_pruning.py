"""Early pruning of MinHash candidate pairs that are unlikely to reach the similarity threshold.

Implements BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), on signatures truncated to one byte per hash.
"""

import math

import numpy as np

VALUES_PER_STEP = 32
_RANDOM_COLLISION_PROBABILITY = 1 / 256


def truncate_signatures(signatures: np.ndarray) -> np.ndarray:
    """Truncate each hash to eight uniformly distributed low bits, skipping the lowest bit, which is always set."""
    return np.ascontiguousarray((signatures >> 1).astype(np.uint8))


def posterior(num_compared: int, threshold: float) -> np.ndarray:
    """Return the probability that a pair reaches the threshold, for each match count from 0 to `num_compared`.

    With a uniform prior, the match rate follows a beta distribution, whose tail is a binomial sum.
    """
    match_rate = threshold + (1 - threshold) * _RANDOM_COLLISION_PROBABILITY
    trials = num_compared + 1
    return np.cumsum(
        [
            math.comb(trials, k) * match_rate**k * (1 - match_rate) ** (trials - k)
            for k in range(trials)
        ]
    )


class BayesianPruner:
    """Compares signatures of `num_hashes` values in steps, pruning a pair once its posterior is below `tolerance`."""

    def __init__(self, threshold: float, tolerance: float, num_hashes: int):
        self.fewest_agreements = {
            num_compared: min(
                num_compared,
                int(np.searchsorted(posterior(num_compared, threshold), tolerance)),
            )
            for num_compared in range(VALUES_PER_STEP, num_hashes + 1, VALUES_PER_STEP)
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `left` and `right` row indices of the candidate pairs that pass every pruning step."""
        match_counts = np.zeros(len(left), dtype=np.int64)
        for num_compared, min_matches in self.fewest_agreements.items():
            hashes = signatures[:, num_compared - VALUES_PER_STEP : num_compared]
            match_counts += np.count_nonzero(hashes[left] == hashes[right], axis=1)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right
