"""Deficit round-robin scheduling of token queues, based on Shreedhar and Varghese (1995).

In each cycle, every queue in turn adds its quantum to its deficit, emits as many whole tokens as the
deficit allows, and carries over the remainder. The quanta of the non-empty queues sum to one window,
so every output window matches the target proportions to within a token or two per queue.

Quanta change only when a queue is exhausted. In between, a queue's credit (tokens emitted plus its
deficit) grows linearly. Any task can therefore resume the schedule at any cycle with exactly the
deficits that a single sequential pass would have produced.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cabcompass.llm.arrays import parent_indices, concat_ranges, run_start_mask

# Credit uses fixed-point arithmetic so that all tasks round identically.
CREDIT_PER_TOKEN = 1 << 16


class TokenSpans(NamedTuple):
    """Spans of `length` tokens from `start` in document `owner`, placed at `position` in the output."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


def compute_quanta(weights: np.ndarray, window: int) -> np.ndarray:
    """Split one window's credit in proportion to `weights`. Every positive weight gets a quantum of at least 1."""
    return np.maximum(
        np.rint(weights / weights.sum() * window * CREDIT_PER_TOKEN), weights > 0
    ).astype(np.int64)


class DeficitRoundRobin:
    """A schedule that fills windows of `window` tokens from queues of `sizes` tokens with positive `weights`."""

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        self.window = window
        self._sizes = np.array(sizes, dtype=np.int64)
        phases = []
        cycle = 0
        credit = np.zeros_like(self._sizes)
        while (active := credit < self._sizes * CREDIT_PER_TOKEN).any():
            quantum = compute_quanta(np.where(active, weights, 0), window)
            phases.append((cycle, credit, quantum))
            phase_cycles = int(
                (
                    -(
                        (credit - self._sizes * CREDIT_PER_TOKEN)[active]
                        // quantum[active]
                    )
                ).min()
            )
            cycle = cycle + phase_cycles
            credit = credit + phase_cycles * quantum
        phases.append((cycle, credit, np.zeros_like(credit)))
        self._first_cycles, self._credits, self._quanta = map(np.array, zip(*phases))

    def _sent_before(self, queues: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue emits before the given cycle. Its remaining credit is its deficit."""
        phase = np.searchsorted(self._first_cycles, cycles, side="right") - 1
        credit = (
            self._credits[phase, queues]
            + (cycles - self._first_cycles[phase]) * self._quanta[phase, queues]
        )
        return np.minimum(credit // CREDIT_PER_TOKEN, self._sizes[queues])

    def _cycle_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cycle in which each queue emits the token at the given offset."""
        required = (offsets + 1) * CREDIT_PER_TOKEN
        phase = sum(credits[queues] < required for credits in self._credits) - 1
        return (
            self._first_cycles[phase]
            + (required - self._credits[phase, queues] - 1)
            // self._quanta[phase, queues]
        )

    def _sending_cycles(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return parallel arrays of document indices and the cycles that may emit tokens from those documents."""
        first_cycle = self._cycle_of(queues, offsets)
        n_cycles = self._cycle_of(queues, offsets + lengths - 1) - first_cycle + 1
        counts = np.minimum(n_cycles, lengths)
        doc_idx = parent_indices(counts)
        cycles = concat_ranges(first_cycle, counts)
        # A low-weight queue accumulates credit for many cycles between tokens, so compute its cycles per token.
        is_sparse = (n_cycles > lengths)[doc_idx]
        cycles[is_sparse] = self._cycle_of(
            queues[doc_idx[is_sparse]], concat_ranges(offsets, counts)[is_sparse]
        )
        is_distinct = run_start_mask(doc_idx) | run_start_mask(cycles)
        return doc_idx[is_distinct], cycles[is_distinct]

    def _turns(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> TokenSpans:
        """Return the span of each document emitted in each turn of its queue."""
        doc_idx, cycles = self._sending_cycles(queues, offsets, lengths)
        doc_queues = queues[doc_idx]
        before = self._sent_before(doc_queues, cycles)
        after = self._sent_before(doc_queues, cycles + 1)
        turn_starts = sum(
            self._sent_before(queue, cycles + (queue < doc_queues))
            for queue in range(len(self._sizes))
        )
        start = np.maximum(before, offsets[doc_idx])
        end = np.minimum(after, (offsets + lengths)[doc_idx])
        return TokenSpans(
            doc_idx, start - offsets[doc_idx], end - start, turn_starts + start - before
        )

    def pieces(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> TokenSpans:
        """Split documents at turn and window boundaries, given their queue `offsets` and token `lengths`."""
        turns = self._turns(queues, offsets, lengths)
        ends = turns.position + turns.length
        first_window = turns.position // self.window
        counts = np.where(
            turns.length > 0, (ends - 1) // self.window - first_window + 1, 0
        )
        turn = parent_indices(counts)
        windows = concat_ranges(first_window, counts)
        start = np.maximum(turns.position[turn], windows * self.window)
        end = np.minimum(ends[turn], (windows + 1) * self.window)
        return TokenSpans(
            turns.owner[turn],
            turns.start[turn] + start - turns.position[turn],
            end - start,
            start,
        )
