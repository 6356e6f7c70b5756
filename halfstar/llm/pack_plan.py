"""Plan sequence packing from a length histogram (Krell et al., 2021).

The planner enumerates all combinations of up to three lengths that fill a sequence exactly, then
uses non-negative least squares to find the repeat counts that best reproduce the histogram. The
counts are rounded and the remaining pieces are packed greedily, splitting any that do not fit.
The plan is run-length encoded, so its size is nearly independent of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

MAX_PASSES = 20
DESCENT_STEPS = 100
# A combination whose total weighted residual is below this would be lost to rounding.
TOLERANCE = 0.25
# Never split a piece to fill a gap smaller than this fraction of the window. This bounds padding.
MIN_SPLIT_FRACTION = 1 / 128


class SlotAllocation(NamedTuple):
    """Slots for ``count`` equal-length pieces, ``per_sequence`` in each of a range of sequences.

    Each slot holds ``take`` token ids of its piece, starting after the first ``skip``.
    """

    length: int
    first_rank: int
    count: int
    skip: int
    take: int
    first_sequence: int
    first_offset: int
    per_sequence: int

    @property
    def end(self) -> int:
        """The exclusive end index of the sequence range."""
        return self.first_sequence + self.count // self.per_sequence


def plan_packing(histogram: np.ndarray) -> list[SlotAllocation]:
    """Allocate slots for exactly ``histogram[n]`` pieces of each length n.

    The last index of the histogram is the window size.
    """
    allocator = _SlotAllocator(histogram)
    combinations, repeats = solve_repeat_counts(histogram, find_exact_fits(histogram))
    for index in np.argsort(-repeats, kind="stable"):
        allocator.repeat(
            [n for n in combinations[index].tolist() if n], round(repeats[index])
        )
    allocator.pack_residuals()
    return allocator.slots


def find_exact_fits(histogram: np.ndarray) -> list[np.ndarray]:
    """Return descending triples of observed lengths that sum to the window size.

    Triples are grouped by their longest length. Length 0 represents an empty slot.
    """
    window = len(histogram) - 1
    usable = np.r_[True, histogram[1:] > 0]
    groups = []
    for longest in np.flatnonzero(histogram)[::-1]:
        remaining = window - longest
        middle = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        middle = middle[usable[middle] & usable[remaining - middle]][::-1]
        if len(middle):
            groups.append(
                np.column_stack(
                    [np.full(len(middle), longest), middle, remaining - middle]
                )
            )
    return groups


def solve_repeat_counts(
    histogram: np.ndarray, exact_fits: list[np.ndarray], tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active combinations and the repeat counts that minimise weighted squared error.

    An active-set method keeps the solution sparse, which limits rounding loss. Each pass adds the
    highest-gain combination from each group, then refits all active combinations.
    """
    weights = length_weights(len(histogram) - 1)
    active: Counter[tuple[int, ...]] = Counter()
    combinations = np.zeros((0, 3), np.int64)
    repeats = np.zeros(0)
    for _ in range(MAX_PASSES):
        residual = weights * (histogram - usage(combinations, repeats, len(histogram)))
        updated = False
        for group in exact_fits:
            gains = residual[group[:, 1]] + residual[group[:, 2]]
            best = group[gains.argmax()]
            if (gain := residual[best].sum()) > tolerance:
                step = gain / (weights[best] @ (best == best[:, None]).sum(axis=1))
                np.subtract.at(residual, best, weights[best] * step)
                active[tuple(best.tolist())] += step
                updated = True
        if not updated:
            break
        combinations = np.array(list(active))
        repeats = _run_projected_gradient_descent(
            combinations, np.array(list(active.values())), histogram, weights
        )
        combinations = combinations[repeats > 0]
        repeats = repeats[repeats > 0]
        active = Counter(dict(zip(map(tuple, combinations.tolist()), repeats)))
    return combinations, repeats


def length_weights(window: int) -> np.ndarray:
    """Return error weights proportional to length, since short pieces are easy to place later."""
    return np.arange(window + 1) / window


def usage(combinations: np.ndarray, repeats: np.ndarray, n_lengths: int) -> np.ndarray:
    """Count the pieces of each length consumed by the repeated combinations."""
    return np.bincount(combinations.ravel(), np.repeat(repeats, 3), n_lengths)


def _run_projected_gradient_descent(
    combinations: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, using a diagonal bound for stable step sizes."""
    lengths = np.ascontiguousarray(combinations.T)
    curvature = (weights * usage(combinations, np.ones(len(repeats)), len(weights)))[
        lengths
    ].sum(0)
    lookahead = repeats
    for step in range(DESCENT_STEPS):
        residual = weights * (histogram - usage(combinations, lookahead, len(weights)))
        updated = np.maximum(lookahead + residual[lengths].sum(axis=0) / curvature, 0)
        lookahead = updated + step / (step + 3) * (updated - repeats)
        repeats = updated
    return repeats


class _SlotAllocator:
    """Allocates slots while tracking the remaining pieces and the number of sequences opened."""

    def __init__(self, histogram: np.ndarray) -> None:
        self.window = len(histogram) - 1
        self.pieces: list[int] = histogram.tolist()
        self.left: list[int] = histogram.tolist()
        self.sequences = 0
        self.slots: list[SlotAllocation] = []

    def repeat(self, lengths: list[int], times: int) -> None:
        """Fill up to ``times`` new sequences with ``lengths``, limited by the remaining pieces."""
        times = min(times, *(self.left[n] // lengths.count(n) for n in lengths))
        for index, length in enumerate(lengths if times else []):
            rank = self.pieces[length] - self.left[length]
            offset = sum(lengths[:index])
            self.slots.append(
                SlotAllocation(
                    length, rank, times, 0, length, self.sequences, offset, 1
                )
            )
            self.left[length] -= times
        self.sequences += times

    def pack_residuals(self) -> None:
        """Pack the remaining pieces with best-fit decreasing, opening only the sequences needed.

        A piece that fits nowhere is split to fill the largest gap, and its remainder is requeued
        as a shorter piece.
        """
        pending = [
            (-n, n, self.pieces[n] - remaining, remaining)
            for n, remaining in enumerate(self.left)
            if remaining
        ]
        heapify(pending)
        remaining_tokens = sum(
            length * remaining for length, remaining in enumerate(self.left)
        )
        bins: list[tuple[int, int, int]] = []
        while pending:
            neg_size, length, rank, n_pieces = heappop(pending)
            size = -neg_size
            if not bins or bins[-1][0] < min(size, MIN_SPLIT_FRACTION * self.window):
                bins.append(
                    (self.window, self.sequences, -(-remaining_tokens // self.window))
                )
                self.sequences += bins[-1][2]
            capacity, first_seq, n_sequences = bins.pop(
                min(bisect_left(bins, (size,)), len(bins) - 1)
            )

            take = min(size, capacity)
            per_seq = min(capacity // take, n_pieces)
            n_used = min(n_sequences, n_pieces // per_seq)
            count = n_used * per_seq
            offset = self.window - capacity
            self.slots.append(
                SlotAllocation(
                    length, rank, count, length - size, take, first_seq, offset, per_seq
                )
            )
            remaining_tokens -= count * take

            if take < size:
                heappush(pending, (take - size, length, rank, count))
            if count < n_pieces:
                heappush(pending, (-size, length, rank + count, n_pieces - count))
            if per_seq * take < capacity:
                insort(bins, (capacity - per_seq * take, first_seq, n_used))
            if n_used < n_sequences:
                insort(bins, (capacity, first_seq + n_used, n_sequences - n_used))
