"""Bin packing by linear grouping, computed from a histogram of piece lengths.

Sequences that are assigned the same lengths are run-length encoded, so the plan's size and cost depend
on the capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quarterwatt.llm.arrays import lengths_to_offsets

LARGE_PIECE_FRACTIONS = (0.25, 1 / 3, 0.4)

_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 20


@dataclass(frozen=True)
class PackingPlan:
    """Maps a piece to its placement, given its length and its rank among pieces of that length.

    Pieces are indexed by length, then rank. Each row of `steps` is (first piece, first sequence, pieces per
    sequence, offset) and assigns consecutive pieces to consecutive sequences, starting at that offset.
    """

    shorter: np.ndarray
    steps: np.ndarray
    sequences: int

    def place(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence ID and its offset within that sequence."""
        indices = self.shorter[lengths] + ranks
        first_piece, first_seq, per_seq, offset = self.steps[
            np.searchsorted(self.steps[:, 0], indices, side="right") - 1
        ].T
        return (
            first_seq + (indices - first_piece) // per_seq,
            offset + (indices - first_piece) % per_seq * lengths,
        )


def find_best_plan(
    histogram: np.ndarray,
    groups: int = 96,
    large_shares: Sequence[float] = LARGE_PIECE_FRACTIONS,
) -> PackingPlan:
    """Return the plan with the fewest sequences. A lower threshold optimises more pieces but wastes more space on rounding."""
    return min(
        (plan_packing(histogram, groups, share) for share in large_shares),
        key=lambda plan: plan.sequences,
    )


def plan_packing(histogram: np.ndarray, groups: int, large_share: float) -> PackingPlan:
    """Pack `histogram[n]` pieces of each length `n` from 1 to the capacity, which is the last index.

    Pieces longer than `large_share` of the capacity are split into `groups` groups of equal cardinality and
    rounded up to their group's maximum length. A linear program selects configurations of these rounded sizes,
    and their slots are filled with the actual pieces. The small pieces, and the few large ones left over from
    rounding the LP solution down, are then packed into the actual free space by best-fit decreasing.
    """
    capacity = len(histogram) - 1
    packer = _Packer(histogram)
    packer.best_fit(capacity)
    large_histogram = np.where(
        np.arange(capacity + 1) > large_share * capacity, packer.unplaced, 0
    )
    groups_by_size = _linear_groups(large_histogram, groups)
    sizes = np.array(list(groups_by_size), np.int64)
    demands = np.array(
        [sum(length_counts.values()) for length_counts in groups_by_size.values()],
        np.int64,
    )
    for configuration, num_sequences in solve_configuration_lp(
        sizes, demands, capacity
    ):
        is_used = configuration > 0
        num_sequences = min(
            num_sequences, int((demands[is_used] // configuration[is_used]).min())
        )
        demands -= num_sequences * configuration
        packer.substitute(
            [groups_by_size[size] for size in np.repeat(sizes, configuration)],
            num_sequences,
        )
    for length in range(capacity, 0, -1):
        packer.best_fit(length)
    return PackingPlan(
        packer.shorter,
        np.array(sorted(packer.steps), np.int64).reshape(-1, 4),
        packer.sequences,
    )


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP by the simplex method with column generation, and round the solution down.

    Returns a (piece count per size, number of sequences) pair for each configuration used.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.linalg.inv(basis)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if entering @ dual_prices <= 1 + _EPSILON:
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > _EPSILON)
        leaving = candidate_rows[
            np.argmin(
                (basis_inverse @ demands)[candidate_rows] / direction[candidate_rows]
            )
        ]
        basis[:, leaving] = entering
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving] = pivot_row
    sequence_counts = np.floor(basis_inverse @ demands + _EPSILON)
    return [
        (basis[:, column], int(sequence_counts[column]))
        for column in np.flatnonzero(sequence_counts > 0)
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem: return the count per size that maximises total price within `capacity`."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _EPSILON):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            capacities = slice(start, min(start + size, capacity + 1))
            candidate_value = (
                best_value[capacities.start - size : capacities.stop - size]
                + prices[item]
            )
            last_added[capacities][candidate_value > best_value[capacities]] = item
            np.maximum(
                best_value[capacities], candidate_value, out=best_value[capacities]
            )
    counts = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while (item := last_added[remaining_capacity]) >= 0:
        counts[item] += 1
        remaining_capacity -= sizes[item]
    return counts


def _linear_groups(histogram: np.ndarray, groups: int) -> dict[int, dict[int, int]]:
    """Map each rounded size to the piece counts of the actual lengths that round up to it."""
    cardinality = -(-int(histogram.sum()) // groups)
    groups_by_size, group, free_slots = {}, {}, 0
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            if not free_slots:
                group = groups_by_size.setdefault(length, {})
                free_slots = cardinality
            assigned = min(remaining, free_slots)
            group[length] = group.get(length, 0) + assigned
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return groups_by_size


class _Packer:
    """Accumulates plan steps and tracks runs of open sequences as sorted (free space, first sequence, count) tuples."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.unplaced = histogram.tolist()
        self.shorter = lengths_to_offsets(histogram)
        self.steps: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        self._runs: list[tuple[int, int, int]] = []

    def substitute(self, slots: list[dict[int, int]], count: int) -> None:
        """Open `count` sequences with one configuration and fill each slot with an actual piece from its group."""
        runs = [self._open(count)]
        for group in slots:
            filled_runs = []
            for free_space, first_seq, remaining in runs:
                while remaining:
                    length, available = group.popitem()
                    num_filled = min(remaining, available)
                    if num_filled < available:
                        group[length] = available - num_filled
                    filled_runs.append(
                        self._put(length, 1, free_space, first_seq, num_filled)
                    )
                    first_seq = first_seq + num_filled
                    remaining = remaining - num_filled
            runs = filled_runs
        self._keep(*runs)

    def best_fit(self, length: int) -> None:
        """Place all remaining pieces of `length` where they leave the least free space, opening new sequences as needed."""
        while remaining := self.unplaced[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                free_space, first_seq, count = self._runs.pop(best_index)
            else:
                free_space, first_seq, count = self._open(
                    max(1, remaining // (self.capacity // length))
                )
            per_seq = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_seq)
            self._keep(
                self._put(length, per_seq, free_space, first_seq, num_filled),
                (free_space, first_seq + num_filled, count - num_filled),
            )

    def _open(self, count: int) -> tuple[int, int, int]:
        self.sequences += count
        return self.capacity, self.sequences - count, count

    def _put(
        self, length: int, per_seq: int, free_space: int, first_seq: int, count: int
    ) -> tuple[int, int, int]:
        self.steps.append(
            (
                int(self.shorter[length + 1]) - self.unplaced[length],
                first_seq,
                per_seq,
                self.capacity - free_space,
            )
        )
        self.unplaced[length] -= per_seq * count
        return free_space - per_seq * length, first_seq, count

    def _keep(self, *runs: tuple[int, int, int]) -> None:
        for free_space, first_seq, count in runs:
            if free_space and count:
                insort(self._runs, (free_space, first_seq, count))
