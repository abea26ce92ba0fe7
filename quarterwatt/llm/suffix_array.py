"""Enhanced suffix array for finding maximal repeats in a few hundred short passages via the LCP interval tree."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quarterwatt.llm.arrays import concat_ranges

DIVERSE = -1

_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """Lexicographically sorted suffixes, each identified by its `passage` index and its `offset` in that passage.

    `common` is the length of the longest common prefix (LCP) with the next suffix, or 0 if that is below the
    minimum repeat length. `left` is the byte preceding the suffix, or DIVERSE at the start of a passage.
    """

    passage: np.ndarray
    offset: np.ndarray
    common: np.ndarray
    left: np.ndarray

    @classmethod
    def build(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        has_duplicate: np.ndarray,
        least: int,
    ) -> "EnhancedSuffixArray":
        """Sort all suffixes of at least `least` bytes. Passages must be distinct and at least that long.

        The duplicates of a passage are represented by one extra entry for its longest suffix. Their other
        suffixes have the same left context as the original's, so they cannot make a repeat maximal.
        """
        suffix_counts = np.diff(offsets) - least + 1
        duplicated_passages = np.flatnonzero(has_duplicate)
        passage = np.append(
            np.repeat(np.arange(len(suffix_counts)), suffix_counts), duplicated_passages
        )
        offset = np.append(
            concat_ranges(0, suffix_counts), np.zeros_like(duplicated_passages)
        )
        lengths = np.diff(offsets)[passage] - offset

        width = (int(lengths.max()) + 7) // 8 * 8
        padded = np.zeros(2 * width * len(suffix_counts), np.uint8)
        padded[
            concat_ranges(2 * width * np.arange(len(suffix_counts)), np.diff(offsets))
        ] = data
        suffixes = sliding_window_view(padded, width)
        positions = 2 * width * passage + offset
        # Padding is indistinguishable from a zero byte, so presort by length to put the shorter suffix first on ties.
        order = np.argsort(lengths.astype(np.min_scalar_type(width)), kind="stable")
        order = order[
            np.argsort(
                suffixes[positions[order]].view(f"V{width}").ravel(), kind="stable"
            )
        ]

        positions = positions[order]
        lengths = lengths[order]
        lcp = np.append(
            np.minimum(
                _common_prefix_lengths(suffixes, positions),
                np.minimum(lengths[:-1], lengths[1:]),
            ),
            0,
        )
        left_bytes = np.where(
            offset[order] > 0, padded[positions - 1].astype(np.int64), DIVERSE
        )
        return cls(
            passage[order], offset[order], np.where(lcp >= least, lcp, 0), left_bytes
        )

    def maximal_repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length, first suffix index and suffix count of each repeat that is left- and right-maximal.

        Subtrees whose suffixes are all preceded by the same byte contain no maximal repeat and are skipped.
        """
        shares_prefix = self.common[:-1] > 0
        is_left_diverse = (self.left[:-1] != self.left[1:]) | (self.left[1:] == DIVERSE)
        subtree_ids = np.append(0, np.cumsum(~shares_prefix))
        rows = np.flatnonzero(
            np.bincount(
                subtree_ids[1:][shares_prefix & is_left_diverse],
                minlength=subtree_ids[-1] + 1,
            )[subtree_ids]
        )
        repeats = _scan(
            rows.tolist(), self.common[rows].tolist(), self.left[rows].tolist()
        )
        return tuple(np.array(list(repeats), np.int64).reshape(-1, 3).T)


def _scan(
    rows: list[int], lcps: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004).

    Each stack entry is an open interval: [depth, first suffix, shared preceding byte or DIVERSE]. Every
    interval is right-maximal, so it is a maximal repeat if it is DIVERSE when popped.
    """
    stack = [[0, 0, DIVERSE]]
    for row, lcp, left_byte in zip(rows, lcps, left_bytes):
        first_row = row
        while stack[-1][0] > lcp:
            depth, first_row, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else DIVERSE
            if left_byte == DIVERSE:
                yield depth, first_row, row - first_row + 1
        if stack[-1][0] < lcp:
            stack.append([lcp, first_row, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = DIVERSE


def _common_prefix_lengths(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each pair of adjacent padded suffixes."""
    lcp_batches = [np.zeros(0, np.int64)]
    for start in range(0, len(positions) - 1, _ROWS_PER_BATCH):
        rows = suffixes[positions[start : start + _ROWS_PER_BATCH + 1]]
        mismatches = rows[:-1] != rows[1:]
        first_mismatch = mismatches.argmax(axis=1)
        lcp_batches.append(
            np.where(
                mismatches[np.arange(len(first_mismatch)), first_mismatch],
                first_mismatch,
                suffixes.shape[1],
            )
        )
    return np.concatenate(lcp_batches)
