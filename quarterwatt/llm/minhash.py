"""Executor-side routines for the Jaccard join: shingling, MinHash, Bayesian pruning and exact intersections."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from quarterwatt.llm.arrays import combine_hashes, group_start_mask, mix64
from quarterwatt.llm.words import Words, window_hashes

SIGNATURE_DTYPE = np.dtype("<u2")

_PAIRS_PER_BATCH = 1 << 15
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSettings:
    """Parameters for shingling, LSH banding and pruning.

    With the defaults, the false negative rate of banding is 1 in 1.6 million at the threshold, and lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    band_values: int = 5
    step_values: int = 30
    tolerance: float = 1e-7

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_values

    @cached_property
    def hurdles(self) -> list[tuple[slice, int]]:
        """For each pruning step, the signature slice to compare and the minimum cumulative matches to keep a pair."""
        pruning_steps = []
        for start in range(0, self.values, self.step_values):
            end = min(start + self.step_values, self.values)
            pruning_steps.append(
                (
                    slice(start, end),
                    int(
                        np.searchsorted(
                            similarity_posteriors(end, self.threshold), self.tolerance
                        )
                    ),
                )
            )
        return pruning_steps


def similarity_posteriors(num_compared: int, threshold: float) -> np.ndarray:
    """Return P(similarity >= threshold) for each match count from 0 to `num_compared`.

    Under a uniform prior, the posterior is a beta distribution whose tail probability equals this binomial sum.
    """
    trials = num_compared + 1
    return np.cumsum(
        [
            math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(trials)
        ]
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than `shingle_words` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts)
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)
    sets = []
    for start, end in zip(words.offsets, words.offsets[1:]):
        if end - start < shingle_words:
            sets.append(window_hashes(word_hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            sets.append(sorted_shingles[group_start_mask(sorted_shingles)])
    return sets


def minhash_signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return one MinHash signature per set, with values truncated to 16 bits.

    Collisions from truncation can only add false positive candidates, never false negatives.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    shingles = np.concatenate(sets).astype(np.uint32) | 1
    min_hashes = np.zeros((num_hashes, len(sets)), np.uint32)
    for row, multiplier in zip(
        min_hashes,
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1,
    ):
        row[non_empty] = np.minimum.reduceat(shingles * multiplier, starts)
    return (min_hashes.T >> 1).astype(SIGNATURE_DTYPE, order="C")


def filter_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
    settings: JaccardSettings,
) -> np.ndarray:
    """Return a mask of the signature pairs in `pair_mask` that share a band and pass every pruning step."""
    is_candidate = np.zeros_like(pair_mask)
    left_bands, right_bands = np.split(
        _band_hashes(np.vstack([left, right]), settings), [len(left)]
    )
    batch_size = max(1, _PAIRS_PER_BATCH // max(1, len(right)))
    for start in range(0, len(left), batch_size):
        shares_band = (left_bands[start : start + batch_size, None] == right_bands).any(
            axis=2
        )
        left_idx, right_idx = np.nonzero(
            shares_band & pair_mask[start : start + batch_size]
        )
        left_idx, matches = left_idx + start, np.zeros(len(left_idx), np.int64)
        for signature_slice, min_matches in settings.hurdles:
            matches += np.count_nonzero(
                left[left_idx, signature_slice] == right[right_idx, signature_slice],
                axis=1,
            )
            keep_mask = matches >= min_matches
            left_idx = left_idx[keep_mask]
            right_idx = right_idx[keep_mask]
            matches = matches[keep_mask]
        is_candidate[left_idx, right_idx] = True
    return is_candidate


def intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the exact pairwise intersection sizes of the sets concatenated in `elements`.

    Only off-diagonal entries are valid, because elements that occur in a single set are skipped.
    """
    order = np.argsort(elements)
    is_group_start = group_start_mask(elements[order])
    is_shared = ~(is_group_start & np.roll(is_group_start, -1))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    columns = np.cumsum(is_group_start[is_shared]) - 1
    counts = np.zeros((len(sizes), len(sizes)), np.int32)
    num_columns = np.count_nonzero(is_group_start[is_shared])
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(sizes))
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def _band_hashes(signatures: np.ndarray, settings: JaccardSettings) -> np.ndarray:
    bands = signatures.reshape(
        len(signatures), settings.bands, settings.band_values
    ).astype(np.uint64)
    positions = np.arange(1, settings.band_values + 1, dtype=np.uint64)
    return bands @ combine_hashes(positions, positions)
