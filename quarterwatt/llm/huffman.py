"""Canonical, length-limited Huffman coding with lookup-table decoding vectorised across blocks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quarterwatt.llm.arrays import group_start_mask, unaligned_view, lengths_to_offsets

MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} codes"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by its code lengths. Codes are assigned in order of length, then id."""

    lengths: np.ndarray

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each `_width`-bit pattern to the id whose code is its prefix."""
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return np.repeat(
            sorted_ids.astype(np.uint32),
            1 << (self._width - self.lengths[sorted_ids].astype(np.int64)),
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        first_patterns = np.flatnonzero(group_start_mask(self._table))
        codes[self._table[first_patterns]] = first_patterns.astype(np.uint64) << (
            64 - self._width
        )
        return codes

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty messages, most significant bit first, zero-padding each to a byte boundary.

        Returns the encoded bytes, the byte offsets of the messages, and the bit position of each id's code.
        """
        bit_lengths = self.lengths.take(ids).astype(np.int64)
        bit_lengths[offsets[1:] - 1] += -np.add.reduceat(bit_lengths, offsets[:-1]) % 8
        bit_offsets = lengths_to_offsets(bit_lengths)
        bit_positions = bit_offsets[:-1]
        codes = self._codes.take(ids)
        word_indices = bit_positions >> 6
        shifts = (bit_positions & 63).view(np.uint64)
        first_in_word = np.flatnonzero(group_start_mask(word_indices))
        last_in_word = np.append(first_in_word[1:], len(ids)) - 1
        words = np.append(
            np.bitwise_or.reduceat(codes >> shifts, first_in_word), np.uint64(0)
        )
        words[1:] |= codes[last_in_word] << (63 - shifts[last_in_word]) << 1
        byte_offsets = bit_offsets[offsets] >> 3
        return (
            words.astype(">u8").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_positions,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks starting at the bit positions in `checkpoints`, one id per active block per step."""
        bit_windows = unaligned_view(data, ">u4").astype(np.uint32)
        longest_first = np.argsort(-counts, kind="stable")
        bit_positions = checkpoints[longest_first].astype(np.int64)
        output_offsets = lengths_to_offsets(counts)[longest_first]
        active_block_counts = np.searchsorted(
            -counts[longest_first], -np.arange(counts.max(initial=0))
        )
        ids = np.empty(counts.sum(), np.uint32)
        for step, num_active in enumerate(active_block_counts):
            cursors = bit_positions[:num_active]
            decoded_ids = self._table.take(
                (bit_windows.take(cursors >> 3) << (cursors & 7).astype(np.uint32))
                >> (32 - self._width)
            )
            ids[output_offsets[:num_active] + step] = decoded_ids
            cursors += self.lengths.take(decoded_ids)
        return ids
