"""Vectorized word splitting and hashing. Words are delimited by ASCII whitespace (space, tab, line and page breaks)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from quarterwatt.llm.arrays import combine_hashes, flatten_bytes, unaligned_view

WHITE_SPACE = r"\x20\x09-\x0D"

_LONGEST_PACKED_WORD = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and text `j` contains words `offsets[j]` to `offsets[j + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The texts must not be null."""
        data, text_offsets = flatten_bytes(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return cls(
            data,
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Hashing of short words is vectorized, eight bytes at a time."""
        lengths = self.ends - self.starts
        uint64_view = unaligned_view(self.data, "<u8")
        hashes = combine_hashes(
            lengths.astype(np.uint64),
            uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)],
        )
        for offset in range(8, _LONGEST_PACKED_WORD, 8):
            remaining_words = np.flatnonzero(lengths > offset)
            next_bytes = (
                uint64_view[self.starts[remaining_words] + offset]
                & _BYTE_MASKS[np.minimum(lengths[remaining_words] - offset, 8)]
            )
            hashes[remaining_words] = combine_hashes(
                hashes[remaining_words], next_bytes
            )
        for index in np.flatnonzero(lengths > _LONGEST_PACKED_WORD):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words, ignoring text boundaries. Element `i` starts at word `i`."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows]
    for offset in range(1, width):
        hashes = combine_hashes(hashes, word_hashes[offset : offset + num_windows])
    return hashes
