"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The SplitMix64 finalizer multipliers and the 64-bit golden ratio constant.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but decode each binary value as an array of `dtype` and return element offsets."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of `data`. This is the inverse of `flatten_values`."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element `i` is the `dtype` value at byte offset `i`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about `chunk_bytes` in `column`. Longer values are not split."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = flatten_bytes(batch[column])
            boundaries = [
                *np.flatnonzero(group_start_mask(offsets[:-1] // chunk_bytes)),
                batch.num_rows,
            ]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(boundaries, boundaries[1:])
            )
