"""Shared utilities for iterative training: caching rows as NumPy blocks and aggregating statistics over them.

Training makes many passes over the same rows, and each pass produces a statistic whose size is independent
of the data. The blocks are cached in an RDD to avoid query planning and Arrow conversion on every pass,
and because `treeReduce` aggregates the statistics on the executors.
"""

import io
import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

from quarterwatt.cluster import prepare_worker, ship_package, without_delay
from quarterwatt.storage import files
from quarterwatt.validation import InputError

_RESULTS_PER_REDUCER = 32


@contextmanager
def cached_blocks(
    frame: DataFrame, pack: Callable[[pa.Table], Any], block_rows: int
) -> Iterator[RDD]:
    """Cache a DataFrame as an RDD of blocks, each built by calling `pack` on about `block_rows` rows."""
    ship_package(frame.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        for table in _rebatch(batches, block_rows):
            yield pa.record_batch({"block": [pickle.dumps(pack(table))]})

    blocks = frame.mapInArrow(pack_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def cache_for_zip(blocks: RDD) -> RDD:
    """Cache blocks with a batch size of 1, so PySpark does not re-pickle both sides of a `zip` on every pass.

    The storage level is deserialized because a serialized one would require decompression on every pass.
    """
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def sum_arrays(statistics: RDD) -> np.ndarray:
    """Sum same-shaped arrays and return float64. Each task pre-aggregates its blocks into one partial sum."""
    return tree_merge(statistics.mapPartitions(_partition_sum), Sum.plus).values.astype(
        np.float64
    )


def tree_merge(results: RDD, merge_fn: Callable[[Any, Any], Any]) -> Any:
    """Merge all task results with `treeReduce`. With many partitions, most of the merging runs on the executors."""
    depth = max(
        1, math.ceil(math.log(results.getNumPartitions(), _RESULTS_PER_REDUCER))
    )
    return results.mapPartitions(without_delay).treeReduce(merge_fn, depth)


def count_cells(flat_indices: np.ndarray, *shape: int) -> np.ndarray:
    """Build a histogram of the given shape from flat cell indices."""
    return np.bincount(flat_indices, minlength=math.prod(shape)).reshape(shape)


def save_arrays(spark: SparkSession, path: str, arrays: Mapping[str, Any]) -> None:
    """Save a model's named arrays to a single `.npz` file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    files.write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`."""
    if not files.exists(spark, path):
        raise InputError(f"There is no saved model at {path}")
    return dict(np.load(io.BytesIO(files.read_bytes(spark, path))))


class Sum(NamedTuple):
    """A partial sum sent to the driver. Counts are mostly small or 0, so they are downcast and compressed when pickled."""

    values: np.ndarray

    def plus(self, other: "Sum") -> "Sum":
        """Return the element-wise sum of two partial sums."""
        return Sum(self.values + other.values)

    def __reduce__(self) -> tuple:
        if self.values.dtype.kind == "f" or self.values.min() < 0:
            return Sum, (self.values,)
        downcast = self.values.astype(np.min_scalar_type(self.values.max())).reshape(
            -1, 1
        )
        return _unpack_counts, (
            zlib.compress(downcast.view(np.uint8).T.tobytes(), 1),
            downcast.dtype,
            self.values.shape,
        )


def _unpack_counts(packed: bytes, kind: np.dtype, shape: tuple[int, ...]) -> Sum:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(
        kind.itemsize, -1
    )
    return Sum(byte_planes.T.copy().view(kind).astype(np.int64).reshape(shape))


def _partition_sum(statistics: Iterable[np.ndarray]) -> Iterator[Sum]:
    prepare_worker()
    total = None
    for statistic in statistics:
        total = (
            statistic.astype(np.result_type(statistic, np.int64))
            if total is None
            else total + statistic
        )
    if total is not None:
        yield Sum(total)


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            pending.append(batch.slice(start, target_rows))
            if sum(map(len, pending)) >= target_rows:
                yield pa.Table.from_batches(pending)
                pending = []
    if pending:
        yield pa.Table.from_batches(pending)
