"""Find duplicate keys among a very large number of small records (roughly one per word of a corpus).

As Spark rows, the records would take many times their raw size. They are shuffled as binary payloads instead
(the `parcel` column): one chunk's records for one bucket, transposed into byte columns and compressed. With
very many buckets, a chunk would have hardly one record per bucket, so payloads are first routed to ranges of
buckets and repartitioned from there. Every hop is a shuffle. Keys are therefore split into as many sequential
passes as there are hops, which limits the live shuffle files to about one copy of the records.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from quarterwatt.llm.arrays import group_start_mask, mix64
from quarterwatt.llm.frames import store

RECORDS_PER_BUCKET = 750_000
MAX_PARCELS_PER_CHUNK = 2048

# `key` and `check` identify the content at offset `start` in `doc_id`. `repeated` is set if the same
# content occurs at another position, and `later` if it occurs at an earlier one.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("check", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("repeated", "?"),
        ("later", "?"),
    ]
)

Batches = Iterable[pa.RecordBatch]

_PAYLOAD_SCHEMA = "bucket int, parcel binary"
_MIN_ZSTD_BLOCK = 256


def make_occurrences(count: int, **fields: np.ndarray | int) -> np.ndarray:
    """Create `count` occurrence records with the given field values. Other fields are zero."""
    records = np.zeros(count, OCCURRENCE_DTYPE)
    for name, values in fields.items():
        records[name] = values
    return records


def find_repeated_occurrences(
    source: DataFrame,
    generate_records: Callable[[Batches], Iterable[np.ndarray]],
    num_buckets: int,
) -> DataFrame:
    """Return payloads of the repeated records from `generate_records`, partitioned by document.

    A chunk sends only its first occurrence of a key to that key's bucket. The others are already known to
    be later occurrences and are partitioned by document, so a hot key does not skew a bucket. A retried
    task must therefore produce the same chunks, regardless of the row order after a shuffle.
    """
    num_hops = max(1, math.ceil(math.log(num_buckets, MAX_PARCELS_PER_CHUNK)))
    request_router = _ShuffleRouter(_request_hashes, num_buckets, num_hops)
    response_router = _ShuffleRouter(_document_hashes, num_buckets, num_hops)

    def build_requests(pass_index: int, batches: Batches) -> Iterator[pa.RecordBatch]:
        for records in generate_records(batches):
            if num_hops > 1:
                records = records.compress(records["key"] % num_hops == pass_index)
            _mark_repeats(records)
            yield request_router.wrap(records)

    def build_responses(batches: Batches) -> Iterator[pa.RecordBatch]:
        records = _decompress_records(batches)
        _mark_repeats(records)
        records = _sort_by_position(records.compress(records["repeated"]))
        records["check"] = 0
        yield response_router.wrap(records)

    request_dfs = (
        request_router.deliver(
            source.mapInArrow(partial(build_requests, pass_index), _PAYLOAD_SCHEMA)
        )
        for pass_index in range(num_hops)
    )
    return response_router.deliver(
        reduce(
            DataFrame.union,
            (
                store(df.mapInArrow(build_responses, _PAYLOAD_SCHEMA))
                for df in request_dfs
            ),
        )
    )


def read_partition_occurrences(batches: Batches) -> np.ndarray:
    """Decode a partition's records inside a task, sorted and deduplicated by `doc_id` and `start`."""
    records = _sort_by_position(_decompress_records(batches))
    return records.compress(group_start_mask(records["doc_id"], records["start"]))


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes records to their hash partition in one or more shuffles. Each hop narrows a record's bucket range."""

    hashes: Callable[[np.ndarray], np.ndarray]
    buckets: int
    hops: int

    def wrap(self, records: np.ndarray, hop: int = 1) -> pa.RecordBatch:
        """Build one payload per bucket range. Its target bucket in that range depends on the records but not their order."""
        range_width = math.ceil(self.buckets ** (1 / self.hops)) ** (self.hops - hop)
        hashes = self.hashes(records)
        range_starts = (
            ((hashes >> 32) * self.buckets >> 32) // range_width * range_width
        ).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(range_starts, kind="stable")
        group_starts = np.flatnonzero(group_start_mask(range_starts[order]))
        compressor = zstandard.ZstdCompressor(level=1)
        bucket_ids = []
        payloads = []
        for range_start, rows in zip(
            range_starts[order[group_starts]].tolist(),
            np.split(order, group_starts)[1:],
        ):
            bucket_ids.append(
                range_start
                + int(hashes[rows].sum() >> 16)
                % min(range_width, self.buckets - range_start)
            )
            payloads.append(_compress_records(compressor, records.take(rows)))
        return pa.record_batch(
            {
                "bucket": pa.array(bucket_ids, pa.int32()),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Shuffle first-hop payloads through all hops to their final partitions."""
        for hop in range(2, self.hops + 1):
            payloads = payloads.repartitionById(self.buckets, "bucket").mapInArrow(
                partial(self._relay, hop), _PAYLOAD_SCHEMA
            )
        return payloads.repartitionById(self.buckets, "bucket")

    def _relay(self, hop: int, batches: Batches) -> Iterator[pa.RecordBatch]:
        yield self.wrap(_sort_by_position(_decompress_records(batches)), hop)


def _sort_by_position(records: np.ndarray) -> np.ndarray:
    return records.take(np.lexsort((records["start"], records["doc_id"])))


def _document_hashes(records: np.ndarray) -> np.ndarray:
    return mix64(records["doc_id"].view(np.uint64))


def _request_hashes(records: np.ndarray) -> np.ndarray:
    return np.where(records["later"], _document_hashes(records), records["key"])


def _mark_repeats(records: np.ndarray) -> None:
    """Set `repeated` and `later` in place by comparing these records. Copies of the same position are not repeats."""
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    is_key_start = group_start_mask(keys[order])
    rows = np.sort(order[~(is_key_start & np.roll(is_key_start, -1))])
    columns = [records[name][rows] for name in ("key", "check", "doc_id", "start")]
    order = np.lexsort(columns[::-1])
    rows, (key, check, doc_id, start) = rows[order], [
        column[order] for column in columns
    ]
    is_group_start = group_start_mask(key, check)
    position_ids = np.cumsum(group_start_mask(doc_id, start))
    group_ids = np.cumsum(is_group_start) - 1
    is_later = position_ids > position_ids[is_group_start][group_ids]
    records["later"][rows[is_later]] = True
    records["repeated"][rows[np.bincount(group_ids, is_later)[group_ids] > 0]] = True


def _compress_records(
    compressor: zstandard.ZstdCompressor, records: np.ndarray
) -> bytes:
    """Compress records as byte columns. If long enough, each column gets its own zstd block and entropy statistics."""
    columns = np.ascontiguousarray(records.view(np.uint8).reshape(len(records), -1).T)
    if len(records) < _MIN_ZSTD_BLOCK:
        return compressor.compress(columns.tobytes())
    stream = compressor.compressobj(columns.size)
    blocks = [
        stream.compress(column) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in columns
    ]
    return b"".join([*blocks, stream.flush()])


def _decompress_records(batches: Batches) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    buffer = bytearray()
    for batch in batches:
        for payload in batch["parcel"]:
            columns = np.frombuffer(
                decompressor.decompress(payload.as_buffer()), np.uint8
            )
            buffer += np.ascontiguousarray(
                columns.reshape(OCCURRENCE_DTYPE.itemsize, -1).T
            ).data
    return np.frombuffer(buffer, OCCURRENCE_DTYPE)
