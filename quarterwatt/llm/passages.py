"""Split texts into short passages so that identical byte windows always fall in passages with the same anchor.

A window's anchor is its minimizer, the fixed-length substring with the lowest hash, so it depends only on the
window's content. Adjacent windows usually share an anchor, and a passage is the bytes covered by such a run.
"""

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, inline, lit, substring, xxhash64

from quarterwatt.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    group_start_mask,
    flatten_bytes,
    chunk_batches,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from quarterwatt.llm.corpus import DOC_ID, TEXT, total_text_bytes
from quarterwatt.llm.frames import broadcast_if_small, partition_count, store
from quarterwatt.llm.occurrences import (
    RECORDS_PER_BUCKET,
    Batches,
    find_repeated_occurrences,
    make_occurrences,
    read_partition_occurrences,
)
from quarterwatt.llm.spans import collect_lists_by_key

_CHUNK_BYTES = 16 << 20
_WINDOWS_PER_BATCH = 1 << 15
_REGION_BYTES = 2048
_POSITION_MASK = np.uint64((1 << 24) - 1)
_RUNS_TYPE = "array<struct<anchor:long,offset:int,length:int>>"
_WITH_RUNS_SCHEMA = f"doc_id long, start int, passage binary, runs {_RUNS_TYPE}"


def find_candidate_passages(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return `doc_id`, `start`, `anchor` and `passage` (bytes) for all passages whose anchor occurs more than once.

    An anchor with more than `crowd` distinct passages, such as boilerplate followed by varying text, is skewed.
    Its passages are re-split using longer anchors, and finally into single windows. No passage is dropped.
    """
    passages = _explode_passages(_find_candidate_runs(texts, window))
    unskewed_dfs = []
    for anchor_bytes in (window - window // 16, window):
        variant_counts = passages.groupBy("anchor").agg(
            count_distinct(xxhash64("passage")).alias("variants")
        )
        skewed_anchors = store(variant_counts.where(col("variants") > crowd))
        if skewed_anchors.isEmpty():
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        unskewed_dfs.append(passages.join(skewed_anchors, "anchor", "left_anti"))
        passages = _explode_passages(
            _resplit_passages(
                passages.join(skewed_anchors, "anchor", "left_semi"),
                window,
                anchor_bytes,
            )
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, passages)


def find_anchored_runs(texts: pa.Array, window: int, anchor_bytes: int) -> np.ndarray:
    """Return one record per run, with the text's row index as `doc_id`. `repeated` is set if the anchor recurs in the run."""
    data, offsets = flatten_bytes(texts)
    run_batches = []
    for row, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        for batch_start in range(start, end - window + 1, _WINDOWS_PER_BATCH):
            batch_data = data[
                batch_start : min(batch_start + _WINDOWS_PER_BATCH + window - 1, end)
            ]
            starts, keys = _find_anchor_changes(batch_data, window, anchor_bytes)
            ends = np.append(starts[1:] + window - 1, len(batch_data))
            run_batches.append(
                (
                    np.full(len(keys), row),
                    keys,
                    starts + (batch_start - start),
                    ends + (batch_start - start),
                )
            )
    if not run_batches:
        return make_occurrences(0)
    rows, keys, starts, ends = map(np.concatenate, zip(*run_batches))
    # In periodic text the anchor's position advances every period but its hash stays the same, so merge those runs.
    is_run_start = group_start_mask(
        rows, keys, starts // max(1, (window - anchor_bytes) // 2)
    )
    is_run_end = np.roll(is_run_start, -1)
    span_fields = {
        "doc_id": rows[is_run_start],
        "start": starts[is_run_start],
        "length": ends[is_run_end] - starts[is_run_start],
    }
    # Minimum hashes all have leading zeros, so rehash them to keep them from landing in the same bucket.
    return make_occurrences(
        np.count_nonzero(is_run_start),
        key=mix64(keys[is_run_start]),
        repeated=~is_run_end[is_run_start],
        **span_fields,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and each new anchor's hash. Ties go to the leftmost."""
    powers, inverse_powers, positions = _rolling_hash_tables(
        _WINDOWS_PER_BATCH + window
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    num_hashes = len(prefix_sums) - anchor_bytes
    hashes = mix64(
        (prefix_sums[anchor_bytes:] - prefix_sums[:num_hashes])
        * inverse_powers[:num_hashes]
    )
    minima = hashes & ~_POSITION_MASK | positions[:num_hashes]
    covered = 1
    hashes_per_window = window - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    change_offsets = np.flatnonzero(group_start_mask(minima))
    return change_offsets, hashes[minima[change_offsets] & _POSITION_MASK]


@cache
def _rolling_hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return (
        np.cumprod(np.full(size, GOLDEN_RATIO_64)),
        np.cumprod(np.full(size, inverse)),
        np.arange(size, dtype=np.uint64),
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the texts that have runs with a repeated anchor, along with those runs. The search shuffles hashes, not text."""
    anchor_bytes = (window + 1) // 2
    expected_windows_per_run = (window - anchor_bytes) // 2 + 1
    num_buckets = partition_count(
        texts.sparkSession,
        total_text_bytes(texts) // expected_windows_per_run,
        RECORDS_PER_BUCKET,
    )

    def generate_runs(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in chunk_batches(batches, TEXT, _CHUNK_BYTES):
            runs = find_anchored_runs(chunk[TEXT], window, anchor_bytes)
            runs["doc_id"] = chunk[DOC_ID].to_numpy()[runs["doc_id"]]
            yield runs

    def group_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(_group_runs_by_document(read_partition_occurrences(batches))),
            [DOC_ID, "runs"],
        )

    repeated = find_repeated_occurrences(
        texts.sortWithinPartitions(DOC_ID), generate_runs, num_buckets
    )
    runs = store(
        repeated.mapInArrow(group_by_document, f"doc_id long, runs {_RUNS_TYPE}")
    )
    candidates = texts.join(
        broadcast_if_small(runs.select(DOC_ID), 32), DOC_ID, "left_semi"
    )
    candidates = candidates.select(
        DOC_ID, lit(0).alias("start"), col(TEXT).cast("binary").alias("passage")
    )
    return candidates.join(runs.hint("merge"), DOC_ID)


def _resplit_passages(passages: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    def append_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "runs",
                _group_runs_by_document(
                    find_anchored_runs(batch["passage"], window, anchor_bytes)
                )[1],
            )

    return passages.select(DOC_ID, "start", "passage").mapInArrow(
        append_runs, _WITH_RUNS_SCHEMA
    )


def _group_runs_by_document(runs: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    fields = [runs["key"].astype(np.int64), runs["start"].copy(), runs["length"].copy()]
    return collect_lists_by_key(
        runs["doc_id"],
        pa.StructArray.from_arrays(fields, ["anchor", "offset", "length"]),
    )


def _extract_regions(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract the regions covered by each text's runs, keeping row size bounded regardless of text length."""
    for chunk in chunk_batches(batches, "passage", _CHUNK_BYTES // 16):
        (data, offsets), rows = (
            flatten_bytes(chunk["passage"]),
            chunk["runs"].value_parent_indices().to_numpy(),
        )
        anchors, starts, lengths = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        is_region_start = group_start_mask(rows, starts // _REGION_BYTES) | (
            starts > np.roll(starts + lengths, 1)
        )
        region_ids = np.cumsum(is_region_start) - 1
        region_starts = starts[is_region_start]
        region_rows = rows[is_region_start]
        region_sizes = (starts + lengths)[np.roll(is_region_start, -1)] - region_starts
        runs = make_occurrences(
            len(rows),
            key=anchors,
            doc_id=region_ids,
            start=starts - region_starts[region_ids],
            length=lengths,
        )
        yield pa.record_batch(
            {
                DOC_ID: chunk[DOC_ID].take(region_rows),
                "start": chunk["start"].to_numpy()[region_rows] + region_starts,
                "passage": to_binary_array(
                    data[
                        concat_ranges(
                            offsets[region_rows] + region_starts, region_sizes
                        )
                    ],
                    lengths_to_offsets(region_sizes),
                ),
                "runs": _group_runs_by_document(runs)[1],
            }
        )


def _explode_passages(with_runs: DataFrame) -> DataFrame:
    """Return one row per passage. Passages overlap by nearly a window, so regions are materialized and sliced on read."""
    return (
        store(with_runs.mapInArrow(_extract_regions, _WITH_RUNS_SCHEMA))
        .select(DOC_ID, "start", "passage", inline("runs"))
        .select(
            DOC_ID,
            (col("start") + col("offset")).alias("start"),
            "anchor",
            substring("passage", col("offset") + 1, col("length")).alias("passage"),
        )
    )
