"""Deduplicate byte substrings by finding maximal repeats in suffix arrays.

The corpus suffix array is built in independent shards. Two suffixes that share a prefix of the minimum
length have the same anchor (see `passages`), so sharding by anchor never splits an LCP interval of that
depth, and a suffix with a unique anchor belongs to no such interval. Suffixes are truncated at the end of
their passage to bound the work per task, so a longer repeat is found as a chain of overlapping pieces.
Hashes are used only to partition the suffixes; every repeat is verified against the actual bytes.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    inline,
    last,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from quarterwatt.llm.arrays import flatten_bytes, chunk_batches, concat_ranges
from quarterwatt.llm.corpus import DOC_ID, TEXT, select_texts
from quarterwatt.llm.frames import partition_count, store
from quarterwatt.llm.occurrences import Batches
from quarterwatt.llm.passages import find_candidate_passages
from quarterwatt.llm.spans import (
    SPANS_TYPE,
    slices_outside_spans,
    merge_spans_by_key,
    total_span_length,
    with_spans,
)
from quarterwatt.llm.suffix_array import EnhancedSuffixArray

HOT_ANCHOR_THRESHOLD = 2048
PASSAGES_PER_SHARD = 512


def find_maximal_repeats(
    documents: DataFrame, least_bytes: int = 200, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: `group_id`, `length`, `doc_id` and `start`, in bytes.

    Repeats never cross document boundaries and may overlap themselves. Pieces with the same occurrences are
    merged, so a long repeat is split across groups only where an entire passage within it occurs more often
    than the repeat itself. All nested repeats are listed, so many near-duplicates produce many rows.
    """

    def find_occurrences(shard: pa.Table) -> pa.Table:
        suffix_array, (data, offsets) = _build_suffix_array(
            shard, least_bytes
        ), flatten_bytes(shard["passage"])
        lengths, first_suffixes, counts = suffix_array.maximal_repeats()
        positions = (
            offsets[suffix_array.passage[first_suffixes]]
            + suffix_array.offset[first_suffixes]
        )
        group_ids = [
            xxhash.xxh3_128_hexdigest(data[pos : pos + length])
            for pos, length in zip(positions, lengths)
        ]
        suffix_indices = concat_ranges(first_suffixes, counts)
        group_indices = np.repeat(np.arange(len(counts)), counts)
        return pa.table(
            {
                "digest": shard["digest"].take(suffix_array.passage[suffix_indices]),
                "offset": suffix_array.offset[suffix_indices],
                "group_id": pa.array(group_ids, pa.string()).take(group_indices),
                "length": lengths[group_indices],
            }
        )

    passages = find_candidate_passages(select_texts(documents), least_bytes, crowd)
    occurrences = _scan_shards(
        passages, find_occurrences, "offset long, group_id string, length long"
    )
    pieces = occurrences.select(
        "group_id", "length", DOC_ID, (col("start") + col("offset")).alias("start")
    )
    return _merge_overlapping_groups(store(pieces.distinct()))


def remove_repeats(
    documents: DataFrame, least_bytes: int = 200, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove all occurrences, including the first, of every repeated substring of at least `least_bytes` bytes.

    Returns `doc_id`, `n_bytes`, `n_removed`, the removed `spans`, and the remaining bytes as `kept`, which is
    binary because a span may end inside a multibyte character. Texts shorter than `least_bytes` are unchanged.
    Duplicate input rows count as one document, and each receives the same result.
    """

    def find_repeated_spans(shard: pa.Table) -> pa.Table:
        suffix_array = _build_suffix_array(shard, least_bytes)
        lengths, first_suffixes, counts = suffix_array.maximal_repeats()
        suffix_indices = concat_ranges(first_suffixes, counts)
        starts = suffix_array.offset[suffix_indices]
        rows, spans = merge_spans_by_key(
            suffix_array.passage[suffix_indices],
            starts,
            starts + np.repeat(lengths, counts),
        )
        return pa.table({"digest": shard["digest"].take(rows), "spans": spans})

    texts = select_texts(documents)
    passage_spans = _scan_shards(
        find_candidate_passages(texts, least_bytes, crowd),
        find_repeated_spans,
        f"spans {SPANS_TYPE}",
    )
    passage_spans = passage_spans.select(
        DOC_ID, col("start").alias("base"), inline("spans")
    )
    absolute_span = struct(
        *((col("base") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    doc_spans = passage_spans.groupBy(DOC_ID).agg(
        collect_list(absolute_span).alias("spans")
    )
    removal_spans = store(
        doc_spans.mapInArrow(_merge_spans, f"doc_id long, spans {SPANS_TYPE}")
    )
    texts_with_spans = with_spans(texts, removal_spans).withColumn(
        "n_bytes", octet_length(TEXT).cast("long")
    )
    deduplicated = texts_with_spans.mapInArrow(
        _remove_bytes, f"doc_id long, spans {SPANS_TYPE}, n_bytes long, kept binary"
    )
    return deduplicated.select(
        DOC_ID,
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        "spans",
        "kept",
    )


def _scan_shards(
    passages: DataFrame, scan_fn: Callable[[pa.Table], pa.Table], result_schema: str
) -> DataFrame:
    """Scan each distinct passage once and join the results back to all its occurrences (`doc_id`, `start`)."""
    num_shards = max(1, math.ceil(passages.count() / PASSAGES_PER_SHARD))
    distinct_passages = passages.groupBy("anchor", "passage").agg(
        _has_multiple_positions().alias("has_copy")
    )
    distinct_passages = distinct_passages.select(
        pmod(xxhash64("anchor"), lit(num_shards)).alias("shard"), "passage", "has_copy"
    )
    sharded = distinct_passages.repartition(
        partition_count(passages.sparkSession), "shard"
    ).withColumn("digest", _passage_digest())
    results = store(
        sharded.groupBy("shard").applyInArrow(
            scan_fn, f"digest binary, {result_schema}"
        )
    )
    return passages.select(DOC_ID, "start", _passage_digest().alias("digest")).join(
        results.hint("merge"), "digest"
    )


def _merge_overlapping_groups(pieces: DataFrame) -> DataFrame:
    """Merge overlapping groups whose occurrences have the same relative offsets in the same documents."""
    first_starts = store(
        pieces.groupBy("group_id").agg(
            F.min(struct(DOC_ID, "start"))["start"].alias("first")
        )
    )
    pattern_hash = bit_xor(xxhash64(DOC_ID, col("start") - col("first"))).alias(
        "pattern"
    )
    groups = (
        pieces.join(first_starts, "group_id")
        .groupBy("group_id", "first", "length")
        .agg(pattern_hash)
    )
    window_spec = Window.partitionBy("pattern").orderBy("first", "length")
    end = col("first") + col("length")
    overlaps_previous = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("first")
    merged_groups = (
        groups.withColumn(
            "head", when(overlaps_previous, None).otherwise(col("group_id"))
        )
        .withColumn("head", last("head", ignorenulls=True).over(window_spec))
        .groupBy(col("head").alias("group_id"))
        .agg((F.max(end) - F.min("first")).alias("length"))
    )
    return store(merged_groups).join(pieces.drop("length"), "group_id")


def _has_multiple_positions() -> Column:
    return (F.min(DOC_ID) < F.max(DOC_ID)) | (F.min("start") < F.max("start"))


def _passage_digest() -> Column:
    return unhex(substring(sha2("passage", 256), 1, 32))


def _build_suffix_array(shard: pa.Table, least_bytes: int) -> EnhancedSuffixArray:
    return EnhancedSuffixArray.build(
        *flatten_bytes(shard["passage"]), shard["has_copy"].to_numpy(), least_bytes
    )


def _merge_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch[DOC_ID].take(batch["spans"].value_parent_indices()).to_numpy()
        starts, ends = (
            bounds.to_numpy() for bounds in batch["spans"].flatten().flatten()
        )
        yield pa.record_batch(
            list(merge_spans_by_key(doc_ids, starts, ends)), [DOC_ID, "spans"]
        )


def _remove_bytes(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, TEXT, 1 << 22):
        rows = zip(
            chunk[TEXT].cast(pa.large_binary()).to_pylist(), chunk["spans"].to_pylist()
        )
        remaining_bytes = pa.array(
            [b"".join(slices_outside_spans(content, spans)) for content, spans in rows],
            pa.binary(),
        )
        yield chunk.drop_columns(TEXT).append_column("kept", remaining_bytes)
