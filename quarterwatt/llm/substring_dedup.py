"""Deduplicate repeated word windows (n-grams) using prefix doubling.

The first level compares all windows of a short seed length across the corpus. A longer window can only
repeat if both of its halves do, so each later level considers only those candidates and derives their
hashes from the hashes of the halves, without rereading the texts. The last level compares both 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quarterwatt.llm.arrays import (
    combine_hashes,
    group_start_mask,
    chunk_batches,
    concat_ranges,
)
from quarterwatt.llm.corpus import DOC_ID, TEXT, select_texts, total_text_bytes
from quarterwatt.llm.frames import partition_count, store
from quarterwatt.llm.occurrences import (
    RECORDS_PER_BUCKET,
    Batches,
    find_repeated_occurrences,
    make_occurrences,
    read_partition_occurrences,
)
from quarterwatt.llm.spans import (
    SPANS_TYPE,
    slices_outside_spans,
    merge_spans_by_key,
    total_span_length,
    with_spans,
)
from quarterwatt.llm.words import Words, window_hashes

_CHUNK_BYTES = 4 << 20
_TYPICAL_WORD_BYTES = 6


def remove_repeated_windows(
    documents: DataFrame, window_words: int = 20, seed_words: int = 5
) -> DataFrame:
    """Remove every window that also occurs earlier, either in the same text or in one with a smaller `doc_id`.

    Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` as word offsets, and `text`, the remaining
    words joined by single spaces. Duplicates are detected on the original input, before any removal. A text
    shorter than the window keeps all its words. Duplicate input rows count as one document, and each
    receives the same result.
    """
    texts = select_texts(documents)
    *_, (_, repeats) = _iter_doubling_levels(
        texts, min(seed_words, window_words), window_words
    )
    removal_spans = store(
        repeats.mapInArrow(_collect_duplicate_spans, f"doc_id long, spans {SPANS_TYPE}")
    )
    texts_with_spans = with_spans(texts, removal_spans)
    deduplicated = texts_with_spans.mapInArrow(
        _remove_words, f"doc_id long, spans {SPANS_TYPE}, n_words long, text string"
    )
    return deduplicated.select(
        DOC_ID, "n_words", total_span_length("spans").alias("n_removed"), "spans", TEXT
    )


def longest_repeated_windows(documents: DataFrame, seed_words: int = 5) -> DataFrame:
    """Return the largest repeated window length per document, doubling the length until no repeats remain.

    Documents without repeats are omitted. Because lengths double, `window_words` is more than half the
    length of the document's longest repeated passage.
    """

    def distinct_doc_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {DOC_ID: np.unique(read_partition_occurrences(batches)["doc_id"])}
        )

    repeat_lengths = documents.sparkSession.createDataFrame(
        [], "doc_id long, length int"
    )
    for length, repeats in _iter_doubling_levels(select_texts(documents), seed_words):
        repeat_lengths = repeat_lengths.union(
            repeats.mapInArrow(distinct_doc_ids, "doc_id long").withColumn(
                "length", lit(length)
            )
        )
    return repeat_lengths.groupBy(DOC_ID).agg(F.max("length").alias("window_words"))


def _iter_doubling_levels(
    texts: DataFrame, length: int, max_length: int | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its repeats, grouped by document, until none remain or `max_length` is reached.

    If `max_length` is less than twice the previous length, the two halves of its windows overlap.
    """
    num_buckets = partition_count(
        texts.sparkSession,
        total_text_bytes(texts) // _TYPICAL_WORD_BYTES,
        RECORDS_PER_BUCKET,
    )
    repeats = find_repeated_occurrences(
        texts.sortWithinPartitions(DOC_ID),
        partial(_hash_all_windows, length),
        num_buckets,
    )
    while True:
        yield length, repeats
        if length == max_length or repeats.select("bucket").isEmpty():
            return
        next_length = min(2 * length, max_length or 2 * length)
        extend = partial(
            _extend_windows, next_length - length, next_length == max_length
        )
        length = next_length
        repeats = find_repeated_occurrences(repeats, extend, num_buckets)


def _hash_all_windows(length: int, batches: Batches) -> Iterator[np.ndarray]:
    for chunk in chunk_batches(batches, TEXT, _CHUNK_BYTES):
        words = Words.of(chunk[TEXT])
        window_counts = np.maximum(words.counts - length + 1, 0)
        keys = window_hashes(words.hashes(), length)[
            concat_ranges(words.offsets[:-1], window_counts)
        ]
        doc_ids = np.repeat(chunk[DOC_ID].to_numpy(), window_counts)
        yield make_occurrences(
            len(keys),
            key=keys,
            doc_id=doc_ids,
            start=concat_ranges(0, window_counts),
            length=length,
        )


def _extend_windows(
    shift: int, is_last: bool, batches: Batches
) -> Iterator[np.ndarray]:
    """Combine each repeated window with the window `shift` words later, if that one is also repeated."""
    repeats = read_partition_occurrences(batches)
    positions = (np.cumsum(group_start_mask(repeats["doc_id"])) << 32) + repeats[
        "start"
    ]
    right_indices = np.minimum(
        np.searchsorted(positions, positions + shift), len(positions) - 1
    )
    has_right_half = positions[right_indices] == positions + shift
    left_halves = repeats.compress(has_right_half)
    yield make_occurrences(
        len(left_halves),
        key=combine_hashes(
            left_halves["key"], repeats["key"][right_indices[has_right_half]]
        ),
        check=left_halves["key"] if is_last else 0,
        doc_id=left_halves["doc_id"],
        start=left_halves["start"],
        length=left_halves["length"] + shift,
    )


def _collect_duplicate_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    windows = read_partition_occurrences(batches)
    windows = windows.compress(windows["later"])
    doc_ids, spans = merge_spans_by_key(
        windows["doc_id"], windows["start"], windows["start"] + windows["length"]
    )
    yield pa.record_batch({DOC_ID: doc_ids, "spans": spans})


def _remove_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, TEXT, _CHUNK_BYTES):
        word_counts, cleaned_texts = [], []
        for content, spans in zip(
            chunk[TEXT].cast(pa.large_binary()).to_pylist(), chunk["spans"].to_pylist()
        ):
            words = content.split()
            word_counts.append(len(words))
            cleaned_texts.append(
                b" ".join(
                    b" ".join(part) for part in slices_outside_spans(words, spans)
                )
            )
        columns = [
            chunk[DOC_ID],
            chunk["spans"],
            pa.array(word_counts, pa.int64()),
            pa.array(cleaned_texts, pa.string()),
        ]
        yield pa.record_batch(columns, [DOC_ID, "spans", "n_words", TEXT])
