"""Helpers for sorted lists of disjoint, half-open spans that mark the ranges to remove from a text."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, coalesce, lit, size

from quarterwatt.llm.arrays import group_start_mask
from quarterwatt.llm.corpus import DOC_ID
from quarterwatt.llm.frames import broadcast_if_small

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans_by_key(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent spans per key, returning the distinct keys and a span list for each."""
    order = np.lexsort((starts, keys))
    keys = keys[order]
    starts = starts[order]
    ends = ends[order]
    key_offsets = np.cumsum(group_start_mask(keys)) << 32
    running_max_end = np.maximum.accumulate(key_offsets + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (key_offsets + starts)[1:] > running_max_end[:-1]
    bounds = [
        starts[is_new_span].astype(np.int32),
        (running_max_end - key_offsets)[np.roll(is_new_span, -1)].astype(np.int32),
    ]
    return collect_lists_by_key(
        keys[is_new_span], pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def collect_lists_by_key(
    keys: np.ndarray, values: pa.Array
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct keys and a list of values for each. The input must already be grouped by key."""
    group_starts = np.flatnonzero(group_start_mask(keys))
    return keys[group_starts], pa.ListArray.from_arrays(
        np.append(group_starts, len(keys)).astype(np.int32), values
    )


def slices_outside_spans(content: Sequence, spans: list[dict]) -> Iterator[Sequence]:
    """Yield the non-empty slices of `content` that are not covered by any span."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(content)]
    return (content[start:end] for start, end in zip(starts, ends) if start < end)


def with_spans(texts: DataFrame, removal_spans: DataFrame) -> DataFrame:
    """Left-join `spans` from a materialized DataFrame onto the texts, defaulting to an empty array."""
    joined = texts.join(
        broadcast_if_small(removal_spans, 64 + 32 * size("spans")), DOC_ID, "left"
    )
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def total_span_length(spans_col: str) -> Column:
    """Sum the lengths of the spans in an array column."""
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
