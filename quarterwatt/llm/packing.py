"""Pack tokenized documents into fixed-capacity training sequences."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
    xxhash64,
)

from quarterwatt.cluster import ship_package
from quarterwatt.llm.arrays import to_binary_array, concat_ranges
from quarterwatt.llm.corpus import DOC_ID, select_texts
from quarterwatt.llm.frames import hash_range_bucket, store, with_prefix_sum
from quarterwatt.llm.packing_plan import find_best_plan
from quarterwatt.llm.tokenizing import Vocabulary
from quarterwatt.validation import InputError


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents, splitting those longer than `capacity` into full-length pieces and a remainder.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (32-bit little-endian). A null or empty text
    yields one piece containing only the end-of-text token. Duplicate rows yield duplicate pieces.
    """

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in vocabulary.encode(batches):
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    DOC_ID: doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False), piece_offsets
                    ),
                }
            )

    return select_texts(documents).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` using the linear grouping scheme in `packing_plan`.

    A single plan is built from the corpus-wide length histogram. Each piece looks up its placement by its
    rank among pieces of the same length, ordered by a hash of `doc_id` and `piece`. Existing `sequence_id`
    and `offset` columns are replaced and all others are preserved. Raises `InputError` if a `length` is
    null, below 1 or above `capacity`.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    pieces = store(pieces.drop("sequence_id", "offset"))
    plan = spark.sparkContext.broadcast(
        find_best_plan(_length_histogram(pieces, capacity))
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        placements = plan.value.place(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    hashed = pieces.select(
        "length", xxhash64(DOC_ID, "piece").alias("draw"), struct("*").alias("row")
    )
    order_by = ["draw", f"row.{DOC_ID}", "row.piece"]
    ranked = with_prefix_sum(
        hashed,
        "rank",
        lit(1),
        ["length"],
        hash_range_bucket(spark, col("draw")),
        order_by,
    )
    return ranked.select(
        "row", lookup_placement("length", "rank").alias("place")
    ).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", DOC_ID, "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col(f"parts.{DOC_ID}").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise InputError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram
