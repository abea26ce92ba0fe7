"""Write and read a corpus as Huffman-coded token ids.

The output directory contains `code.json`, with the block size and the code length of each token id, and
`shards`, whose files are ordered by ascending `doc_id`. Records are stored as Parquet so that Spark's writer
can commit them on any file system and readers can skip to a `doc_id`. Each record is one document:

    doc_id, start   document id, and the total token count of all preceding documents
    n_tokens        token count, including the end-of-sequence (EOS) token
    checkpoints     bit offset in `payload` at which each block of tokens starts
    payload         Huffman codes, most significant bit first
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, percentile_approx

from quarterwatt.cluster import ship_package
from quarterwatt.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_values,
    chunk_batches,
    lengths_to_offsets,
    concat_ranges,
)
from quarterwatt.llm.corpus import DOC_ID, select_texts
from quarterwatt.llm.frames import partition_count, store
from quarterwatt.llm.huffman import HuffmanCode, limited_code_lengths
from quarterwatt.llm.tokenizing import Vocabulary
from quarterwatt.storage import files

MAX_SHARDS = 100_000

_CHUNK_BYTES = 1 << 20
_RECORD_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, payload binary"
)
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary, shard int, shard_start long"


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    max_bits: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize documents and write them to a new directory, with one Huffman code built from global token counts.

    A null or empty text is encoded as just the EOS token. Duplicate rows are not deduplicated. Each shard
    holds up to roughly `shard_tokens` tokens, unless the shard count is capped at MAX_SHARDS.
    """
    spark = documents.sparkSession
    id_type = np.dtype("<u2" if vocabulary.size <= 1 << 16 else "<u4")
    tokenize = partial(_tokenize, vocabulary, id_type)
    tokens = store(
        select_texts(documents).mapInArrow(
            tokenize, "doc_id long, n_tokens long, ids binary"
        )
    )
    code_lengths = limited_code_lengths(
        _count_token_ids(tokens, vocabulary.size, id_type), max_bits
    )
    last_ids, shard_starts = _plan_shards(tokens, shard_tokens)

    encode = partial(
        _encode,
        HuffmanCode(code_lengths),
        id_type,
        block_tokens,
        last_ids,
        shard_starts,
    )
    sharded = tokens.mapInArrow(encode, _ENCODED_SCHEMA).repartitionById(
        len(last_ids) + 1, "shard"
    )
    cumulative_window = (
        Window.partitionBy("shard")
        .orderBy(DOC_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        col("shard_start") + F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )
    records = sharded.withColumn("start", start).sortWithinPartitions("shard", DOC_ID)
    records = records.select(DOC_ID, "start", "n_tokens", "checkpoints", "payload")
    records.write.parquet(f"{path}/shards", compression="none")
    metadata = {
        "block_tokens": block_tokens,
        "end_id": vocabulary.end_id,
        "code_lengths": code_lengths.tolist(),
    }
    files.write_bytes(spark, f"{path}/code.json", json.dumps(metadata).encode())


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32), optionally for an inclusive `doc_id` range."""
    ship_package(spark)
    metadata = json.loads(files.read_bytes(spark, f"{path}/code.json"))
    code = HuffmanCode(np.array(metadata["code_lengths"], np.uint8))
    records = spark.read.schema(_RECORD_SCHEMA).parquet(f"{path}/shards")
    if id_range:
        records = records.where(col(DOC_ID).between(*id_range))
    decode = partial(_decode, code, metadata["block_tokens"])
    return records.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_ids(
    tokens: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(vocab_size, np.int64)
        for chunk in chunk_batches(batches, "ids", _CHUNK_BYTES):
            histogram += np.bincount(
                flatten_values(chunk["ids"], id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(histogram), "uses": histogram[histogram > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _plan_shards(tokens: DataFrame, shard_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the last `doc_id` of every shard except the final one, and each shard's starting token offset."""
    total_tokens = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    num_shards = min(
        partition_count(tokens.sparkSession, total_tokens, shard_tokens), MAX_SHARDS
    )
    probabilities = lit(np.arange(1, num_shards + 1) / num_shards)
    quantiles = (
        tokens.agg(
            percentile_approx(DOC_ID, probabilities, max(1000, 10 * num_shards))
        ).first()[0]
        or []
    )
    last_ids = np.unique(np.array(quantiles[:-1], np.int64))

    @arrow_udf("long")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(last_ids, doc_ids.to_numpy()))

    totals = (
        tokens.groupBy(assign_shard(DOC_ID).alias("shard"))
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
    )
    shard_sizes = np.zeros(len(last_ids) + 1, np.int64)
    shard_sizes[totals["shard"].to_numpy()] = totals["size"].to_numpy()
    return last_ids, lengths_to_offsets(shard_sizes)


def _tokenize(
    vocabulary: Vocabulary, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in vocabulary.encode(batches):
        packed_ids = to_binary_array(token_ids.astype(id_type), offsets)
        yield pa.record_batch(
            {DOC_ID: doc_ids, "n_tokens": np.diff(offsets), "ids": packed_ids}
        )


def _encode(
    code: HuffmanCode,
    id_type: np.dtype,
    block_tokens: int,
    last_ids: np.ndarray,
    shard_starts: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "ids", _CHUNK_BYTES // 8):
        token_ids, offsets = flatten_values(chunk["ids"], id_type)
        data, byte_offsets, bit_offsets = code.encode(token_ids, offsets)
        block_counts = -(-np.diff(offsets) // block_tokens)
        block_starts = (
            np.repeat(offsets[:-1], block_counts)
            + concat_ranges(0, block_counts) * block_tokens
        )
        checkpoints = bit_offsets[block_starts] - 8 * np.repeat(
            byte_offsets[:-1], block_counts
        )
        shard_ids = np.searchsorted(last_ids, chunk[DOC_ID].to_numpy())
        yield pa.record_batch(
            {
                DOC_ID: chunk[DOC_ID],
                "n_tokens": chunk["n_tokens"],
                "checkpoints": pa.ListArray.from_arrays(
                    lengths_to_offsets(block_counts).astype(np.int32), checkpoints
                ),
                "payload": to_binary_array(data, byte_offsets),
                "shard": shard_ids.astype(np.int32),
                "shard_start": shard_starts[shard_ids],
            }
        )


def _decode(
    code: HuffmanCode, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "payload", _CHUNK_BYTES):
        data, byte_offsets = flatten_bytes(chunk["payload"])
        token_counts = chunk["n_tokens"].to_numpy()
        block_counts = chunk["checkpoints"].value_lengths().to_numpy()
        checkpoints = chunk["checkpoints"].flatten().to_numpy() + 8 * np.repeat(
            byte_offsets[:-1], block_counts
        )
        block_sizes = np.minimum(
            np.repeat(token_counts, block_counts)
            - concat_ranges(0, block_counts) * block_tokens,
            block_tokens,
        )
        token_ids = code.decode(data, checkpoints, block_sizes).astype(
            "<u4", copy=False
        )
        yield chunk.select([DOC_ID, "start", "n_tokens"]).append_column(
            "ids", to_binary_array(token_ids, lengths_to_offsets(token_counts))
        )
