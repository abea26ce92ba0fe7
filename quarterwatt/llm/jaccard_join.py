"""Jaccard similarity self-join on word shingles, using MinHash LSH with Bayesian candidate pruning.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Two documents are a candidate pair if they share an LSH bucket, that is, a band of MinHash values.
3. Each document is assigned to its largest bucket (`home`), so near-duplicates fall into few home buckets.
   These are split into bounded blocks. A tile is a pair of blocks; each candidate pair is in exactly one.
4. Each tile compares MinHash values incrementally and prunes a pair once its posterior probability of
   reaching the threshold is below the tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).
5. Shingles are shuffled only for documents in the remaining pairs, which are then verified exactly.

Counting links requires every tile, but clustering can skip documents that are already connected. When
deduplicating a very large cluster, the number of tiles is therefore linear in its size, not quadratic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from quarterwatt.llm.arrays import (
    to_binary_array,
    flatten_values,
    chunk_batches,
    lengths_to_offsets,
)
from quarterwatt.llm.corpus import DOC_ID, TEXT, deduplicate_by_keep_id, select_texts
from quarterwatt.llm.frames import (
    broadcast_if_small,
    partition_count,
    store,
    with_duplicate_groups,
)
from quarterwatt.llm.links import (
    TILE_REPORT_SCHEMA,
    connected_components,
    assign_clusters,
    build_tile_report,
)
from quarterwatt.llm.minhash import (
    SIGNATURE_DTYPE,
    JaccardSettings,
    intersection_sizes,
    filter_candidate_pairs,
    shingle_sets,
    minhash_signatures,
)

BLOCK_ROWS = 512
BLOCK_SHINGLES = 1 << 19
SKEW_THRESHOLD_BLOCKS = 16

_CHUNK_BYTES = 1 << 18
_TILE_KEYS = ["low", "high"]


def cluster_by_jaccard(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return `doc_id`, `n_links` and `class_id` for each row.

    Rows are linked if their similarity is at least the threshold. A text shorter than one shingle only
    matches texts with the same words, and a text with no words matches nothing. Occurrences of a repeated
    row count as linked to each other.
    """
    join = _Join.of(documents, settings, block_rows)
    reports = join.compare(
        join.candidates, join.blocks_of(join.candidates), col("other.blocks")
    )
    return assign_clusters(join.members, DOC_ID, reports)


def drop_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep one row with the smallest id from each `cluster_by_jaccard` cluster, preserving all columns."""
    join = _Join.of(documents, settings, block_rows)
    roots = connected_components(_find_spanning_edges(join)).withColumnRenamed(
        "node", "first_id"
    )
    duplicates_df = join.members.join(roots, "first_id", "left").where(
        isnotnull("root") | (col("copies") > 1)
    )
    return deduplicate_by_keep_id(
        documents,
        duplicates_df.select(DOC_ID, coalesce("root", "first_id").alias("keep_id")),
    )


@dataclass(frozen=True)
class _Join:
    """Materialized intermediate tables used to build tiles.

    members     every row with its sketch, plus the `first_id` and row count (`copies`) of its shingle set
    entries     one row per representative document and LSH `bucket` that it shares with another
    candidates  the members that appear in `entries`, with their `home` bucket
    """

    texts: DataFrame
    members: DataFrame
    entries: DataFrame
    candidates: DataFrame
    settings: JaccardSettings
    block_rows: int

    @classmethod
    def of(
        cls, documents: DataFrame, settings: JaccardSettings, block_rows: int
    ) -> "_Join":
        texts = select_texts(documents)
        members = store(
            with_duplicate_groups(
                store(_compute_sketches(texts, settings)), ["digest"], DOC_ID
            ).drop("digest")
        )
        representatives = members.where(col(DOC_ID) == col("first_id"))
        entries = _find_candidate_buckets(representatives, settings)
        home_buckets = entries.groupBy(DOC_ID).agg(
            F.max(struct("count", "bucket"))["bucket"].alias("home")
        )
        candidates = store(
            representatives.join(home_buckets, DOC_ID).dropDuplicates([DOC_ID])
        )
        return cls(texts, members, entries, candidates, settings, block_rows)

    def blocks_of(self, candidates: DataFrame) -> DataFrame:
        """Compute and materialize the number of `blocks` for each `home` bucket."""
        required_blocks = greatest(
            count("*") / self.block_rows, F.sum("size") / BLOCK_SHINGLES
        )
        return store(
            candidates.groupBy("home").agg(ceil(required_blocks).alias("blocks"))
        )

    def compare(
        self, candidates: DataFrame, blocks: DataFrame, block_limit: Column
    ) -> DataFrame:
        """Compare each candidate with the first `block_limit` blocks of each `other` home and return tile reports."""
        tile_assignments = _assign_tiles(
            self.entries, candidates.join(blocks, "home"), block_limit
        )
        return _verify_candidates(
            store(_prune(tile_assignments, self.settings)), self.texts, self.settings
        )


def _find_spanning_edges(join: _Join) -> DataFrame:
    """Return `node` to `parent` edges that have the same connected components as the full similarity graph.

    If any home bucket is skewed, a first pass compares each block with the first block of its bucket, and
    the first blocks with each other. Each large cluster found becomes its own home bucket, whose blocks
    do not need to be compared with each other in the second pass.
    """
    block_counts = join.blocks_of(join.candidates)
    all_blocks = col("other.blocks")
    is_same_home = col("other.home") == col("home")
    if not block_counts.where(col("blocks") > SKEW_THRESHOLD_BLOCKS).count():
        return store(join.compare(join.candidates, block_counts, all_blocks))

    first_pass_limit = when(
        col("block") == 0, when(is_same_home, all_blocks).otherwise(1)
    ).otherwise(is_same_home.cast("int"))
    roots = connected_components(
        store(join.compare(join.candidates, block_counts, first_pass_limit))
    )
    clustered_df = join.candidates.join(
        roots.withColumnRenamed("node", DOC_ID), DOC_ID, "left"
    )
    clustered_df = store(
        clustered_df.withColumn("root", xxhash64(coalesce("root", DOC_ID)))
    )
    large_clusters = join.blocks_of(clustered_df.withColumn("home", col("root"))).where(
        col("blocks") > 1
    )
    large_clusters = broadcast_if_small(
        large_clusters.select(
            col("home").alias("root"), col("home").alias("class_home")
        )
    )
    reassigned_df = clustered_df.join(large_clusters, "root", "left").withColumn(
        "home", coalesce("class_home", "home")
    )
    second_pass_limit = when(is_same_home & isnotnull("class_home"), 0).otherwise(
        all_blocks
    )
    return (
        store(
            join.compare(
                reassigned_df, join.blocks_of(reassigned_df), second_pass_limit
            )
        )
        .select("node", "parent")
        .union(roots)
    )


def _compute_sketches(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute the size, digest and MinHash signature of each shingle set.

    Empty sets use the document id as their digest, so they are not grouped as duplicates.
    """

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, TEXT, _CHUNK_BYTES):
            sets = shingle_sets(chunk[TEXT], settings.shingle_words)
            signatures = minhash_signatures(sets, settings.values)
            yield pa.record_batch(
                {
                    DOC_ID: chunk[DOC_ID],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "signature": to_binary_array(
                        signatures.ravel(), np.arange(len(sets) + 1) * settings.values
                    ),
                }
            )

    sketches = texts.mapInArrow(
        sketch_batches, "doc_id long, size long, digest binary, signature binary"
    )
    fallback_digest = col(DOC_ID).cast("string").cast("binary")
    return sketches.withColumn(
        "digest", when(col("size") > 0, col("digest")).otherwise(fallback_digest)
    )


def _find_candidate_buckets(
    representatives: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Materialize one row per `doc_id` and LSH `bucket`, with the bucket's `count`, excluding singleton buckets."""
    band_bytes = settings.band_values * SIGNATURE_DTYPE.itemsize
    band_starts = range(1, settings.bands * band_bytes, band_bytes)
    band_hashes = [
        xxhash64(lit(start), substring("signature", start, band_bytes))
        for start in band_starts
    ]
    entries = representatives.where(col("size") > 0).select(
        DOC_ID, explode(array(*band_hashes)).alias("bucket")
    )
    buckets = store(entries.groupBy("bucket").count().where(col("count") > 1))
    return store(entries.join(buckets, "bucket"))


def _assign_tiles(
    entries: DataFrame, candidates: DataFrame, block_limit: Column
) -> DataFrame:
    """Return one row per document and tile in which the document may have a candidate pair."""
    homes_by_bucket = (
        entries.join(candidates, DOC_ID)
        .select("bucket", struct("home", "blocks").alias("other"))
        .distinct()
    )
    target_homes = (
        entries.join(store(homes_by_bucket), "bucket")
        .select(DOC_ID, "other")
        .distinct()
    )
    tile_assignments = (
        target_homes.join(candidates, DOC_ID)
        .withColumn("block", pmod(xxhash64(DOC_ID), col("blocks")))
        .where(block_limit > 0)
        .withColumn("other_block", explode(sequence(lit(0), block_limit - 1)))
    )
    block_id = xxhash64("home", "block")
    other_block_id = xxhash64("other.home", "other_block")
    tile_keys = [
        least(block_id, other_block_id).alias("low"),
        greatest(block_id, other_block_id).alias("high"),
    ]
    return tile_assignments.select(
        *tile_keys, block_id.alias("own"), DOC_ID, "copies", "signature"
    )


def _prune(seats: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Prune candidate pairs and return the tile assignments that are still part of a pair.

    `partners` is a bitmap with one bit per remaining document in the tile, ordered by id.
    """

    def prune_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(DOC_ID)
        signatures = flatten_values(tile["signature"], SIGNATURE_DTYPE)[0].reshape(
            len(tile), -1
        )
        block_ids = tile["own"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        pair_mask = (left[:, None] < right) | (low != high)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = filter_candidate_pairs(
            signatures[left], signatures[right], pair_mask, settings
        )
        paired_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        bitmaps = np.packbits(adjacency[np.ix_(paired_indices, paired_indices)], axis=1)
        partners = to_binary_array(
            bitmaps.ravel(), np.arange(len(paired_indices) + 1) * bitmaps.shape[1]
        )
        return (
            tile.select([*_TILE_KEYS, DOC_ID, "copies"])
            .take(paired_indices)
            .append_column("partners", partners)
        )

    return _group_by_tile(seats).applyInArrow(
        prune_tile, "low long, high long, doc_id long, copies long, partners binary"
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, TEXT, _CHUNK_BYTES):
            sets = shingle_sets(chunk[TEXT], settings.shingle_words)
            packed = to_binary_array(
                np.concatenate(sets),
                lengths_to_offsets([len(shingles) for shingles in sets]),
            )
            yield pa.record_batch({DOC_ID: chunk[DOC_ID], "shingles": packed})

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, unique_indices = np.unique(tile[DOC_ID].to_numpy(), return_index=True)
        tile = tile.take(unique_indices)
        left, right = np.nonzero(
            np.unpackbits(
                flatten_values(tile["partners"], "u1")[0].reshape(len(tile), -1), axis=1
            )
        )
        shingles, offsets = flatten_values(tile["shingles"], np.uint64)
        sizes = np.diff(offsets)
        intersections = intersection_sizes(shingles, sizes)[left, right]
        is_match = (
            intersections / (sizes[left] + sizes[right] - intersections)
            >= settings.threshold
        )
        return build_tile_report(
            ids, tile["copies"].to_numpy(), left[is_match], right[is_match]
        )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(DOC_ID).distinct(), 32),
        DOC_ID,
        "left_semi",
    )
    shingles_df = candidate_texts.mapInArrow(
        shingle_batches, "doc_id long, shingles binary"
    )
    candidates_with_shingles = candidates.join(shingles_df.hint("merge"), DOC_ID)
    return _group_by_tile(candidates_with_shingles).applyInArrow(
        verify_tile, TILE_REPORT_SCHEMA
    )


def _group_by_tile(seats: DataFrame) -> GroupedData:
    """Group by tile with a fixed partition count. Tiles are small but CPU-heavy, so AQE must not coalesce them."""
    return seats.repartition(partition_count(seats.sparkSession), *_TILE_KEYS).groupBy(
        *_TILE_KEYS
    )
