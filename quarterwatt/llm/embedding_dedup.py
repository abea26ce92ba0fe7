"""Exact cosine similarity self-join of embeddings within each label.

On the unit sphere, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned to the
Voronoi cell of its nearest pivot. If two vectors in different cells are within the radius, the triangle
inequality implies that their distances to the boundary between those cells sum to at most the radius.
Replicating each vector to the cells whose boundary is within half the radius therefore finds every pair.
Cells are joined independently, and large cells are split into tiles. Pivot choice only affects performance.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    concat,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quarterwatt.cluster import ship_package, spread
from quarterwatt.llm.arrays import group_start_mask, lengths_to_offsets
from quarterwatt.llm.frames import (
    broadcast_if_small,
    partition_count,
    store,
    with_duplicate_groups,
)
from quarterwatt.llm.links import TILE_REPORT_SCHEMA, assign_clusters, build_tile_report

VEC_ID = "vec_id"
MAX_PIVOT_VALUES = 1 << 22

_TOLERANCE = 1e-7
_MAX_MATRIX_CELLS = 1 << 20
_TILE_KEYS = ["space", "cell", "low", "high"]


def cluster_embeddings(
    embeddings: DataFrame,
    least_cosine: float = 0.98,
    cell_rows: int = 1024,
    block_rows: int = 1536,
) -> DataFrame:
    """Cluster embeddings by cosine similarity and return `vec_id`, `n_links` and `class_id` for each row.

    Rows with the same `label` are linked if their cosine similarity is at least `least_cosine`. A row has
    no links if its label is null, or if its `embedding` is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate rows with a valid vector
    are linked to each other. About one pivot is sampled per `cell_rows` vectors, up to a total of
    MAX_PIVOT_VALUES elements across all pivots.
    """
    ship_package(embeddings.sparkSession)
    vectors = _prepare_vectors(embeddings)
    digest = struct(
        *(xxhash64(lit(salt), "space", "vector").alias(salt) for salt in ("one", "two"))
    )
    valid_df = vectors.where(col("space").isNotNull()).withColumn("digest", digest)
    members = store(with_duplicate_groups(valid_df, ["digest"], VEC_ID).drop("digest"))
    representatives = members.where(col(VEC_ID) == col("first_id")).drop("first_id")
    cell_assignments = store(
        _assign_cells(
            representatives,
            _sample_pivots(representatives, cell_rows),
            math.sqrt(2 - 2 * least_cosine),
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, least_cosine)

    tile_assignments = _assign_tiles(cell_assignments, block_rows).repartition(
        partition_count(embeddings.sparkSession), *_TILE_KEYS
    )
    clustered_df = assign_clusters(
        members,
        VEC_ID,
        tile_assignments.groupBy(*_TILE_KEYS).applyInArrow(
            join_tile, TILE_REPORT_SCHEMA
        ),
    )
    invalid_df = vectors.where(col("space").isNull())
    return clustered_df.unionByName(
        invalid_df.select(
            VEC_ID, lit(0).alias("n_links"), col(VEC_ID).alias("class_id")
        )
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Drop null ids and derive the `space` key from dimension and label. The key is null for invalid rows."""
    vector = col("embedding")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    space = when(
        is_valid,
        concat(size(vector).cast("string"), lit(":"), col("label").cast("string")),
    )
    df = embeddings.where(col(VEC_ID).isNotNull())
    return df.select(
        col(VEC_ID).cast("long"), space.alias("space"), vector.alias("vector")
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a float64 matrix and its row norms. Rows are scaled by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_space(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    batch = batch.sort_by([("space", "ascending"), (VEC_ID, "ascending")])
    spaces = batch["space"].to_numpy(zero_copy_only=False)
    offsets = [*np.flatnonzero(group_start_mask(spaces)), len(spaces)]
    return (
        (spaces[start], batch.slice(start, end - start))
        for start, end in zip(offsets, offsets[1:])
    )


def _sample_pivots(vectors: DataFrame, cell_rows: int) -> dict[str, np.ndarray]:
    """Sample unit-length pivots uniformly, so each space gets pivots in proportion to its size."""
    count, max_dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    num_pivots = min(count // cell_rows, MAX_PIVOT_VALUES // (max_dim or 1))
    sample_key = pmod(xxhash64(VEC_ID), lit(max(count, 1)))
    sample = (
        vectors.where(sample_key < 2 * num_pivots)
        .orderBy(sample_key, VEC_ID)
        .limit(num_pivots)
        .toArrow()
        .combine_chunks()
    )
    space_batches = (
        item for batch in sample.to_batches() for item in _split_by_space(batch)
    )
    return {
        space: np.divide(*_to_scaled_matrix(rows["vector"]))
        for space, rows in space_batches
    }


def _assign_cells(
    vectors: DataFrame, pivots: dict[str, np.ndarray], radius: float
) -> DataFrame:
    """Add each vector's nearest cell (`home`) and the cells it is replicated to (`visits`).

    A space without pivots is treated as a single cell.
    """
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def with_cells(rows: pa.RecordBatch, centres: np.ndarray) -> pa.RecordBatch:
        cosines = np.divide(*_to_scaled_matrix(rows["vector"])) @ centres.T
        home_cells = cosines.argmax(axis=1)
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * centres[home_cells] @ centres.T, 0)
        )
        near_boundary = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= pivot_distances * radius / 2 + _TOLERANCE
        )
        near_boundary[np.arange(len(home_cells)), home_cells] = False
        cell_ids = np.nonzero(near_boundary)[1].astype(np.int32)
        replica_cells = pa.ListArray.from_arrays(
            lengths_to_offsets(near_boundary.sum(axis=1)).astype(np.int32), cell_ids
        )
        return rows.append_column(
            "home", pa.array(home_cells, pa.int32())
        ).append_column("visits", replica_cells)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, rows in _split_by_space(batch):
                centres = broadcast_pivots.value.get(
                    space, np.zeros((1, len(rows["vector"][0])))
                )
                chunk_size = max(1, _MAX_MATRIX_CELLS // len(centres))
                yield from (
                    with_cells(rows.slice(start, chunk_size), centres)
                    for start in range(0, len(rows), chunk_size)
                )

    cell_schema = StructType.fromDDL("home int, visits array<int>")
    return spread(vectors).mapInArrow(
        assign_batches, StructType([*vectors.schema, *cell_schema])
    )


def _assign_tiles(cell_assignments: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell's home vectors, then its replicas, into blocks and pair each block with every home block."""
    is_home_cell = col("cell") == col("home")
    exploded_df = cell_assignments.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    block_counts = exploded_df.groupBy("space", "cell").agg(
        ceil(count_if(is_home_cell) / block_rows).alias("residents"),
        ceil(count_if(~is_home_cell) / block_rows).alias("visitors"),
    )
    block_counts = broadcast_if_small(
        store(block_counts.where(col("residents") > 0)), 64 + octet_length("space")
    )
    home_blocks = col("residents")
    replica_blocks = col("visitors")
    row_hash = xxhash64(VEC_ID, "cell")
    block_id = when(is_home_cell, pmod(row_hash, home_blocks)).otherwise(
        home_blocks + pmod(row_hash, replica_blocks)
    )
    other_block_ids = sequence(
        lit(0),
        when(is_home_cell, home_blocks + replica_blocks).otherwise(home_blocks) - 1,
    )
    tile_assignments = (
        exploded_df.join(block_counts, ["space", "cell"])
        .withColumn("own", block_id)
        .withColumn("other", explode(other_block_ids))
    )
    tile_keys = {"low": least("own", "other"), "high": greatest("own", "other")}
    return tile_assignments.withColumns(tile_keys).drop(
        "other", "residents", "visitors"
    )


def _join_tile(table: pa.Table, least_cosine: float) -> pa.Table:
    """Find the pairs in a tile that meet the cosine threshold and return the tile report.

    Two vectors replicated to each other's cells are compared twice, so only the lower cell counts the pair.
    """
    ids, unique_indices = np.unique(table[VEC_ID].to_numpy(), return_index=True)
    (tile,) = table.take(unique_indices).combine_chunks().to_batches()
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    block_ids = tile["own"].to_numpy()
    home_cells = tile["home"].to_numpy()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    vectors, norms = _to_scaled_matrix(tile["vector"])
    cosines = vectors[left] @ vectors[right].T
    cosines /= norms[left] * norms[right].T
    is_match = (cosines >= least_cosine) & ((left[:, None] < right) | (low != high))
    replica_rows = tile["visits"].value_parent_indices().to_numpy()
    replica_cells = tile["visits"].flatten().to_numpy()
    for lower_cell in np.unique(home_cells[home_cells < cell]):
        is_match[
            np.ix_(
                np.isin(left, replica_rows[replica_cells == lower_cell]),
                home_cells[right] == lower_cell,
            )
        ] = False
    left_idx, right_idx = np.nonzero(is_match)
    return build_tile_report(
        ids, tile["copies"].to_numpy(), left[left_idx], right[right_idx]
    )
