"""Train one random forest per zone, for all zones in parallel.

Fitting thousands of MLlib forests sequentially would leave the cluster idle. Instead, each zone's rows are
divided into chunks, which are grouped into bundles of bounded size, and its trees are divided into tree
groups (the `grove` column). Splits are chosen from histograms indexed by tree, node, feature and bin. The
histograms are far larger than the input rows, so they are not shuffled if the zone fits in one bundle.
A larger zone takes one pass per tree level to merge the histograms of its bundles. Both paths produce
identical trees.

Bootstrap sampling is determined by a row's position in its zone, and labels are summed as integers, so a
zone's forest is independent of other zones and of the partitioning.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from quarterwatt.cluster import prepare_worker, ship_package, task_count
from quarterwatt.columns import ACTUAL, PREDICTED, ZONE
from quarterwatt.features.feature_set import FeatureSet
from quarterwatt.models.forest import ForestSettings
from quarterwatt.operators.ends import top_n_per_zone
from quarterwatt.operators.splits import SPLIT, TEST, TRAIN, filter_splits
from quarterwatt.operators.timeline import POSITION
from quarterwatt.storage.workspace import materialize

CHUNK_ROWS = 4_096
CHUNKS_PER_BUNDLE = 256
TREES_PER_GROUP = 20

_DRAWS_PER_BATCH = 8_192
_DRAW_BITS = 26
_LABEL_UNIT = 1e-3
_TREE_GROUP_KEYS = [ZONE, "grove"]
_BUNDLE_KEYS = [*_TREE_GROUP_KEYS, "bundle"]
_NODES_SCHEMA = f"{ZONE} bigint, grove bigint, nodes binary"
_VOTES_SCHEMA = (
    f"{ZONE} bigint, {POSITION} bigint, {ACTUAL} double, total double, voters bigint"
)

# A tree group is a [tree, node] array of this dtype. The root is node 1, and the children of n are 2n and 2n + 1.
# A row goes right if its bin for `feature` is at least the threshold `cut`; a `cut` of 0 marks a leaf.
_NODE_DTYPE = np.dtype([("feature", "i2"), ("cut", "i2"), ("mean", "f8")])
# One cell of a tree group's histogram: distinct row count, bootstrap draw count and weighted label sum.
_CELL_DTYPE = np.dtype([("cell", "i8"), ("totals", "f8", 3)])


class _BootstrapSample(NamedTuple):
    """Bootstrap sample for a slice of a tree group, with one entry per sampled (tree, row) pair.

    Each entry has a tree index (`owners`), feature bins (shaped [feature, row]), a draw count and a label.
    """

    trees: slice
    owners: np.ndarray
    bins: np.ndarray
    draws: np.ndarray
    labels: np.ndarray


def predict_per_zone(
    split_df: DataFrame,
    features: FeatureSet,
    settings: ForestSettings,
    chunk_rows: int = CHUNK_ROWS,
    chunks_per_bundle: int = CHUNKS_PER_BUNDLE,
) -> DataFrame:
    """Return `actual` and `predicted` for the test rows of every zone that has training rows.

    `split_df` is a materialized result of `split_chronologically`. A task holds up to `chunks_per_bundle`
    chunks in memory at a time.
    """
    ship_package(split_df.sparkSession)
    num_partitions = task_count(
        split_df.sparkSession,
        split_df.count() * settings.trees,
        least=50_000,
        most=5_000_000,
    )
    tree_group_ids = explode(
        sequence(
            lit(0).cast("long"), lit(math.ceil(settings.trees / TREES_PER_GROUP) - 1)
        )
    )
    chunks = materialize(_build_binned_chunks(split_df, features, settings, chunk_rows))
    large_zones = (
        chunks.where(col("chunk") >= chunks_per_bundle).select(ZONE).distinct()
    )

    def explode_tree_groups(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            floor(col("chunk") / chunks_per_bundle).alias("bundle"),
            tree_group_ids.alias("grove"),
        )

    if large_zones.isEmpty():
        votes = _fit_predict_single_pass(
            explode_tree_groups(chunks), settings, num_partitions
        )
    else:
        small_df, large_df = (
            explode_tree_groups(chunks.join(large_zones, ZONE, how))
            for how in ("left_anti", "left_semi")
        )
        level_wise_votes = _fit_predict_level_wise(
            large_df, len(features.names), settings, num_partitions
        )
        votes = _fit_predict_single_pass(
            small_df, settings, num_partitions
        ).unionByName(level_wise_votes)
    mean_prediction = try_divide(F.sum("total"), F.sum("voters"))
    return materialize(
        votes.groupBy(ZONE, POSITION, ACTUAL).agg(mean_prediction.alias(PREDICTED))
    )


def draw_bootstrap_counts(
    settings: ForestSettings, tree_group_id: int, chunk_id: int, num_rows: int
) -> np.ndarray:
    """Draw Poisson bootstrap counts for a chunk, shaped [tree, row]. Trees beyond `settings.trees` get zeros."""
    draws = np.random.default_rng([settings.seed, tree_group_id, chunk_id]).poisson(
        1, (TREES_PER_GROUP, num_rows)
    )
    draws[settings.trees - tree_group_id * TREES_PER_GROUP :] = 0
    return draws


def _build_binned_chunks(
    split_df: DataFrame, features: FeatureSet, settings: ForestSettings, chunk_rows: int
) -> DataFrame:
    """Group rows into sorted chunks and bin their features, using a sample of each zone's training rows as bin edges."""
    sampled_df = top_n_per_zone(
        filter_splits(split_df, TRAIN),
        settings.max_bins - 1,
        xxhash64(lit(settings.seed), POSITION),
    )
    edges_df = sampled_df.groupBy(ZONE).agg(
        collect_list(features.array()).alias("edges")
    )

    @arrow_udf("binary")
    def to_bins(inputs: pa.Array, edge_rows: pa.Array) -> pa.Array:
        def to_columns(matrix: pa.ListScalar) -> np.ndarray:
            return matrix.values.flatten().to_numpy().reshape(len(matrix), -1).T

        binned = (
            map(np.searchsorted, np.sort(to_columns(edges)), to_columns(values))
            for values, edges in zip(inputs, edge_rows)
        )
        return pa.array(
            [np.array(list(bins), np.int16).tobytes() for bins in binned], pa.binary()
        )

    row_struct = struct(
        POSITION, col(features.label).alias("label"), features.array().alias("inputs")
    )
    chunks = split_df.groupBy(
        ZONE, SPLIT, floor(col(POSITION) / chunk_rows).alias("chunk")
    )
    chunks = chunks.agg(sort_array(collect_list(row_struct)).alias("rows")).join(
        edges_df, ZONE
    )
    bins = to_bins("rows.inputs", "edges").alias("bins")
    return chunks.select(ZONE, SPLIT, "chunk", f"rows.{POSITION}", "rows.label", bins)


def _fit_predict_single_pass(
    chunks: DataFrame, settings: ForestSettings, num_partitions: int
) -> DataFrame:
    """Fit and apply each tree group within a single task, for zones that fit in one bundle."""

    def fit_trees(sample: _BootstrapSample) -> np.ndarray:
        nodes = np.zeros((TREES_PER_GROUP, 2), _NODE_DTYPE)[sample.trees]
        for _ in range(settings.max_depth):
            nodes = _grow_next_level(
                nodes,
                *_build_histogram(nodes, sample, settings),
                len(sample.bins),
                settings,
            )
        return nodes

    def fit_predict(bundle: list[dict]) -> dict:
        train, test = (
            [chunk for chunk in bundle if chunk[SPLIT] == split]
            for split in (TRAIN, TEST)
        )
        return (
            _sum_tree_predictions(
                np.vstack(
                    [
                        fit_trees(sample)
                        for sample in _iter_bootstrap_samples(train, settings)
                    ]
                ),
                test,
            )
            if test
            else {}
        )

    return _apply_per_bundle(chunks, num_partitions, fit_predict, _VOTES_SCHEMA)


def _fit_predict_level_wise(
    chunks: DataFrame, num_features: int, settings: ForestSettings, num_partitions: int
) -> DataFrame:
    """Fit all tree groups one level per pass from the merged histograms of their bundles, then predict."""

    def join_and_apply(
        split: str,
        tree_groups: DataFrame,
        func: Callable[[np.ndarray, list[dict]], dict],
        schema: str,
    ) -> DataFrame:
        joined_df = filter_splits(chunks, split).join(tree_groups, _TREE_GROUP_KEYS)
        return _apply_per_bundle(
            joined_df,
            num_partitions,
            lambda bundle: func(_unpack_nodes(bundle[0]["nodes"]), bundle),
            schema,
        )

    def build_partial_histogram(nodes: np.ndarray, bundle: list[dict]) -> dict:
        packed = []
        for sample in _iter_bootstrap_samples(bundle, settings):
            cells, totals = _build_histogram(nodes[sample.trees], sample, settings)
            histogram = np.empty(len(cells), _CELL_DTYPE)
            histogram["cell"] = (
                cells
                + sample.trees.start * nodes.shape[1] * num_features * settings.max_bins
            )
            histogram["totals"] = totals.T
            packed.append(histogram.tobytes())
        return {name: [bundle[0][name]] for name in (*_TREE_GROUP_KEYS, "nodes")} | {
            "cells": [b"".join(packed)]
        }

    def split_nodes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        nodes = _grow_next_level(*_merge_histograms(batches), num_features, settings)
        yield pa.record_batch(
            {ZONE: [key[0]], "grove": [key[1]], "nodes": [nodes.tobytes()]}
        )

    roots = lit(np.zeros((TREES_PER_GROUP, 2), _NODE_DTYPE).tobytes())
    tree_groups = (
        filter_splits(chunks, TRAIN)
        .select(_TREE_GROUP_KEYS)
        .distinct()
        .withColumn("nodes", roots)
    )
    for _ in range(settings.max_depth):
        histograms = join_and_apply(
            TRAIN,
            tree_groups,
            build_partial_histogram,
            f"{_NODES_SCHEMA}, cells binary",
        )
        tree_groups = materialize(
            histograms.repartition(num_partitions, *_TREE_GROUP_KEYS)
            .groupBy(*_TREE_GROUP_KEYS)
            .applyInArrow(split_nodes, _NODES_SCHEMA)
        )
    return join_and_apply(TEST, tree_groups, _sum_tree_predictions, _VOTES_SCHEMA)


def _apply_per_bundle(
    chunks: DataFrame,
    num_partitions: int,
    func: Callable[[list[dict]], dict],
    schema: str,
) -> DataFrame:
    """Apply `func` to the sorted chunks of each bundle and tree group."""

    def process_bundle(bundle: pa.Table) -> pa.Table:
        prepare_worker()
        rows = bundle.drop_columns([POSITION, "label"]).to_pylist()
        for row, positions, labels in zip(rows, bundle[POSITION], bundle["label"]):
            row |= {
                POSITION: positions.values.to_numpy(),
                "label": labels.values.to_numpy(zero_copy_only=False),
            }
        return pa.table(func(sorted(rows, key=lambda row: row["chunk"])))

    return (
        chunks.repartition(num_partitions, *_BUNDLE_KEYS)
        .groupBy(*_BUNDLE_KEYS)
        .applyInArrow(process_bundle, schema)
    )


def _unpack_nodes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, _NODE_DTYPE).reshape(TREES_PER_GROUP, -1)


def _bins_and_labels(chunks: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    bins = [
        np.frombuffer(chunk["bins"], np.int16).reshape(-1, len(chunk["label"]))
        for chunk in chunks
    ]
    return np.hstack(bins), np.concatenate([chunk["label"] for chunk in chunks])


def _iter_bootstrap_samples(
    chunks: list[dict], settings: ForestSettings
) -> Iterator[_BootstrapSample]:
    """Yield a tree group's bootstrap samples of the chunks, in batches of trees to keep the histograms small."""
    bins, labels = _bins_and_labels(chunks)
    labels, trees_per_batch = np.rint(labels / _LABEL_UNIT), max(
        1, _DRAWS_PER_BATCH // len(labels)
    )
    chunk_draws = (
        draw_bootstrap_counts(
            settings, chunk["grove"], chunk["chunk"], len(chunk["label"])
        )
        for chunk in chunks
    )
    draws = np.hstack([counts.astype(np.uint8) for counts in chunk_draws])
    for start in range(0, TREES_PER_GROUP, trees_per_batch):
        trees = slice(start, start + trees_per_batch)
        tree_ids, row_ids = np.nonzero(draws[trees])
        yield _BootstrapSample(
            trees,
            tree_ids,
            bins.take(row_ids, axis=1),
            draws[trees][tree_ids, row_ids].astype(float),
            labels[row_ids],
        )


def _traverse_trees(
    nodes: np.ndarray, tree_ids: np.ndarray | int, bins: np.ndarray
) -> np.ndarray:
    """Return the leaf node that each row reaches in its tree. `bins` is shaped [feature, row]."""
    row_ids = np.arange(bins.shape[1])
    node_ids = np.ones(bins.shape[1], np.intp)
    tree_offsets = tree_ids * nodes.shape[1]
    all_thresholds = nodes["cut"].ravel()
    feature_offsets = nodes["feature"].astype(np.intp).ravel() * len(row_ids)
    while (
        thresholds := all_thresholds.take(flat_node_ids := tree_offsets + node_ids)
    ).any():
        node_ids = np.where(
            thresholds > 0,
            2 * node_ids
            + (bins.take(feature_offsets.take(flat_node_ids) + row_ids) >= thresholds),
            node_ids,
        )
    return node_ids


def _build_histogram(
    nodes: np.ndarray, sample: _BootstrapSample, settings: ForestSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build a sample's sparse histogram for the deepest tree level, as sorted non-empty cells and their totals."""
    node_ids = _traverse_trees(nodes, sample.owners, sample.bins)
    num_features = len(sample.bins)
    active_rows = np.flatnonzero(node_ids >= nodes.shape[1] // 2)
    flat_node_ids = (sample.owners * nodes.shape[1] + node_ids)[active_rows]
    cells_per_node = num_features * settings.max_bins
    is_occupied = np.bincount(flat_node_ids) > 0
    cells = (
        sample.bins.take(active_rows, axis=1)
        + ((is_occupied.cumsum() - 1) * cells_per_node)[flat_node_ids]
    )
    cells += np.arange(0, cells_per_node, settings.max_bins)[:, None]

    # Pack the row count (high bits) and draw count (low bits) into one weight, so a single sum computes both.
    weights = (
        sample.draws[active_rows] + 2**_DRAW_BITS,
        (sample.draws * sample.labels)[active_rows],
    )
    counts, label_sums = (
        np.bincount(cells.ravel(), np.tile(values, num_features)) for values in weights
    )
    nonempty_cells = np.flatnonzero(counts > 0)
    counts = counts.take(nonempty_cells).astype(np.int64)
    label_sums = label_sums.take(nonempty_cells).astype(np.int64)
    cell_offsets = (~is_occupied).cumsum()[is_occupied] * cells_per_node
    return nonempty_cells + cell_offsets.take(
        nonempty_cells // cells_per_node
    ), np.array([counts >> _DRAW_BITS, counts & 2**_DRAW_BITS - 1, label_sums])


def _merge_histograms(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tree group's nodes, sorted non-empty cells and totals, merging one bundle at a time to limit memory."""
    cells, totals = np.zeros(0, np.int64), np.zeros((3, 0))
    for batch in batches:
        nodes = _unpack_nodes(batch["nodes"][0].as_py())
        for packed in batch["cells"]:
            histogram = np.frombuffer(packed.as_py(), _CELL_DTYPE)
            cells, inverse = np.unique(
                np.append(cells, histogram["cell"]), return_inverse=True
            )
            totals = np.array(
                [
                    np.bincount(inverse, values)
                    for values in np.hstack([totals, histogram["totals"].T])
                ]
            )
    return nodes, cells, totals.astype(np.int64)


def _grow_next_level(
    nodes: np.ndarray,
    cells: np.ndarray,
    totals: np.ndarray,
    num_features: int,
    settings: ForestSettings,
) -> np.ndarray:
    """Split each node of the deepest level to minimize squared error, with the threshold midway between non-empty bins."""
    new_nodes = np.hstack([nodes, np.zeros_like(nodes)])
    is_root = nodes.shape[1] == 2
    if is_root:
        new_nodes["mean"][:, 1] = np.nan
    if not len(cells):
        return new_nodes

    # All features of a node cover the same rows, so subtracting the node's totals resets the cumulative sums per feature.
    cells_per_node = num_features * settings.max_bins
    sizes = np.diff(cells.searchsorted(np.arange(nodes.size + 1) * cells_per_node))
    flat_node_ids = np.flatnonzero(sizes)
    sizes = sizes[sizes > 0]
    feature_starts = cells.searchsorted(
        flat_node_ids[:, None] * cells_per_node
        + np.arange(0, cells_per_node, settings.max_bins)
    )
    node_totals = np.add.reduceat(totals, feature_starts[:, 0], axis=1) // num_features
    left = totals.copy()
    left[:, feature_starts.ravel()[1:]] -= node_totals.repeat(num_features, axis=1)[
        :, :-1
    ]
    right = node_totals.repeat(sizes, axis=1) - left.cumsum(axis=1, out=left)

    draws = left[1].astype(float), np.maximum(right[1], 1).astype(float)
    means = left[2] / draws[0] * _LABEL_UNIT, right[2] / draws[1] * _LABEL_UNIT
    gains = (means[0] - means[1]) ** 2 * (draws[0] * draws[1]) / (draws[0] + draws[1])
    gains *= np.minimum(left[0], right[0]) >= max(1, settings.min_leaf_rows)
    best_splits = _argmax_per_segment(gains, feature_starts[:, 0], sizes)

    if is_root:
        new_nodes["mean"][flat_node_ids // 2, 1] = (
            node_totals[2] / node_totals[1] * _LABEL_UNIT
        )
    tree_ids, parent_ids = np.divmod(
        cells[best_splits] // cells_per_node, nodes.shape[1]
    )
    feature, threshold = np.divmod(
        (cells[best_splits] + cells[best_splits + 1] + 1) // 2, settings.max_bins
    )
    (
        new_nodes["feature"][tree_ids, parent_ids],
        new_nodes["cut"][tree_ids, parent_ids],
    ) = (feature % num_features, threshold)
    (
        new_nodes["mean"][tree_ids, 2 * parent_ids],
        new_nodes["mean"][tree_ids, 2 * parent_ids + 1],
    ) = (means[0][best_splits], means[1][best_splits])
    return new_nodes


def _argmax_per_segment(
    gains: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the index of the first maximum in each segment, skipping segments with no positive gain."""
    max_gains = np.maximum.reduceat(gains, starts)
    max_indices = np.flatnonzero(gains == max_gains.repeat(sizes))
    return max_indices[max_indices.searchsorted(starts[max_gains > 0])]


def _sum_tree_predictions(nodes: np.ndarray, chunks: list[dict]) -> dict:
    """Sum a tree group's predictions per row. Trees with an empty bootstrap sample, as in tiny zones, are excluded."""
    bins, labels = _bins_and_labels(chunks)
    predictions = np.array(
        [
            nodes["mean"][tree_id, _traverse_trees(nodes, tree_id, bins)]
            for tree_id in range(len(nodes))
        ]
    )
    zones = np.full(len(labels), chunks[0][ZONE])
    positions = np.concatenate([chunk[POSITION] for chunk in chunks])
    columns = {
        ZONE: zones,
        POSITION: positions,
        ACTUAL: pa.array(labels, from_pandas=True),
    }
    return columns | {
        "total": np.nansum(predictions, axis=0),
        "voters": np.isfinite(predictions).sum(axis=0),
    }
