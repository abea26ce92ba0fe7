"""Aggregate the per-tile matches of a similarity join into a cluster id and link count for each row.

Matched pairs are never shuffled. Each tile reports one row per linked node, with its link count and the
smallest reachable id within that tile. Output is therefore linear in cluster size, not quadratic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from quarterwatt.llm.frames import store

TILE_REPORT_SCHEMA = "node long, links long, parent long"


def build_tile_report(
    ids: np.ndarray, duplicate_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Summarise the edges between rows `left[i]` and `right[i]` as a link count and local root per linked node.

    `ids` must be sorted in ascending order. `duplicate_counts` is the number of rows that each id represents.
    """
    link_counts = np.bincount(left, duplicate_counts[right], len(ids)) + np.bincount(
        right, duplicate_counts[left], len(ids)
    )
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": ids[has_links],
            "links": link_counts[has_links].astype(np.int64),
            "parent": ids[roots[has_links]],
        }
    )


def assign_clusters(
    members: DataFrame, id_column: str, reports: DataFrame
) -> DataFrame:
    """Return the id, `n_links` and `class_id` (the smallest id in its component) for each row of `members`.

    `members` is the materialized output of `with_duplicate_groups`. Reports only reference representatives
    (`first_id`). Duplicates are linked to each other and inherit all links of their representative.
    """
    reports = store(reports)
    link_counts = reports.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = store(
        link_counts.join(connected_components(reports), "node", "left")
    ).withColumnRenamed("node", "first_id")
    return members.join(linked_nodes, "first_id", "left").select(
        id_column,
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("root", "first_id").alias("class_id"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its connected component.

    Edges must satisfy `parent <= node`. Each iteration attaches a node and its other parents to its smallest
    parent, or to that parent's own smallest parent (pointer jumping). Path lengths halve until every
    component is a star. A high-degree root only appears as a join key between materialized tables, so
    adaptive query execution can split the skewed partitions.
    """
    node = col("node")
    parent = col("parent")
    root = col("root")
    edges = edges.where(node != parent).select(node, parent)
    while True:
        min_parent = F.min(parent).over(Window.partitionBy("node"))
        rooted_edges = store(edges.distinct().withColumn("root", min_parent))
        grandparents = (
            rooted_edges.where(parent == root)
            .select("node", "root")
            .toDF("root", "above")
        )
        joined_edges = rooted_edges.join(grandparents, "root", "left")
        if not joined_edges.where((parent != root) | isnotnull("above")).count():
            return rooted_edges.select("node", "root")
        edges = joined_edges.select(
            when(parent == root, node).otherwise(parent), coalesce("above", root)
        )
        edges = edges.toDF("node", "parent")
