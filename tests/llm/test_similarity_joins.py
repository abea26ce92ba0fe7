"""Tests for the Jaccard join, the cosine range join, and the connected-components clustering they share."""

import math

import numpy as np
import pyarrow as pa
import pytest

from quarterwatt.llm import jaccard_join, queries
from quarterwatt.llm.embedding_dedup import cluster_embeddings
from quarterwatt.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from quarterwatt.llm.links import connected_components
from quarterwatt.llm.minhash import (
    JaccardSettings,
    filter_candidate_pairs,
    similarity_posteriors,
    minhash_signatures,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assign_ids,
    make_documents_df,
    replace_random_words,
    collect_by_key,
    make_random_text,
    load_texts,
    with_colliding_columns,
)

SLIDING_WINDOW_WORDS = make_random_text(3, 200).split()
TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            replace_random_words(make_random_text(1, 120), seed, 1 + seed % 2)
            for seed in range(70)
        ),
        *[replace_random_words(make_random_text(1, 120), 0)] * 5,
        *(
            f"{make_random_text(2, 60)} {make_random_text(seed, seed % 25)}"
            for seed in range(100, 160)
        ),
        *(
            " ".join(SLIDING_WINDOW_WORDS[start : start + 100])
            for start in range(0, 100, 8)
        ),
        *(make_random_text(4, num_words) for num_words in (44, 36, 35)),
        make_random_text(5, 30_000),
        replace_random_words(make_random_text(5, 30_000), 1, 100),
    ]
)


def make_vectors_df(spark, labelled_vectors: dict):
    labels, vectors = zip(*labelled_vectors.values()) if labelled_vectors else ((), ())
    columns = [
        pa.array(labelled_vectors.keys(), "int64"),
        pa.array(labels, "int32"),
        pa.array(vectors, pa.list_(pa.float64())),
    ]
    return with_colliding_columns(
        spark.createDataFrame(pa.table(columns, ["vec_id", "label", "embedding"]))
    )


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_jaccard_degrees_and_clusters_match_brute_force(spark, block_rows):
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, TEXTS), block_rows=block_rows
    )
    assert collect_by_key(
        clusters_df, "n_links", "class_id"
    ) == brute_force.find_jaccard_components(TEXTS)


def test_near_duplicates_query_matches_brute_force_on_sample_corpus(spark, medium_dir):
    actual = collect_by_key(
        queries.near_duplicates(spark, medium_dir), "n_links", "class_id"
    )
    assert actual == brute_force.find_jaccard_components(load_texts(medium_dir))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        {
            5: make_random_text(1, 200),
            3: replace_random_words(make_random_text(1, 200), 1),
            9: make_random_text(2, 50),
            None: make_random_text(3, 9),
        },
    )
    deduped_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.collect()) == sorted(
        docs_df.where("doc_id IN (3, 9)").collect()
    )


@pytest.mark.parametrize("block_rows", [1000, 2])
def test_dedup_keeps_min_id_per_cluster_with_and_without_oversized_buckets(
    spark, block_rows
):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, TEXTS), block_rows=block_rows
    )
    expected_ids = {
        min_id for _, min_id in brute_force.find_jaccard_components(TEXTS).values()
    }
    assert sorted(
        row.doc_id for row in deduped_df.select("doc_id").collect()
    ) == sorted(expected_ids)


def test_dedup_of_large_cluster_bounds_row_replication(spark, monkeypatch):
    input_row_counts = []
    original_prune = jaccard_join._prune

    def counting_prune(df, settings):
        input_row_counts.append(df.count())
        return original_prune(df, settings)

    monkeypatch.setattr(jaccard_join, "_prune", counting_prune)
    texts = assign_ids(
        [replace_random_words(make_random_text(1, 200), seed) for seed in range(1000)]
    )
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            make_documents_df(spark, texts), block_rows=10
        ).collect()
    ] == [min(texts)]
    assert sum(input_row_counts) < 4 * len(texts)


def test_posterior_matches_beta_tail_probability():
    similarity = np.linspace(0, 1, 200_001)
    for matches in (0, 12, 24, 30):
        density = similarity**matches * (1 - similarity) ** (30 - matches)
        expected = density[similarity >= 0.8].sum() / density.sum()
        assert similarity_posteriors(30, 0.8)[matches] == pytest.approx(
            expected, rel=1e-3
        )


@pytest.mark.parametrize(("shared", "fewest", "most"), [(80, 500, 500), (45, 0, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_pairs_far_below(
    shared, fewest, most
):
    shingle_hashes = np.random.default_rng(0).integers(
        1 << 63, size=(500, 100), dtype=np.uint64
    )
    left, right = (
        minhash_signatures(list(sets), JaccardSettings().values)
        for sets in (shingle_hashes, shingle_hashes[:, :shared])
    )
    assert (
        fewest
        <= filter_candidate_pairs(
            left, right, np.eye(500, dtype=bool), JaccardSettings()
        ).sum()
        <= most
    )
    assert (
        filter_candidate_pairs(
            left, right, np.eye(500, dtype=bool), JaccardSettings(tolerance=0)
        ).sum()
        > 150
    )


@pytest.mark.parametrize(("cell_rows", "block_rows"), [(10_000, 10_000), (12, 5)])
def test_cosine_degrees_and_clusters_match_brute_force_regardless_of_cell_size(
    spark, cell_rows, block_rows
):
    rng = np.random.default_rng(0)
    scattered = [
        (i % 2, vector) for i, vector in enumerate(rng.normal(size=(500, 3)).tolist())
    ]
    clustered = [
        (0, vector) for vector in (1 + 0.12 * rng.normal(size=(120, 16))).tolist()
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 0.0, 0.0],
        [1.0, 0.0],
    ]
    labelled_vectors = assign_ids(
        [
            *scattered,
            *scattered[:20],
            *clustered,
            *[(0, vector) for vector in edge_cases * 2],
            *[(None, [1.0])] * 2,
        ]
    )
    clusters_df = cluster_embeddings(
        make_vectors_df(spark, labelled_vectors), 0.98, cell_rows, block_rows
    )
    assert collect_by_key(
        clusters_df, "n_links", "class_id"
    ) == brute_force.find_cosine_components(labelled_vectors, 0.98)


def test_embedding_clustering_handles_extreme_magnitudes_duplicate_rows_and_null_ids(
    spark,
):
    vectors_df = make_vectors_df(
        spark, {1: (0, [1e200, 1e200]), 2: (0, [1e-200, 1e-200]), None: (0, [1.0, 1.0])}
    )
    clusters_df = cluster_embeddings(vectors_df.union(vectors_df.where("vec_id = 2")))
    assert sorted(clusters_df.collect()) == [(1, 2, 1), (2, 2, 1), (2, 2, 1)]


def test_embedding_query_keeps_min_id_per_component(spark, small_dir):
    rows = queries.embedding_near_duplicates(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (101, 100),
        (102, 102),
    ]
    actual = collect_by_key(
        connected_components(spark.createDataFrame(edges, "node long, parent long")),
        "root",
    )
    assert actual == {**dict.fromkeys(range(1, 60), (0,)), 101: (100,)}


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_documents_df(spark, {})).collect() == []
    assert cluster_embeddings(make_vectors_df(spark, {})).collect() == []
