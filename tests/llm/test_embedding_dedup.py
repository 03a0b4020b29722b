"""Tests comparing NN-descent with brute-force cosine similarity."""

import numpy as np
import pytest

from spendloom.llm import embedding_dedup, queries
from spendloom.llm.embedding_dedup import (
    NNDescentConfig,
    run_nn_descent,
    near_duplicates,
)
from spendloom.llm.neighbours import PROPOSAL_SCHEMA
from tests.llm.brute_force import reference_vector_dedup
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, create_df, read_raw_rows, to_tuples

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def test_pairs_chains_and_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 100)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(500, 32))
    near_pairs = base_vectors[:60] + rng.normal(0, 0.25, (60, 32))
    angles = np.arange(8) * 0.25
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((8, 30))])
    # Two dense clusters that are connected, although each fills its own members' neighbour lists.
    clusters = np.repeat(-chain[:2], 150, axis=0) + rng.normal(0, 0.005, (300, 32))
    small_cluster = base_vectors[99] + rng.normal(0, 0.2, (20, 32))
    vectors = np.vstack(
        [base_vectors, near_pairs, chain, clusters, small_cluster, [clusters[0]] * 200]
    )
    result_df = near_duplicates(
        create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist())).repartition(3)
    )
    assert_same_rows(
        result_df, [(*row, 1.0) for row in reference_vector_dedup(vectors)]
    )


def test_boundary_points_of_large_cluster_keep_all_edges(spark):
    rng = np.random.default_rng(4)
    noise_scales = rng.uniform(0.1, 0.4, (1500, 1))
    vectors = 1 + noise_scales * rng.normal(size=(1500, 64))
    result_df = near_duplicates(
        create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    )
    assert_same_rows(
        result_df, [(*row, 1.0) for row in reference_vector_dedup(vectors)]
    )


def test_split_leaf_preserves_bridge_edges_between_clusters(spark, monkeypatch):
    monkeypatch.setattr(NNDescentConfig, "forest_shape", lambda self, n_nodes: (1, 0))
    # Eight clusters along an arc. Adjacent clusters connect only through their outermost members.
    angle_offsets = np.concatenate([[-0.2, 0.2], np.linspace(-0.01, 0.01, 198)])
    angles = (np.arange(8)[:, None] * 0.7 + angle_offsets).ravel()
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    result_df = near_duplicates(
        create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    )
    assert_same_rows(
        result_df, [(*row, 1.0) for row in reference_vector_dedup(vectors)]
    )


def test_nn_descent_grows_neighbour_lists_from_ring_to_complete_graph(spark):
    vectors = 1 + np.random.default_rng(2).normal(0, 0.01, (9, 8))
    node_rows = [(node, 1, vector) for node, vector in enumerate(vectors.tolist())]
    nodes_df = create_df(
        spark, "node BIGINT, copies BIGINT, vector ARRAY<DOUBLE>", node_rows
    )
    ring_df = create_df(
        spark,
        PROPOSAL_SCHEMA,
        [(node, (node + 1) % 9, 1, 0.99, False) for node in range(9)],
    )
    graph_df = run_nn_descent(nodes_df, ring_df, NNDescentConfig(neighbours=2))
    assert len(set(to_tuples(graph_df.select("node", "other")))) == 9 * 8


def test_edge_case_vectors_and_ids(spark):
    cases = [
        (1, None, 0, 1),
        (2, [], 0, 2),
        (3, [0.0, 0.0], 0, 3),
        (4, [0.0, 0.0], 0, 4),
        (5, [3.0, None], 0, 5),
        (6, [3.0, float("nan")], 0, 6),
        (7, [3.0, float("inf")], 0, 7),
        (8, [3.0, 4.0], 4, 8),
        (8, [3.0, 4.0], 4, 8),
        (9, [3e200, 3.9e200], 3, 8),
        (None, [3e-200, 3.9e-200], 3, 8),
        (10, [0.0, 1.0], 2, 8),
        (11, [3.0, 4.0, 0.0], 0, 11),
        (12, [1.0] * 20_000, 0, 12),
    ]
    input_df = with_clashing_columns(
        create_df(spark, EMBEDDING_SCHEMA, [case[:2] for case in cases])
    )
    result_df = near_duplicates(input_df, NNDescentConfig(threshold=0.8)).drop(
        "audited_recall"
    )
    assert_same_rows(
        result_df,
        [
            (vec_id, degree, component, vec_id == component)
            for vec_id, _, degree, component in cases
        ],
    )


def test_raises_when_recall_stays_too_low(spark, monkeypatch):
    monkeypatch.setattr(NNDescentConfig, "forest_shape", lambda self, n_nodes: (1, 40))
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(30, 32)), 2, axis=0) + rng.normal(
        0, 0.2, (60, 32)
    )
    input_df = create_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    with pytest.raises(RuntimeError, match="recall is only"):
        near_duplicates(input_df, NNDescentConfig(max_forests=2))


def test_dense_cluster_does_not_mask_low_recall_elsewhere(spark, monkeypatch):
    monkeypatch.setattr(NNDescentConfig, "forest_shape", lambda self, n_nodes: (1, 40))
    rng = np.random.default_rng(3)
    pairs = np.repeat(rng.normal(size=(20, 32)), 2, axis=0) + rng.normal(
        0, 0.2, (40, 32)
    )
    # Exact multiples of one vector share every leaf, regardless of tree depth.
    cluster = np.outer(2.0 ** np.arange(200), rng.normal(size=32))
    input_df = create_df(
        spark, EMBEDDING_SCHEMA, enumerate(np.vstack([pairs, cluster]).tolist())
    )
    with pytest.raises(RuntimeError, match="recall is only"):
        near_duplicates(input_df, NNDescentConfig(max_forests=1))


def test_empty_table(spark):
    assert near_duplicates(create_df(spark, EMBEDDING_SCHEMA, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample):
    rows = sorted(read_raw_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    expected = reference_vector_dedup([row["embedding"] for row in rows])
    result_df = queries.near_duplicate_embeddings(spark, sample).drop("audited_recall")
    assert_same_rows(result_df, expected)
