from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import cover_tree, embedding_dedup, queries
from daybook.llm.cover_tree import CoverTree, DualTraversal
from tests.compare import rows
from tests.llm import corpus
from tests.llm.brute_force import find_connected_components


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate clusters ranging from exact duplicates to widely dispersed vectors.

    The first cluster contains about a third of all vectors.
    """
    rng = np.random.default_rng(dimensions)
    cluster_ids = np.where(np.arange(count) % 3 == 0, 0, rng.integers(0, 40, count))
    noise_scales = np.resize([0.02, 0, 1e-9, 0.2, 0.25, 1.0], 40)[cluster_ids, None]
    centers = rng.normal(size=(40, dimensions))[cluster_ids]
    return centers + noise_scales * rng.normal(size=(count, dimensions))


def deduplicate_brute_force(vectors: np.ndarray, threshold: float) -> list[tuple]:
    adjacency = units(vectors) @ units(vectors).T >= threshold
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, group_id, n == group_id)
        for n, group_id in components.items()
    ]


def make_cover_tree(vectors: np.ndarray, first_id: int = 0) -> CoverTree:
    ids = first_id + np.arange(len(vectors))
    return CoverTree.from_bytes(
        cover_tree.build_cover_tree(ids, 1 + ids % 3, units(vectors)).to_bytes()
    )


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = make_cover_tree(np.random.default_rng(0).normal(size=(400, 3)))
    for node in np.flatnonzero(tree.end - tree.first > 1):
        children = np.arange(tree.first_child[node], tree.end_child[node])
        child_scale = 2.0 ** math.ceil(math.log2(tree.radius[node])) / 2
        assert [*tree.first[children], tree.end[node]] == [
            tree.first[node],
            *tree.end[children],
        ]
        assert tree.radius[children].max() <= child_scale
        centers = tree.vectors[tree.first[children]]
        distances = np.linalg.norm(centers[:, None] - centers, axis=2)
        assert distances[np.triu_indices(len(centers), 1)].min() > child_scale


@pytest.mark.parametrize("threshold", [-1, 0.5, 0.95, 0.999])
@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_dual_traversal_matches_brute_force(dimensions, threshold):
    vectors = make_clustered_vectors(500, dimensions)
    left = make_cover_tree(vectors[:300])
    right = make_cover_tree(vectors[300:], 300)
    adjacency = left.vectors @ right.vectors.T >= threshold
    traversal = DualTraversal(left, right, threshold)
    expected = [*adjacency @ right.weights, *adjacency.T @ left.weights]
    assert traversal.linked_weights().tolist() == expected

    ids = [*left.ids, *right.ids]
    pairs = [
        (left.ids[row], right.ids[column]) for row, column in np.argwhere(adjacency)
    ]
    assert find_connected_components(
        ids, zip(ids, traversal.hubs())
    ) == find_connected_components(ids, pairs)


def test_radius_bounds_prune_most_comparisons():
    tree = make_cover_tree(make_clustered_vectors(2_000, 3))
    assert DualTraversal(tree, tree, 0.95).compared < 0.05 * 2_000**2


@pytest.mark.parametrize("dimensions, cell_size", [(3, 25), (32, 100), (32, 2048)])
def test_groups_match_brute_force_across_cell_sizes(spark, dimensions, cell_size):
    vectors = make_clustered_vectors(900, dimensions)
    threshold = 0.95 if dimensions > 3 else 0.995
    embeddings_df = make_embeddings_df(spark, vectors)
    groups_df = embedding_dedup.find_near_duplicate_groups(
        embeddings_df, threshold, cell_size=cell_size
    )
    assert rows(groups_df) == deduplicate_brute_force(vectors, threshold)


def test_large_near_duplicate_group_needs_no_cell_pair_comparisons(spark, monkeypatch):
    pair_counts = []
    original_traverse = embedding_dedup._traverse_cells

    def traverse_spy(members_df, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_traverse(members_df, pairs_df, *args)

    monkeypatch.setattr(embedding_dedup, "_traverse_cells", traverse_spy)
    vectors = 1 + 0.01 * np.random.default_rng(0).normal(size=(1_000, 16))
    groups_df = embedding_dedup.find_near_duplicate_groups(
        make_embeddings_df(spark, vectors), cell_size=200
    )
    assert rows(groups_df) == [(vec_id, 999, 0, vec_id == 0) for vec_id in range(1_000)]
    assert pair_counts == [0]


def test_cell_partitioning_handles_equidistant_vectors(spark):
    groups_df = embedding_dedup.find_near_duplicate_groups(
        make_embeddings_df(spark, np.eye(120)), cell_size=50
    )
    assert rows(groups_df) == [(vec_id, 0, vec_id, True) for vec_id in range(120)]


def test_grouping_handles_edge_case_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, 1],
    ]
    cases = [
        *[(vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors)],
        (11, [1e300, 1e300], 3, 10),
        (10, [1e-310, 1e-310], 3, 10),
        (10, [1e-310, 1e-310], 3, 10),
        (None, [2, 2.1], 3, 10),
        (12, [1, 1, 0], 0, 12),
        (None, [-1, 0], 0, None),
        (20, [1, 0, 0, 0, 0], 1, 20),
        (21, [19, 5, 3, 2, 1], 1, 20),
        (22, [19, -5, -3, -2, -1.0001], 0, 22),
    ]
    ids, vectors, neighbor_counts, group_ids = zip(*cases)
    embeddings_df = corpus.with_conflicting_columns(
        make_embeddings_df(spark, vectors, ids)
    )
    keep_flags = [vec_id == group_id for vec_id, group_id in zip(ids, group_ids)]
    actual = rows(embedding_dedup.find_near_duplicate_groups(embeddings_df))
    assert Counter(actual) == Counter(zip(ids, neighbor_counts, group_ids, keep_flags))


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.find_near_duplicate_groups(
            make_embeddings_df(spark, [])
        ).collect()
        == []
    )


def test_embedding_groups_query_matches_brute_force(spark, sample_export):
    embeddings_by_id = corpus.read_column_by_key(
        sample_export, "embeddings", "embedding"
    )
    ids = sorted(embeddings_by_id)
    expected = deduplicate_brute_force(
        np.array([embeddings_by_id[vec_id] for vec_id in ids]), 0.95
    )
    assert rows(queries.embedding_groups(spark, sample_export)) == [
        (ids[idx], n_neighbors, ids[group_idx], is_kept)
        for idx, n_neighbors, group_idx, is_kept in expected
    ]
