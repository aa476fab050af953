from __future__ import annotations

import math
from collections import defaultdict
from itertools import islice

import numpy as np
import pytest

from tests.llm.rows import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, read_table_rows
from twinsift.llm import queries
from twinsift.llm.kmeans_tree import KMeansTree
from twinsift.llm.neighbours import TreeIndex

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def check_and_compute_recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Validate search ranks and scores, and return recall@k. IDs are row indices in `vectors`."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12)
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        ranking = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        hits += len(
            {vec_id for _, vec_id in neighbours} & set(ranking[ranking != query_id][:k])
        )
    return hits / (k * len(neighbours_by_query))


def make_clustered_vectors(n: int, n_clusters: int = 30) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, 16))[rng.integers(0, n_clusters, n)]
    return (centroids + 0.3 * rng.normal(size=(n, 16))) * rng.uniform(0.5, 2, (n, 1))


def test_best_bins_yields_all_leaves_and_ranks_nearest_neighbour_leaf_early():
    vectors = make_clustered_vectors(2000)
    tree = KMeansTree(vectors, branching=4, leaf_size=20)
    leaves, ranks = tree.leaves_of(vectors), []
    for query in vectors[:50]:
        bins = list(tree.best_bins(query))
        assert sorted(bins) == sorted(tree.leaves)
        ranks.append(bins.index(leaves[np.argmax(vectors @ query)]))
    assert np.mean(ranks) < 0.05 * len(tree.leaves)


def test_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [row[1] for row in sorted(read_table_rows(sample_dir, "embeddings"))]
    )
    assert (
        check_and_compute_recall(
            queries.nearest_embeddings(spark, sample_dir), vectors, 20
        )
        >= 0.9
    )


def test_meets_recall_target_with_few_probes_despite_duplicate_vectors(spark, caplog):
    vectors = make_clustered_vectors(4000)
    vectors[::3] = vectors[0]
    df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = TreeIndex(df, branching=4, leaf_size=10, sample_rows=1000, shard_rows=300)
    with caplog.at_level("INFO", "twinsift"):
        queries_df = df.filter("vec_id % 20 = 0")
        result_df = index.search(
            queries_df, 10, calibration_queries=80, block_queries=70
        )
    assert check_and_compute_recall(result_df, vectors, 10) >= 0.9
    n_probes, n_leaves, _ = caplog.records[-1].args
    assert n_probes < n_leaves / 4
    assert index.rows.count() == len(vectors)


def test_query_cost_scales_sublinearly_with_cluster_count(spark, caplog):
    def measure_candidates_per_query(n: int) -> float:
        vectors = make_clustered_vectors(n, n_clusters=n // 66)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        index = TreeIndex(df, leaf_size=48, sample_rows=2000)
        with caplog.at_level("INFO", "twinsift"):
            assert (
                check_and_compute_recall(
                    index.search(df.filter("vec_id % 20 = 0")), vectors, 20
                )
                >= 0.9
            )
        n_probes = caplog.records[-1].args[0]
        probed_leaves = [
            [*islice(index.tree.best_bins(query), n_probes)] for query in vectors[::20]
        ]
        return index.sizes[probed_leaves].sum(axis=1).mean()

    assert measure_candidates_per_query(20_000) < 2 * measure_candidates_per_query(2000)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
    ]
    rows += [
        (3, [2.0, 0.0]),
        (-2, [0.0, 2.0]),
        (1, [2.0]),
        (4, [-1.0, 0.0, 7.0]),
        (4, [-5.0]),
    ]
    df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    queries_df = df.filter("vec_id = 0 OR vec_id >= 10")
    result_df = TreeIndex(df, leaf_size=1).search(queries_df, recall=0.1)
    assert_rows_equal(
        result_df, [(0, 1, -2, 2.0), (0, 2, 1, 2.0), (0, 3, 3, 2.0), (0, 4, 4, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "only the query"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = TreeIndex(create_df(spark, rows, VECTORS_SCHEMA))
    assert index.search(create_df(spark, [(0, [1.0])], VECTORS_SCHEMA)).isEmpty()
