from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force, odd_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    session_settings,
    read_table_rows,
    task_totals,
)
from twinsift.functions.batches import (
    chunks,
    encode_edge_endpoints,
    find_component_roots,
)
from twinsift.limits import TASK_EDGES
from twinsift.operators import edges as edge_ops
from twinsift.operators import stars
from twinsift.operators.components import (
    UnfinishedComponents,
    component_labels,
    local_roots,
)
from twinsift.operators.paths import paths_to_roots
from twinsift.queries import graph as queries

EDGES_SCHEMA = "src bigint, dst bigint"


def ascending_path(spark, n_nodes):
    return spark.range(1, n_nodes).selectExpr("id AS src", "id + 1 AS dst")


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
@settings(database=None, deadline=None)
def test_local_contraction_matches_brute_force(edges):
    nodes, src, dst = encode_edge_endpoints(
        pa.table(list(np.transpose(edges)), names=["src", "dst"])
    )
    roots = nodes.take(find_component_roots(len(nodes), src, dst))
    expected = brute_force.components(edges)
    assert roots.to_pylist() == [expected.get(node, node) for node in nodes.to_pylist()]


@given(st.lists(st.lists(st.integers(0, 9), max_size=9)), st.integers(1, 5))
@settings(database=None, deadline=None)
def test_chunks_preserve_rows_and_respect_size_limit(batches, n_rows):
    arrow_batches = (
        pa.record_batch({"n": pa.array(batch, pa.int64())}) for batch in batches
    )
    values = [n for batch in batches for n in batch]
    expected = [
        values[start : start + n_rows] for start in range(0, len(values), n_rows)
    ]
    assert [
        chunk["n"].to_pylist() for chunk in chunks(arrow_batches, n_rows)
    ] == expected


@pytest.mark.parametrize(
    ("id_type", "to_id"),
    [
        ("bigint", int),
        ("string", lambda node: "\uff5e\U0001f600Za"[node % 4] + str(node)),
        ("struct<name: string, n: bigint>", lambda node: (f"file{node % 3}", node)),
    ],
)
def test_component_labels_support_each_id_type(spark, any_scale, id_type, to_id):
    edges = [(to_id(src), to_id(dst)) for src, dst in odd_tables.make_edges(seed=3)]
    labels_df = component_labels(
        create_df(spark, edges, f"src {id_type}, dst {id_type}")
    )
    assert_rows_equal(labels_df, brute_force.components(edges).items())


def test_hash_partitioned_path_converges_in_few_rounds(spark, caplog):
    path_df = ascending_path(spark, 5000).repartition(8, "src")
    with session_settings(spark, {TASK_EDGES.key: 200}), caplog.at_level(
        logging.INFO, "twinsift"
    ):
        assert_rows_equal(
            component_labels(path_df), [(node, 1) for node in range(1, 5001)]
        )
    assert 3 < len([r for r in caplog.records if r.name.startswith("twinsift")]) < 16


def test_local_roots_are_deterministic_regardless_of_row_order(spark):
    def compute_roots(edges):
        return local_roots(
            create_df(spark, edges, EDGES_SCHEMA).coalesce(1), chunk_edges=25
        )

    assert_rows_equal(
        compute_roots(odd_tables.make_edges()),
        compute_roots(odd_tables.make_edges()[::-1]),
    )


@pytest.mark.parametrize("max_rounds", [1, 3])
def test_raises_when_not_converged_within_max_rounds(spark, large_scale, max_rounds):
    with pytest.raises(UnfinishedComponents):
        component_labels(ascending_path(spark, 2000).repartition(8, "src"), max_rounds)


def test_large_star_and_small_star_steps(spark):
    path_df = create_df(spark, [(1, 2), (2, 3), (3, 4), (5, 5)], EDGES_SCHEMA)
    assert_rows_equal(stars.large_star(path_df), [(2, 1), (3, 1), (4, 2)])
    assert_rows_equal(
        stars.small_star(create_df(spark, [(1, 3), (2, 3)], EDGES_SCHEMA)),
        [(2, 1), (3, 1)],
    )


def test_orients_edges_with_larger_endpoint_first(spark):
    edges_df = create_df(spark, [(1, 2), (2, 1), (5, 5)], EDGES_SCHEMA)
    assert_rows_equal(
        edge_ops.orient(edges_df, larger_first=True), [(2, 1), (2, 1), (5, 5)]
    )


def test_component_round_log_matches_brute_force(spark, data_dir):
    expected = brute_force.alternating_star_log(
        read_table_rows(data_dir, "match_edges")
    )
    assert_rows_equal(queries.component_round_log(spark, data_dir), expected)


@pytest.mark.parametrize(
    "edges", [[(2, 1)], [(1, 2)], [(3, 1), (3, 2), (2, 1)], [(3, 1), (3, 2)], [(4, 4)]]
)
def test_converges_when_no_directed_edges_are_added(spark, edges):
    expected = brute_force.alternating_star_log(edges)
    assert_rows_equal(
        stars.convergence_log(create_df(spark, edges, EDGES_SCHEMA)), expected
    )
    first_round_rows = stars.capped_search(
        create_df(spark, edges, EDGES_SCHEMA), 1
    ).collect()
    assert all(row.converged == expected[0][-1] for row in first_round_rows)


def test_capped_search_returns_unconverged_edges(spark):
    expected = [(node, max(1, node - 8), False) for node in range(2, 11)]
    assert_rows_equal(stars.capped_search(ascending_path(spark, 10), 3), expected)


def test_paths_to_roots(spark, any_scale):
    edges = [edge for edge in odd_tables.make_edges() if not 120 < edge[0] < 2000]
    expected = [
        (node, *path)
        for node, path in brute_force.shortest_paths_to_root(edges).items()
    ]
    assert_rows_equal(paths_to_roots(create_df(spark, edges, EDGES_SCHEMA)), expected)


@pytest.mark.parametrize("n_files", [1, 8])
@pytest.mark.parametrize("task_edges", [5, 1_000_000])
def test_round_limit_is_independent_of_partitioning(
    spark, tmp_path, n_files, task_edges
):
    path_edges = [(node, node + 1) for node in range(12)]
    create_df(spark, path_edges, EDGES_SCHEMA).repartition(n_files).write.parquet(
        f"{tmp_path}/edges"
    )
    edges_df = spark.read.parquet(f"{tmp_path}/edges")
    n_rounds = len(brute_force.alternating_star_log(path_edges))
    with session_settings(spark, {TASK_EDGES.key: task_edges}):
        assert_rows_equal(
            component_labels(edges_df, n_rounds), [(node, 0) for node in range(13)]
        )
        with pytest.raises(UnfinishedComponents):
            component_labels(edges_df, n_rounds - 1)


def test_each_bfs_hop_writes_only_frontier_nodes(spark, tmp_path):
    width, depth = 40, 12
    edges = [(max(0, node - width), node) for node in range(1, width * depth + 1)]
    edges += [(width * depth, node) for node in range(1000, 3000)]
    expected = [
        (node, *path)
        for node, path in brute_force.shortest_paths_to_root(edges).items()
    ]
    with session_settings(spark, {TASK_EDGES.key: 3000}), task_totals(
        spark, tmp_path
    ) as metrics:
        assert_rows_equal(
            paths_to_roots(create_df(spark, edges, EDGES_SCHEMA)), expected
        )
    assert metrics["rows_written"] < 7 * len(edges)
