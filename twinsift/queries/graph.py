"""Queries on an undirected edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators import edges, stars
from twinsift.operators.clusters import member_lists
from twinsift.operators.components import component_labels, filter_non_roots
from twinsift.plans.files import cluster_edges
from twinsift.sources.cluster_lines import read_clusters
from twinsift.sources.tables import read_table
from twinsift.storage.scratch import scratch_path


def _read_match_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "match_edges")


def symmetrize_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each edge in both directions."""
    return edges.symmetrize(_read_match_edges(spark, sf_dir))


def orient_edges(
    spark: SparkSession, sf_dir: str, larger_first: bool = False
) -> DataFrame:
    """Return each edge with its endpoints ordered by id."""
    return edges.orient(_read_match_edges(spark, sf_dir), larger_first)


def large_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges after one large-star step."""
    return stars.large_star(_read_match_edges(spark, sf_dir))


def small_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges after one small-star step."""
    return stars.small_star(_read_match_edges(spark, sf_dir))


def edge_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the directed edges added by a large-star step; at convergence, no step adds any."""
    graph = _read_match_edges(spark, sf_dir)
    return edges.added_edges(graph, stars.large_star(graph))


def connected_components(
    spark: SparkSession, sf_dir: str, max_rounds: int | None = None
) -> DataFrame:
    """Return each non-root node labelled with the minimum id in its connected component."""
    return filter_non_roots(
        component_labels(_read_match_edges(spark, sf_dir), max_rounds)
    )


def components_round_cap(
    spark: SparkSession, sf_dir: str, max_rounds: int = 10
) -> DataFrame:
    """Return the large-star/small-star result within ``max_rounds``, with a convergence flag."""
    return stars.capped_search(_read_match_edges(spark, sf_dir), max_rounds)


def component_round_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the large-star/small-star convergence log, for tuning ``max_rounds`` on a graph."""
    return stars.convergence_log(_read_match_edges(spark, sf_dir))


def group_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per component with its root, size and sorted non-root members."""
    return member_lists(component_labels(_read_match_edges(spark, sf_dir)))


def write_cluster_lines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the components as cluster lines to a new directory and return the written lines."""
    output = output or scratch_path(spark, "clusters")
    cluster_edges(_read_match_edges(spark, sf_dir), output)
    return read_clusters(spark, output)
