"""Shortest paths from every node to the root of its connected component.

Runs a breadth-first search (BFS) over directed edges into unvisited nodes. An edge is ``ready``
when its ``src`` is in the frontier. Large components advance one hop per join and write only the
newly visited nodes; the edge list is rewritten only once half of it is consumed. When a component's
remaining edge count is small enough, it is finished in a single task, regardless of depth.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from twinsift.functions.batches import encode_edge_endpoints
from twinsift.limits import TASK_EDGES
from twinsift.operators.components import component_labels
from twinsift.operators.edges import drop_self_loops, symmetrize
from twinsift.operators.skew import lookup_join
from twinsift.storage.filesystem import escape_glob
from twinsift.storage.scratch import materialize_and_count, scratch_path, write_and_read


def _breadth_first_search(edges: pa.Table, first_hop: int) -> pa.Table:
    """Return each reached node's hop count and BFS parent, breaking ties by smallest ``src``."""
    nodes, src, dst = encode_edge_endpoints(edges)
    src_order = np.argsort(src)
    out_degree = np.bincount(src, minlength=len(nodes))
    end_offsets = np.cumsum(out_degree)

    parent_edge, hops = np.full((2, len(nodes)), -1)
    frontier_edges = src_order[edges["ready"].to_numpy()[src_order]]
    hop = first_hop
    while len(frontier_edges):
        frontier_edges = frontier_edges[parent_edge[dst[frontier_edges]] < 0]
        # Frontier edges are sorted by src, so the first edge into a node has the smallest src.
        reached, first_idx = np.unique(dst[frontier_edges], return_index=True)
        parent_edge[reached], hops[reached] = frontier_edges[first_idx], hop
        # Each reached node's outgoing edges are a contiguous slice of src_order.
        offsets = np.repeat(
            end_offsets[reached] - np.cumsum(out_degree[reached]), out_degree[reached]
        )
        frontier_edges = src_order[np.arange(len(offsets)) + offsets]
        hop = hop + 1
    tree_edges = edges.take(parent_edge[hops >= 0])
    columns = [
        tree_edges["dst"],
        tree_edges["component"],
        hops[hops >= 0],
        tree_edges["src"],
    ]
    return pa.table(columns, names=["doc_id", "component", "hops", "via_id"])


def _next_hop(edges: DataFrame, hop: int) -> DataFrame:
    by_node = edges.filter("ready").groupBy(F.col("dst").alias("doc_id"), "component")
    return by_node.agg(
        F.lit(hop).cast("bigint").alias("hops"), F.min("src").alias("via_id")
    )


def _traverse_small_components(edges: DataFrame, hop: int, n_groups: int) -> DataFrame:
    """Run an in-memory BFS on small components, grouped by a hash of their root."""
    groups = edges.groupBy(F.pmod(F.xxhash64("component"), F.lit(n_groups)))
    return groups.applyInArrow(
        lambda table: _breadth_first_search(table, hop), _next_hop(edges, hop).schema
    )


def _expand_frontier(
    edges: DataFrame, first_hop: int, edge_budget: int, output_dir: str
) -> int:
    """Write successive BFS frontiers until ``edge_budget`` edges are consumed; return the last hop.

    A neighbour is at most one hop closer to the root, so the visited check needs only two frontiers.
    """
    frontier = previous = write_and_read(
        _next_hop(edges, first_hop), f"{output_dir}/hop-{first_hop}"
    )
    n_frontier = n_previous = frontier.count()
    edge_budget -= n_frontier
    for hop in count(first_hop):
        if edge_budget <= 0 or not n_frontier:
            return hop
        frontier_ids = frontier.selectExpr("doc_id AS src")
        outgoing_edges = lookup_join(
            edges, frontier_ids, ["src"], "left_semi", table_rows=n_frontier
        )
        neighbours = outgoing_edges.groupBy(
            F.col("dst").alias("doc_id"), "component"
        ).agg(
            F.lit(hop + 1).cast("bigint").alias("hops"),
            F.min("src").alias("via_id"),
            F.count("*").alias("n_ways"),
        )
        visited = frontier.union(previous).select("doc_id")
        n_visited = n_frontier + n_previous
        new_nodes = lookup_join(
            neighbours, visited, ["doc_id"], "left_anti", table_rows=n_visited
        )
        metrics = Observation()
        new_nodes = new_nodes.observe(
            metrics, F.count("*").alias("nodes"), F.sum("n_ways").alias("ways")
        )
        previous = frontier
        frontier = write_and_read(
            new_nodes.drop("n_ways"), f"{output_dir}/hop-{hop + 1}"
        )
        n_previous = n_frontier
        n_frontier = metrics.get["nodes"]
        # Traversing an edge consumes it in both directions.
        edge_budget -= 2 * (metrics.get["ways"] or 0)


def _remaining_edges(edges: DataFrame, visited: DataFrame, last_hop: int) -> DataFrame:
    n_visited = visited.count()
    visited_ids = visited.selectExpr("doc_id AS dst")
    frontier = visited.filter(F.col("hops") == last_hop).selectExpr(
        "doc_id AS src", "true AS ready"
    )
    pending = edges.filter("NOT ready").drop("ready")
    remaining = lookup_join(
        pending, visited_ids, ["dst"], "left_anti", table_rows=n_visited
    )
    flagged = lookup_join(
        remaining, frontier, ["src"], "left", table_rows=n_visited, key_source=pending
    )
    return flagged.fillna(False, "ready")


def paths_to_roots(edges: DataFrame) -> DataFrame:
    """Return each linked node's ``component``, its ``hops`` from the root and its BFS parent.

    ``via_id`` is the smallest neighbour one hop closer to the root, or null for the root itself.
    """
    spark = edges.sparkSession
    edges_per_group = TASK_EDGES.of(spark) // 2
    edges, n_edges = materialize_and_count(drop_self_loops(edges), "edges")
    labels = component_labels(edges)
    roots = labels.filter("doc_id = component").selectExpr(
        "*", "0L AS hops", "NULL AS via_id"
    )
    pending_edges = (
        lookup_join(
            symmetrize(edges),
            labels.toDF("dst", "component"),
            ["dst"],
            table_rows=2 * n_edges,
        )
        .filter("dst != component")
        .withColumn("ready", F.expr("src = component"))
    )

    output_dir = scratch_path(spark, "paths")
    schema = _next_hop(pending_edges, 1).schema
    hop = 1

    def read_results(prefix: str) -> DataFrame:
        return spark.read.schema(schema).parquet(
            f"{escape_glob(output_dir)}/{prefix}-*"
        )

    while True:
        pending_edges, n_pending = materialize_and_count(pending_edges, "steps")
        oversized = (
            pending_edges.groupBy("component")
            .count()
            .filter(F.col("count") > edges_per_group)
        )
        large_components, n_large = materialize_and_count(oversized, "large-components")
        small_component_edges = lookup_join(
            pending_edges,
            large_components,
            ["component"],
            "left_anti",
            table_rows=n_large,
        )
        n_groups = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_pending / edges_per_group),
        )
        finished = _traverse_small_components(small_component_edges, hop, n_groups)
        if not n_large:
            return (finished.union(read_results("*")) if hop > 1 else finished).union(
                roots
            )
        finished.write.parquet(f"{output_dir}/finished-{hop}")
        pending_edges = lookup_join(
            pending_edges,
            large_components,
            ["component"],
            "left_semi",
            table_rows=n_large,
        )
        n_pending = large_components.agg(F.sum("count")).first()[0]
        last_hop = _expand_frontier(
            pending_edges,
            hop,
            min(n_pending // 2, n_pending - n_large * edges_per_group),
            output_dir,
        )
        pending_edges = _remaining_edges(pending_edges, read_results("hop"), last_hop)
        hop = last_hop + 1
