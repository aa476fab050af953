"""Connected components by iterative graph contraction.

In each round, every task merges its edges into local components and emits one ``(node, root)`` row
per node. A single shuffle groups these rows by node. Where a node has conflicting roots, those
roots form the edges of the next round. All other nodes are resolved, so each round is smaller than
the last. Labels are then propagated back by joining through the rounds in reverse order.

High-degree nodes need no skew handling: edges are never grouped by node, and a node emits one row
per chunk of edges regardless of its degree.

After the first round, roots are chosen by a hash of the id. Choosing the smallest id would shorten
an ascending path by only one node per round, whereas a random order removes a constant fraction of
any path. Each component is relabeled with its smallest id at the end.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from twinsift.functions.batches import (
    chunks,
    encode_edge_endpoints,
    find_component_roots,
)
from twinsift.limits import TASK_EDGES, require_positive
from twinsift.operators.edges import drop_self_loops, orient
from twinsift.operators.skew import lookup_join, with_group_minimum
from twinsift.operators.stars import iter_star_rounds
from twinsift.storage.scratch import materialize, materialize_and_count

log = logging.getLogger(__name__)


class UnfinishedComponents(RuntimeError):
    """Raised when connected components do not converge within the round limit."""


class _ContractionLevel(NamedTuple):
    """A round's output: each ``node``'s ``parent``, and at most ``n_left`` remaining edges."""

    parents: DataFrame
    left: DataFrame
    n_left: int


def local_roots(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest reachable node, within each chunk of edges.

    Partitions are sorted before chunking to make the result deterministic: a task retried after
    executor loss emits the same roots regardless of the order in which it fetches its edges.
    """

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_edges):
            nodes, src, dst = encode_edge_endpoints(chunk)
            roots = nodes.take(find_component_roots(len(nodes), src, dst))
            yield pa.record_batch([nodes, roots], names=["node", "root"])

    # Strings and structs sort much faster with a numeric leading sort key.
    sort_prefix = (
        []
        if isinstance(edges.schema["dst"].dataType, IntegralType)
        else [F.xxhash64("dst")]
    )
    sorted_edges = edges.sortWithinPartitions(*sort_prefix, "dst", "src")
    return sorted_edges.mapInArrow(contract_chunks, edges.toDF("node", "root").schema)


def _reconcile_roots(
    node_roots: DataFrame, *root_order: Column | str
) -> _ContractionLevel:
    """Make each node's first root its parent, and link its other roots to that parent."""
    node_window = Window.partitionBy("node").orderBy(*root_order)
    with_parent = node_roots.withColumns(
        {
            "parent": F.first("root").over(node_window),
            "root_before": F.lag("root").over(node_window),
        }
    )
    deduplicated = with_parent.filter("root IS DISTINCT FROM root_before").drop(
        "root_before"
    )
    materialized, n_remaining = materialize_and_count(
        deduplicated, "contraction", F.expr("root != parent")
    )
    remaining_edges = (
        materialized.filter("root != parent")
        .selectExpr("root AS src", "parent AS dst")
        .distinct()
    )
    return _ContractionLevel(
        materialized.filter("root = parent").drop("root"), remaining_edges, n_remaining
    )


def _contract_by_id(edges: DataFrame, chunk_edges: int) -> _ContractionLevel:
    return _reconcile_roots(local_roots(edges, chunk_edges), "root")


def _contract_by_hash(level: _ContractionLevel, chunk_edges: int) -> _ContractionLevel:
    hashed_ids = (
        F.struct(F.xxhash64(name), F.col(name).alias("id")) for name in ("src", "dst")
    )
    edges = level.left.coalesce(math.ceil(level.n_left / chunk_edges)).select(
        *hashed_ids
    )
    node_roots = local_roots(edges.toDF("src", "dst"), chunk_edges).select(
        "node.id", "root.id"
    )
    return _reconcile_roots(node_roots.toDF("node", "root"), F.xxhash64("root"), "root")


def _run_final_round(level: _ContractionLevel, chunk_edges: int) -> DataFrame:
    """Run the final round in a single task. The remaining edges must fit in one chunk."""
    return local_roots(level.left.coalesce(1), chunk_edges).toDF("node", "parent")


def _resolve_parents(level: _ContractionLevel, final_parents: DataFrame) -> DataFrame:
    """Replace each parent in ``level`` with the final parent assigned to it by later rounds."""
    ancestors = final_parents.toDF("parent", "ancestor")
    joined = lookup_join(
        level.parents, ancestors, ["parent"], "left", table_rows=2 * level.n_left
    )
    return joined.selectExpr("node", "coalesce(ancestor, parent) AS parent")


def _run_remaining_rounds(
    first_level: _ContractionLevel, chunk_edges: int
) -> DataFrame:
    """Label each ``node`` left after round one with its component's smallest id as ``parent``."""
    if first_level.n_left <= chunk_edges:
        return _run_final_round(first_level, chunk_edges)

    level, levels = first_level, []
    while level.n_left > chunk_edges:
        log.info(
            "contraction round %d starts with %d edges", len(levels) + 2, level.n_left
        )
        level = _contract_by_hash(level, chunk_edges)
        levels.append(level)

    log.info("the last contraction round starts with %d edges", level.n_left)
    labels = _run_final_round(level, chunk_edges)
    for level in reversed(levels):
        labels = materialize(_resolve_parents(level, labels), "ancestors")
    relabeled = with_group_minimum(
        labels.toDF("node", "ancestor"), ["ancestor"], "node", "parent"
    )
    return relabeled.drop("ancestor")


def _label_by_contraction(edges: DataFrame) -> DataFrame:
    chunk_edges = TASK_EDGES.of(edges.sparkSession)
    level = _contract_by_id(edges, chunk_edges)
    return (
        _resolve_parents(level, _run_remaining_rounds(level, chunk_edges))
        if level.n_left
        else level.parents
    )


def _label_by_star_rounds(edges: DataFrame, max_rounds: int) -> DataFrame:
    require_positive(max_rounds=max_rounds)
    oriented_edges = materialize(orient(edges, larger_first=True).distinct(), "edges")
    *_, last_round = islice(iter_star_rounds(oriented_edges), max_rounds)
    if not last_round.converged():
        raise UnfinishedComponents(f"edges were still moving in round {max_rounds}")
    return last_round.after_small.selectExpr("stack(2, src, dst, dst, dst)").distinct()


def component_labels(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every non-isolated node, including roots, with the smallest id in its component.

    Edge direction, duplicate edges and self-loops are ignored. Without ``max_rounds``, the graph is
    contracted until convergence. With it, the slower algorithm in :mod:`twinsift.operators.stars`
    is used, whose round count depends only on the graph. :class:`UnfinishedComponents` is raised
    unless one of the first ``max_rounds`` rounds leaves the edges unchanged.
    """
    edges = drop_self_loops(edges)
    labels = (
        _label_by_contraction(edges)
        if max_rounds is None
        else _label_by_star_rounds(edges, max_rounds)
    )
    return labels.toDF("doc_id", "component")


def filter_non_roots(labels: DataFrame) -> DataFrame:
    """Return the labels of all documents except each cluster's root (its smallest id)."""
    return labels.filter("doc_id != component")


def label_all(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component`` to every document, defaulting to its own ``doc_id`` if it has no label."""
    joined = documents.join(filter_non_roots(labels), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
