"""Basic operations on edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan, without deduplicating."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def orient(edges: DataFrame, larger_first: bool = False) -> DataFrame:
    """Put each edge's smaller endpoint in ``src``, or the larger one if ``larger_first`` is set."""
    smaller = F.least("src", "dst")
    larger = F.greatest("src", "dst")
    src, dst = (larger, smaller) if larger_first else (smaller, larger)
    return edges.withColumns({"src": src, "dst": dst})


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, keeping only the ``src`` and ``dst`` columns."""
    return edges.select("src", "dst").filter("src != dst")


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Return one ``doc_id`` row for each endpoint of each edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("doc_id"))


def added_edges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct directed edges that are in ``after`` but not in ``before``.

    Unlike an anti-join, the aggregation combines heavily duplicated edges before the shuffle.
    """
    combined = before.selectExpr("src", "dst", "true AS known").union(
        after.selectExpr("src", "dst", "false AS known")
    )
    distinct_edges = combined.groupBy("src", "dst").agg(
        F.bool_or("known").alias("known")
    )
    return distinct_edges.filter("NOT known").drop("known")
