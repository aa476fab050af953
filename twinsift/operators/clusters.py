"""Views of a label table: cluster sizes, member lists and members with their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators.components import filter_non_roots

# Ids that differ only in this many low bits are sorted and serialized in the same chunk.
_CHUNK_BITS = 16


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Return ``n_docs``, including the root, for each cluster of two or more documents."""
    return (
        filter_non_roots(labels)
        .groupBy("component")
        .agg((F.count("*") + 1).alias("n_docs"))
    )


def size_summary() -> list[Column]:
    """Return aggregates over cluster sizes: cluster count, duplicate count and maximum size."""
    return [
        F.count("n_docs").alias("n_clusters"),
        F.coalesce(F.sum(F.col("n_docs") - 1), F.lit(0)).alias("n_duplicates"),
        F.coalesce(F.max("n_docs"), F.lit(0)).alias("largest_cluster"),
    ]


def member_chunks(labels: DataFrame) -> DataFrame:
    """Serialize each cluster's non-root integer ids as text, in chunks of at most 65,536 ``ids``.

    Sorting a cluster's chunks by ``piece`` gives its members in ascending order.
    """
    ids = F.sort_array(F.collect_list("doc_id")).cast("array<string>")
    return (
        filter_non_roots(labels)
        .groupBy("component", F.shiftright("doc_id", _CHUNK_BITS).alias("piece"))
        .agg(F.count("*").alias("n_ids"), F.array_join(ids, " ").alias("ids"))
    )


def member_lists(labels: DataFrame) -> DataFrame:
    """Return ``n_docs`` and the ascending non-root ``members`` for each cluster of integer ids.

    Chunks are sorted and serialized in parallel; only the final concatenation runs in one task.
    Each list is a single string, which Spark limits to 2 GB. Label tables and cluster files have
    no such limit.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece", "ids")))["ids"]
    return (
        member_chunks(labels)
        .groupBy("component")
        .agg(
            (F.sum("n_ids") + 1).alias("n_docs"),
            F.array_join(sorted_chunks, " ").alias("members"),
        )
    )


def members_with_texts(labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each labeled document to its ``text`` and flag cluster roots with ``is_root``."""
    is_root = F.col("doc_id") == F.col("component")
    joined = labels.join(documents, "doc_id")
    return joined.select("component", "doc_id", is_root.alias("is_root"), "text")
