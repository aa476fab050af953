"""Queries that cluster a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators.clusters import members_with_texts
from twinsift.operators.paths import paths_to_roots
from twinsift.plans import clustering, thinning
from twinsift.plans.files import cluster_bands
from twinsift.profiles import fast_profile
from twinsift.queries.candidates import candidate_edges
from twinsift.queries.inputs import (
    corpus,
    read_downloads,
    load_signed_profile,
    load_unsigned_profile,
)
from twinsift.sources.cluster_lines import read_labels
from twinsift.sources.tables import read_table
from twinsift.storage.scratch import scratch_path


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the long documents and return each cluster's root and sorted members."""
    documents = read_table(spark, sf_dir, "documents")
    return clustering.duplicate_clusters(documents, load_signed_profile(spark, sf_dir))


def duplicate_labels(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each document's cluster label to a table and return the written rows."""
    output = output or scratch_path(spark, "labels")
    return clustering.save_labels(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir), output
    )


def duplicate_labels_skip_short(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label documents, leaving texts too short to shingle as singletons instead of one cluster."""
    profile = load_signed_profile(spark, sf_dir, skip_short=True)
    return clustering.duplicate_labels(corpus(spark, sf_dir), profile)


def duplicate_labels_custom(
    spark: SparkSession,
    sf_dir: str,
    num_perm: int = 128,
    shingle_size: int = 5,
    min_tokens: int = 2,
    n_bands: int = 18,
    band_width: int = 7,
) -> DataFrame:
    """Label documents with stricter defaults: longer signatures, larger shingles, wider bands."""
    profile = load_signed_profile(
        spark,
        sf_dir,
        num_perm,
        shingle_size=shingle_size,
        min_tokens=min_tokens,
        n_bands=n_bands,
        band_width=band_width,
    )
    return clustering.duplicate_labels(corpus(spark, sf_dir), profile).drop("is_short")


def approximate_duplicate_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label documents using a faster hash; results may differ from the clustering job's."""
    return clustering.duplicate_labels(corpus(spark, sf_dir), fast_profile()).drop(
        "is_short"
    )


def similarity_filtered_clusters(
    spark: SparkSession, sf_dir: str, min_similarity: float = 0.75
) -> DataFrame:
    """Label documents using only candidate pairs that meet the signature similarity threshold."""
    return clustering.verified_labels(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir), min_similarity
    )


def select_representatives(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate in id order, write the result and return each document's representative."""
    output = output or scratch_path(spark, "representatives")
    return thinning.select_representatives(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir), output
    )


def cluster_in_passes(
    spark: SparkSession, sf_dir: str, seeds: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Return each document's final root after reclustering roots and singletons with new seeds."""
    return thinning.cluster_in_passes(corpus(spark, sf_dir), seeds)


def record_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's cluster label and cluster size, using the pair job's profile."""
    profile = load_unsigned_profile(spark, sf_dir)
    labels = clustering.duplicate_labels(
        read_downloads(spark, sf_dir), profile, drop_repeats=True
    )
    labels_with_size = clustering.with_cluster_size(labels.drop("is_short"))
    return labels_with_size.withColumnsRenamed({"doc_id": "id", "n_docs": "n_records"})


def cluster_stored_bands(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write cluster lines using only the stored band rows and return the written labels."""
    output = output or scratch_path(spark, "clusters")
    cluster_bands(read_table(spark, sf_dir, "archive_bands"), output)
    return read_labels(spark, output)


def cluster_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the root and member texts of each cluster for review."""
    documents = corpus(spark, sf_dir)
    labels = clustering.matched_labels(documents, load_signed_profile(spark, sf_dir))
    return members_with_texts(labels, documents)


def cluster_link_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain each document's cluster with a shortest path of candidate pairs to the root."""
    return paths_to_roots(candidate_edges(spark, sf_dir))
