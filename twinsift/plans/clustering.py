"""Compute candidate pairs, component labels and clusters from a documents DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.buckets import candidate_pairs, star_edges
from twinsift.operators.clusters import cluster_sizes, member_lists
from twinsift.operators.components import component_labels, label_all
from twinsift.operators.edges import endpoint_ids
from twinsift.operators.pairs import estimated_similarity, join_endpoints
from twinsift.operators.signatures import (
    band_rows,
    filter_matchable,
    compute_signatures,
    stored_signatures,
)
from twinsift.operators.skew import (
    find_hot_keys,
    lookup_join,
    semi_join,
    materialize_for_skew_scan,
)
from twinsift.profiles import Profile
from twinsift.storage.filesystem import require_absent
from twinsift.storage.scratch import (
    materialize,
    materialize_and_count,
    scratch_scope,
    write_and_read,
)


def _build_edges(signatures: DataFrame, profile: Profile) -> DataFrame:
    """Build edges that yield the same connected components as the candidate pairs.

    Documents that share a hot signature are linked directly to a representative (the lowest
    ``doc_id``), and only the representative is split into bands.
    """
    signatures = filter_matchable(signatures, profile).select(
        "signature", "is_short", "doc_id"
    )
    hot_keys = find_hot_keys(signatures, ["signature"])
    if hot_keys is None:
        return star_edges(band_rows(signatures, profile))
    hot_rows = signatures.join(F.broadcast(hot_keys), "signature", "left_semi")
    representatives = materialize(
        hot_rows.groupBy("signature", "is_short").agg(F.min("doc_id")), "firsts"
    )
    rows_to_band = signatures.join(
        F.broadcast(hot_keys), "signature", "left_anti"
    ).union(representatives)
    src_lookup = F.broadcast(representatives.toDF("signature", "is_short", "src"))
    hot_edges = signatures.join(src_lookup, ["signature", "is_short"]).select(
        "src", "doc_id"
    )
    return (
        star_edges(band_rows(rows_to_band, profile))
        .select("src", "dst")
        .union(hot_edges)
    )


def label_signatures(
    signatures: DataFrame, profile: Profile, max_rounds: int | None = None
) -> DataFrame:
    """Return component labels for materialized signatures that share a bucket with another.

    ``max_rounds`` applies to the candidate pair graph itself, so setting it skips the hot key
    optimization to keep the round count independent of sampling.
    """
    if max_rounds is None:
        return component_labels(_build_edges(signatures, profile))
    return component_labels(star_edges(band_rows(signatures, profile)), max_rounds)


def matched_labels(
    documents: DataFrame, profile: Profile, max_rounds: int | None = None
) -> DataFrame:
    """Return component labels for documents in clusters of two or more.

    One shared band links two documents without further verification, and links are transitive.
    """
    signatures = stored_signatures(documents.select("doc_id", "text"), profile)
    return label_signatures(signatures, profile, max_rounds)


def _deduplicate_by_id(df: DataFrame, drop_repeats: bool) -> DataFrame:
    return df.dropDuplicates(["doc_id"]) if drop_repeats else df


def _prepare_signatures(
    documents: DataFrame, profile: Profile, drop_repeats: bool
) -> DataFrame:
    """Materialize signatures. Any deduplication runs after hashing to avoid shuffling texts."""
    signatures = compute_signatures(documents.select("doc_id", "text"), profile)
    return materialize(_deduplicate_by_id(signatures, drop_repeats), "signatures")


def duplicate_labels(
    documents: DataFrame,
    profile: Profile,
    max_rounds: int | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``is_short`` and ``component`` for every document, matched or not.

    With ``drop_repeats``, duplicate input rows are allowed and are deduplicated by ``doc_id``.
    """
    signatures = _prepare_signatures(documents, profile, drop_repeats)
    labels = label_signatures(signatures, profile, max_rounds)
    return label_all(signatures.select("doc_id", "is_short"), labels)


def save_labels(
    documents: DataFrame,
    profile: Profile,
    path: str,
    max_rounds: int | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Write every document's label to a new Parquet directory and read the result back."""
    require_absent(documents.sparkSession, path)
    with scratch_scope(documents.sparkSession):
        labels = duplicate_labels(documents, profile, max_rounds, drop_repeats)
        return write_and_read(labels.select("doc_id", "component"), path)


def duplicate_clusters(
    documents: DataFrame, profile: Profile, max_rounds: int | None = None
) -> DataFrame:
    """Return one row per cluster of two or more, with its root, size and non-root members."""
    return member_lists(matched_labels(documents, profile, max_rounds))


def with_cluster_size(labels: DataFrame) -> DataFrame:
    """Add ``n_docs``, the size of each document's cluster (1 for unmatched documents)."""
    labels = materialize_for_skew_scan(labels, "labels")
    with_sizes = lookup_join(labels, cluster_sizes(labels), ["component"], "left")
    return with_sizes.select(
        *labels.columns, F.coalesce("n_docs", F.lit(1)).alias("n_docs")
    )


def duplicate_pairs(
    documents: DataFrame, profile: Profile, drop_repeats: bool = False
) -> DataFrame:
    """Return unverified, unclustered candidate pairs with ``src_text`` and ``dst_text``.

    The corpus is filtered to the paired documents first, so its texts are shuffled at most once.
    """
    bands = band_rows(_prepare_signatures(documents, profile, drop_repeats), profile)
    pairs, n_pairs = materialize_and_count(candidate_pairs(bands), "pairs")
    paired_docs = semi_join(
        documents.select("doc_id", "text"), endpoint_ids(pairs), ["doc_id"], 2 * n_pairs
    )
    return join_endpoints(
        pairs, materialize(_deduplicate_by_id(paired_docs, drop_repeats), "paired")
    )


def verified_labels(
    documents: DataFrame, profile: Profile, min_similarity: float
) -> DataFrame:
    """Label all documents using candidate pairs with estimated similarity >= ``min_similarity``."""
    signatures = stored_signatures(documents.select("doc_id", "text"), profile)
    pairs = materialize_for_skew_scan(
        candidate_pairs(band_rows(signatures, profile)), "pairs"
    )
    verified_pairs = join_endpoints(pairs, signatures.drop("is_short")).filter(
        estimated_similarity(profile.num_perm) >= min_similarity
    )
    return label_all(signatures.select("doc_id"), component_labels(verified_pairs))
