"""Evaluate MinHash signatures and LSH banding against exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.buckets import candidate_pairs
from twinsift.operators.components import label_all, filter_non_roots
from twinsift.operators.documents import filter_by_ids
from twinsift.operators.edges import endpoint_ids
from twinsift.operators.pairs import (
    estimated_similarity,
    shared_bands,
    join_endpoints,
    with_overlap,
    with_signatures,
)
from twinsift.operators.signatures import band_rows, stored_signatures
from twinsift.operators.skew import materialize_for_skew_scan
from twinsift.plans.clustering import label_signatures
from twinsift.profiles import Profile
from twinsift.storage.scratch import materialize


def _join_texts_and_attributes(
    attributes: DataFrame, pairs: DataFrame, documents: DataFrame
) -> DataFrame:
    """Filter the corpus to paired documents, then join both endpoints' texts and ``attributes``."""
    paired_docs = filter_by_ids(
        documents.select("doc_id", "text"), endpoint_ids(pairs)
    ).join(attributes, "doc_id")
    # Join on dst last to distribute the expensive text comparison across a star graph's members.
    return join_endpoints(
        pairs, materialize(paired_docs, "listed"), join_order=("src", "dst")
    )


def candidate_pair_audit(documents: DataFrame, profile: Profile) -> DataFrame:
    """Return each candidate pair with its shared band count and estimated and exact similarity."""
    signatures = stored_signatures(documents.select("doc_id", "text"), profile)
    pairs = materialize(candidate_pairs(band_rows(signatures, profile)), "pairs")
    enriched_pairs = _join_texts_and_attributes(
        signatures.drop("is_short"), pairs, documents
    )
    return with_overlap(enriched_pairs, profile).select(
        "src",
        "dst",
        shared_bands(profile).alias("n_bands"),
        estimated_similarity(profile.num_perm).alias("similarity"),
        "jaccard",
    )


def cluster_cohesion(documents: DataFrame, profile: Profile) -> DataFrame:
    """Summarize similarity to each cluster's root and count members that share no band with it."""
    signatures = stored_signatures(documents.select("doc_id", "text"), profile)
    members = filter_non_roots(label_signatures(signatures, profile)).toDF("dst", "src")
    scored = join_endpoints(
        materialize_for_skew_scan(members, "members"), signatures.drop("is_short")
    ).select(
        F.col("src").alias("component"),
        "dst",
        estimated_similarity(profile.num_perm).alias("similarity"),
        (shared_bands(profile) == 0).alias("is_indirect"),
    )
    return scored.groupBy("component").agg(
        (F.count("*") + 1).alias("n_docs"),
        F.min("similarity").alias("min_similarity"),
        F.avg("similarity").alias("mean_similarity"),
        F.min(F.struct("similarity", "dst"))["dst"].alias("farthest_id"),
        F.count_if("is_indirect").alias("n_indirect"),
    )


def error_by_length(
    pairs: DataFrame, documents: DataFrame, profile: Profile, lengths: Sequence[int]
) -> DataFrame:
    """Return the absolute error of the similarity estimate on ``pairs`` per signature length.

    Shorter signatures are prefixes of the full one, so signatures are computed only once. Pairs
    with a short text are excluded.
    """
    if not 1 <= min(lengths) <= max(lengths) <= profile.num_perm:
        raise ValueError(f"lengths must be from 1 to {profile.num_perm}, got {lengths}")
    scored = with_overlap(
        with_signatures(pairs, documents, profile, keep_text=True), profile
    )
    errors = scored.filter(F.col("n_fewest") > 0).select(
        F.array(
            *(F.abs(estimated_similarity(n) - F.col("jaccard")) for n in lengths)
        ).alias("all")
    )
    stats_by_length = (
        F.struct(
            F.lit(length).cast("bigint").alias("num_perm"),
            F.count("*").alias("n_pairs"),
            F.avg(F.col("all")[index]).alias("mean_error"),
            F.max(F.col("all")[index]).alias("max_error"),
        )
        for index, length in enumerate(lengths)
    )
    return errors.select(F.inline(F.array(*stats_by_length)))


def recall_curve(pairs: DataFrame, documents: DataFrame, profile: Profile) -> DataFrame:
    """Count pairs sharing a band or cluster per 0.1-wide Jaccard bin, with the LSH expectation."""
    signatures = stored_signatures(documents.select("doc_id", "text"), profile)
    attributes = label_all(
        signatures.drop("is_short"), label_signatures(signatures, profile)
    )
    scored = with_overlap(
        _join_texts_and_attributes(attributes, pairs, documents), profile
    )
    return (
        scored.filter(F.col("n_fewest") > 0)
        .groupBy(F.expr("10 * n_both DIV n_either").alias("jaccard_bin"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(shared_bands(profile) > 0).alias("n_banded"),
            F.count_if(F.col("src_component") == F.col("dst_component")).alias(
                "n_clustered"
            ),
            F.sum(profile.banding.candidate_chance(F.col("jaccard"))).alias(
                "expected_banded"
            ),
        )
    )
