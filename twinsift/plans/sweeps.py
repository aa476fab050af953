"""Parameter sweeps that compare clustering results on the same corpus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.banding import Banding
from twinsift.functions.evaluation import with_optimizer_barrier
from twinsift.operators.buckets import star_edges
from twinsift.operators.clusters import cluster_sizes, size_summary
from twinsift.operators.components import component_labels, filter_non_roots
from twinsift.operators.signatures import band_rows, stored_signatures
from twinsift.operators.skew import lookup_join, ensure_parallelism
from twinsift.plans.reports import merge_counts
from twinsift.profiles import Profile
from twinsift.storage.scratch import materialize, materialize_and_count

Variant = tuple[DataFrame, Profile]


def _compute_variant_signatures(
    documents: DataFrame, profiles: Sequence[Profile]
) -> list[Variant]:
    """Pair each profile with its signatures, scanning the texts once and reusing shared hashes."""

    def get_hash_config(profile: Profile) -> tuple:
        return (
            profile.tokenizer,
            profile.shingle_size,
            profile.min_tokens,
            profile.shingle_hash,
        )

    profiles_by_name = {
        f"variant_{index}": profile for index, profile in enumerate(profiles)
    }
    col_by_config = {
        get_hash_config(profile): name for name, profile in profiles_by_name.items()
    }
    hash_cols = {
        name: profiles_by_name[name].hashes(F.col("text"))
        for name in col_by_config.values()
    }
    signature_cols = (
        p.minhash(F.col(col_by_config[get_hash_config(p)])).alias(name)
        for name, p in profiles_by_name.items()
    )
    hashed = ensure_parallelism(documents, ["doc_id"]).select(
        "doc_id", with_optimizer_barrier(**hash_cols)
    )
    signatures = materialize(hashed.select("doc_id", *signature_cols), "signatures")
    return [
        (signatures.select("doc_id", f"{name}.*"), profile)
        for name, profile in profiles_by_name.items()
    ]


def _build_combined_graph(variants: Sequence[Variant]) -> DataFrame:
    """Build one graph from all variants' candidate pairs, so connected components runs only once.

    Each node is a struct of the document ``id`` and the ``variant`` index.
    """
    variant_bands = (
        band_rows(signatures, profile).withColumn("variant", F.lit(index))
        for index, (signatures, profile) in enumerate(variants)
    )
    bands = reduce(DataFrame.union, variant_bands)
    pairs = (
        star_edges(bands, within=["variant"]).select("variant", "src", "dst").distinct()
    )
    return pairs.select(
        *(
            F.struct(F.col(endpoint).alias("id"), "variant").alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )


def _compare(variants: Sequence[Variant]) -> DataFrame:
    graph = materialize(_build_combined_graph(variants), "pairs")
    short_counts = (
        signatures.agg(
            F.lit(index).alias("variant"), F.count_if("is_short").alias("n_short")
        )
        for index, (signatures, _) in enumerate(variants)
    )
    return merge_counts(
        ["variant"],
        *short_counts,
        graph.select("src.variant", F.lit(1).alias("n_edges")),
        cluster_sizes(component_labels(graph))
        .groupBy("component.variant")
        .agg(*size_summary()),
    )


def _setting_column(name: str, values: Sequence[int]) -> Column:
    return F.lit(list(values))[F.col("variant")].cast("bigint").alias(name)


def banding_sweep(
    documents: DataFrame, profile: Profile, layouts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count pairs and clusters for each ``(n_bands, band_width)``, reusing the same signatures."""
    profiles = [profile.with_banding(Banding.fixed(*layout)) for layout in layouts]
    signatures = stored_signatures(documents.select("doc_id", "text"), profile)
    n_bands, band_widths = zip(*layouts)
    counts = _compare([(signatures, variant_profile) for variant_profile in profiles])
    setting_cols = _setting_column("n_bands", n_bands), _setting_column(
        "band_width", band_widths
    )
    return counts.select(*setting_cols, "*").drop("variant", "n_short")


def shingle_size_sweep(
    documents: DataFrame, profile: Profile, sizes: Sequence[int]
) -> DataFrame:
    """Count pairs and clusters for each shingle size; texts with fewer tokens count as short."""
    profiles = [replace(profile, shingle_size=size, min_tokens=size) for size in sizes]
    counts = _compare(_compute_variant_signatures(documents, profiles))
    return counts.select(_setting_column("shingle_size", sizes), "*").drop("variant")


def seed_sweep(documents: DataFrame, profiles: Mapping[int, Profile]) -> DataFrame:
    """Count pairs and clusters for each seed's profile.

    The variation across seeds shows how much random noise to expect when comparing settings.
    """
    counts = _compare(_compute_variant_signatures(documents, list(profiles.values())))
    return counts.select(_setting_column("seed", list(profiles)), "*").drop(
        "variant", "n_short"
    )


def profile_agreement(
    documents: DataFrame, first: Profile, second: Profile
) -> DataFrame:
    """Return each document's cluster under both profiles, with a ``same_members`` flag.

    Identical clusters share a root, so two clusters are identical unless some document is assigned
    to that root under only one of the profiles.
    """
    variants = _compute_variant_signatures(documents, [first, second])
    signatures, _ = variants[0]
    labels = filter_non_roots(component_labels(_build_combined_graph(variants)))
    roots = labels.selectExpr(
        "doc_id.id AS doc_id",
        "if(doc_id.variant = 0, component.id, doc_id.id) AS first",
        "if(doc_id.variant = 1, component.id, doc_id.id) AS second",
    )
    label_pairs = (
        roots.union(signatures.select("doc_id", "doc_id", "doc_id"))
        .groupBy("doc_id")
        .agg(
            F.min("first").alias("first_component"),
            F.min("second").alias("second_component"),
        )
    )
    is_mismatch = F.col("first_component") != F.col("second_component")
    label_pairs, n_mismatches = materialize_and_count(
        label_pairs, "labels", is_mismatch
    )
    mismatched_roots = label_pairs.filter(is_mismatch).selectExpr(
        "explode(array(first_component, second_component)) AS first_component",
        "true AS disputed",
    )
    joined = lookup_join(
        label_pairs,
        mismatched_roots.distinct(),
        ["first_component"],
        "left",
        table_rows=2 * n_mismatches,
    )
    return joined.select(
        *label_pairs.columns, F.col("disputed").isNull().alias("same_members")
    )
