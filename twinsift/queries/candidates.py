"""Queries for LSH buckets and candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.banding import Banding
from twinsift.operators import buckets
from twinsift.operators.nearest import find_nearest_neighbours
from twinsift.operators.signatures import band_rows, stored_signatures
from twinsift.plans import clustering, files
from twinsift.queries.inputs import (
    corpus,
    read_downloads,
    load_signed_profile,
    load_unsigned_profile,
    with_readable_bucket,
)
from twinsift.sources.tables import read_table
from twinsift.storage.scratch import scratch_path

UNEVEN_RANGES = ((0, 1), (2, 4), (3, 7), (8, 11), (12, 19), (16, 31))


def export_band_rows(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the corpus's band rows with 12-byte keys for later clustering without the texts."""
    output = output or scratch_path(spark, "bands")
    exported_bands = files.export_bands(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir), output
    )
    return with_readable_bucket(exported_bands, "doc_id")


def lsh_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and minimum id of each bucket in the stored band rows."""
    sizes = buckets.bucket_sizes(read_table(spark, sf_dir, "archive_bands"))
    return with_readable_bucket(sizes, "n_docs", "min_id")


def bucket_star_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an edge from each stored bucket's minimum id to each of its other members."""
    edges = buckets.star_edges(read_table(spark, sf_dir, "archive_bands")).distinct()
    return with_readable_bucket(edges, "src", "dst")


def candidate_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clustering job's distinct candidate pairs for the corpus."""
    profile = load_signed_profile(spark, sf_dir)
    signatures = stored_signatures(corpus(spark, sf_dir), profile)
    return buckets.candidate_pairs(band_rows(signatures, profile))


def candidate_edges_custom_ranges(
    spark: SparkSession, sf_dir: str, ranges: Sequence[tuple[int, int]] = UNEVEN_RANGES
) -> DataFrame:
    """Return candidate pairs for custom band ranges, with the number of bands producing each."""
    profile = load_signed_profile(spark, sf_dir).with_banding(Banding.of(ranges))
    signatures = stored_signatures(corpus(spark, sf_dir), profile)
    return buckets.candidate_pair_counts(band_rows(signatures, profile))


def pair_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clustering job's candidate pairs with both texts for side-by-side review."""
    return clustering.duplicate_pairs(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir)
    )


def duplicate_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pair job on records with string ids and return candidate pairs with both texts."""
    profile = load_unsigned_profile(spark, sf_dir)
    return clustering.duplicate_pairs(
        read_downloads(spark, sf_dir), profile, drop_repeats=True
    )


def closest_bucket_mate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each matched document's nearest neighbour among those sharing a bucket with it."""
    profile = load_signed_profile(spark, sf_dir)
    return find_nearest_neighbours(
        stored_signatures(corpus(spark, sf_dir), profile), profile
    )
