"""Generate candidate pairs from LSH buckets: documents with the same key in the same band.

Each bucket links its smallest id to every other member. This gives the same connectivity as all
pairs would, with an edge count that is linear in the bucket size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.operators.skew import bloom_prefilter, with_group_minimum
from twinsift.storage.scratch import materialize, materialize_and_count

# The band key comes first because Spark's sort compares a prefix of the first column first.
BUCKET_KEYS = ["band", "band_idx"]


def bucket_sizes(bands: DataFrame) -> DataFrame:
    """Return one row per bucket with its distinct document count ``n_docs`` and its ``min_id``."""
    members = bands.select(*BUCKET_KEYS, "doc_id").distinct()
    return members.groupBy(*BUCKET_KEYS).agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("min_id")
    )


def star_edges(bands: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Create an edge from each bucket's smallest id to each of its other members.

    Other columns are preserved, and duplicate band rows produce duplicate edges. The ``within``
    columns act as additional bucket keys.
    """
    edges = with_group_minimum(bands, [*BUCKET_KEYS, *within], "doc_id", "src")
    return edges.filter(F.col("src") != F.col("doc_id")).withColumnRenamed(
        "doc_id", "dst"
    )


def incremental_edges(
    new_bands: DataFrame, n_new: int, existing_bands: DataFrame | None = None
) -> DataFrame:
    """Link each of up to ``n_new`` new band rows to one bucket member, preferring an existing one.

    Most buckets are singletons. These are prefiltered by hash, so few rows outside shared buckets
    are shuffled with their ids. Edges are built on the actual bucket keys, not their hashes.
    ``existing_bands`` is scanned once.
    """
    bucket_hash = F.xxhash64(*BUCKET_KEYS)
    bands = new_bands.select(*BUCKET_KEYS, "doc_id", F.lit(True).alias("is_new"))
    if existing_bands is not None:
        matched_bands = bloom_prefilter(
            existing_bands, bucket_hash, new_bands.select(bucket_hash), n_new
        )
        bands = bands.union(
            materialize(matched_bands, "touched").select(
                *BUCKET_KEYS, "doc_id", F.lit(False)
            )
        )
    duplicate_hashes = (
        bands.groupBy(bucket_hash.alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )
    candidates = bloom_prefilter(
        bands, bucket_hash, *materialize_and_count(duplicate_hashes, "repeated")
    )
    members = materialize(candidates, "shared").selectExpr(
        *BUCKET_KEYS, "struct(is_new, doc_id) AS member"
    )
    with_anchor = with_group_minimum(members, BUCKET_KEYS, "member", "anchor")
    new_members = with_anchor.filter("member.is_new AND member != anchor")
    return new_members.selectExpr("anchor.doc_id AS src", "member.doc_id AS dst")


def candidate_pairs(bands: DataFrame) -> DataFrame:
    """Return star edges with ``src < dst``, deduplicated across bands."""
    return star_edges(bands).select("src", "dst").distinct()


def candidate_pair_counts(bands: DataFrame) -> DataFrame:
    """Return candidate pairs with ``n_bands``, the number of band rows that produced each pair."""
    return star_edges(bands).groupBy("src", "dst").agg(F.count("*").alias("n_bands"))


def shared_bucket_members(bands: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. Expects one row per document and band.

    ``group`` identifies a bucket by its smallest id and band index.
    """
    edges = materialize(star_edges(bands).drop("band"), "star-edges")
    group = F.struct("src", "band_idx").alias("group")
    star_centers = edges.select(group, F.col("src").alias("doc_id")).distinct()
    return star_centers.union(edges.select(group, "dst"))


def smallest_members(members: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``doc_id`` in each group.

    Spark also applies the rank limit before the shuffle, so a skewed group shuffles at most ``n``
    rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id"))
    return (
        members.withColumn("place", row_number)
        .filter(F.col("place") <= n)
        .drop("place")
    )
