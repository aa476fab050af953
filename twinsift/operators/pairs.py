"""Enrich document pairs with their texts and their estimated and exact similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import evaluate_once, with_optimizer_barrier
from twinsift.functions.minhash import similarity
from twinsift.operators.documents import filter_by_ids
from twinsift.operators.edges import endpoint_ids
from twinsift.operators.signatures import stored_signatures
from twinsift.operators.skew import repartition_if_small, lookup_join
from twinsift.profiles import Profile


def join_endpoints(
    pairs: DataFrame, documents: DataFrame, join_order: tuple[str, str] = ("dst", "src")
) -> DataFrame:
    """Join documents to both endpoints, adding each column ``x`` as ``src_x`` and ``dst_x``.

    Pairs with a null or unknown endpoint are dropped. The result is partitioned by the endpoint
    joined last. The default is ``src``, which avoids shuffling a star's centre once per member.
    """
    value_columns = [name for name in documents.columns if name != "doc_id"]
    joined = pairs
    for endpoint in join_order:
        renames = {"doc_id": endpoint} | {
            name: f"{endpoint}_{name}" for name in value_columns
        }
        lookup = documents.withColumnsRenamed(renames)
        joined = lookup_join(
            joined, lookup, [endpoint], key_source=pairs, salt_by=pairs.columns
        )
    added_columns = [
        f"{endpoint}_{name}" for name in value_columns for endpoint in ("src", "dst")
    ]
    return joined.select(*pairs.columns, *added_columns)


def with_signatures(
    pairs: DataFrame, documents: DataFrame, profile: Profile, keep_text: bool = False
) -> DataFrame:
    """Add ``src_signature`` and ``dst_signature``, computed only for documents in ``pairs``."""
    paired_documents = filter_by_ids(
        documents.select("doc_id", "text"), endpoint_ids(pairs)
    )
    return join_endpoints(
        pairs, stored_signatures(paired_documents, profile, keep_text).drop("is_short")
    )


def estimated_similarity(num_perm: int) -> Column:
    """Estimate a pair's similarity from the first ``num_perm`` positions of its signatures."""
    return similarity(F.col("src_signature"), F.col("dst_signature"), num_perm)


def shared_bands(profile: Profile) -> Column:
    """Count the bands in which a pair's signatures match."""
    return profile.banding.shared_bands(F.col("src_signature"), F.col("dst_signature"))


def with_overlap(pairs: DataFrame, profile: Profile) -> DataFrame:
    """Replace ``src_text`` and ``dst_text`` with exact overlap metrics for their shingle sets.

    ``n_both``, ``n_either`` and ``n_fewest`` are the sizes of the intersection, the union and the
    smaller set. ``jaccard`` is null when both sets are empty.
    """

    def distinct_shingles(text_column: str) -> Column:
        return F.array_distinct(profile.shingles(F.col(text_column)))

    def count_overlap(shingle_sets: Column) -> Column:
        src_set = F.element_at(shingle_sets, 1)
        dst_set = F.element_at(shingle_sets, -1)
        return F.struct(
            F.size(F.array_intersect(src_set, dst_set)).cast("bigint").alias("n_both"),
            (F.size(src_set).cast("bigint") + F.size(dst_set)).alias("n_sum"),
            F.least(F.size(src_set), F.size(dst_set)).alias("n_fewest"),
        )

    shingle_sets = F.when(
        F.col("src_text").eqNullSafe(F.col("dst_text")),
        F.array(distinct_shingles("src_text")),
    ).otherwise(F.array(distinct_shingles("src_text"), distinct_shingles("dst_text")))
    passthrough_columns = [
        name for name in pairs.columns if name not in ("src_text", "dst_text")
    ]
    with_counts = repartition_if_small(pairs, passthrough_columns).select(
        *passthrough_columns,
        with_optimizer_barrier(counts=evaluate_once(shingle_sets, count_overlap)),
    )
    return (
        with_counts.select(*passthrough_columns, "counts.*")
        .withColumn("n_either", F.col("n_sum") - F.col("n_both"))
        .withColumn("jaccard", F.try_divide("n_both", "n_either"))
        .drop("n_sum")
    )
