"""Summary reports on the results of the clustering job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators.buckets import star_edges
from twinsift.operators.clusters import cluster_sizes, size_summary
from twinsift.operators.components import component_labels, label_all, filter_non_roots
from twinsift.operators.documents import lines_to_documents
from twinsift.operators.signatures import band_rows, stored_signatures
from twinsift.operators.skew import lookup_join, materialize_for_skew_scan
from twinsift.plans.clustering import label_signatures
from twinsift.profiles import Profile
from twinsift.storage.scratch import materialize


def merge_counts(keys: list[str], *count_dfs: DataFrame) -> DataFrame:
    """Union the count DataFrames and sum them by key. Missing counts default to 0."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    count_cols = [name for name in unioned.columns if name not in keys]
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    return unioned.groupBy(*keys).agg(*totals)


def _materialize_star_edges(signatures: DataFrame, profile: Profile) -> DataFrame:
    """Materialize the star edges so that a report shuffles band rows only once.

    Each document has one row per band, so ``band_idx`` and ``src`` identify a shared bucket, and a
    band's bucket count equals the number of its rows that are not the ``dst`` of an edge.
    """
    edges = star_edges(band_rows(signatures, profile)).select("band_idx", "src", "dst")
    return materialize(edges, "star-edges")


def _count_matchable(profile: Profile) -> Column:
    return F.count_if(~F.col("is_short")) if profile.skip_short else F.count("*")


def run_summary(lines: DataFrame, profile: Profile) -> DataFrame:
    """Return one row with the output counts of each stage, from input lines to clusters."""
    signatures = stored_signatures(lines_to_documents(lines), profile)
    edges = _materialize_star_edges(signatures, profile)
    shared_buckets = edges.groupBy("band_idx", "src").count()
    pairs = materialize(edges.select("src", "dst").distinct(), "pairs")
    return merge_counts(
        [],
        lines.agg(F.count("*").alias("n_lines")),
        signatures.agg(
            F.count("*").alias("n_docs"),
            F.count_if("is_short").alias("n_short"),
            (_count_matchable(profile) * profile.banding.n_bands).alias("n_buckets"),
        ),
        shared_buckets.agg(
            (-F.sum("count")).alias("n_buckets"), F.count("*").alias("n_shared_buckets")
        ),
        pairs.agg(F.count("*").alias("n_edges")),
        cluster_sizes(component_labels(pairs)).agg(*size_summary()),
    )


def file_duplicate_rates(lines: DataFrame, profile: Profile) -> DataFrame:
    """Return duplicate counts and rates per file, including the number of cross-file duplicates."""
    signatures = stored_signatures(lines_to_documents(lines), profile)
    duplicates = filter_non_roots(label_signatures(signatures, profile))
    file_name = F.col("doc_id.file_name")
    counts = merge_counts(
        ["file_name"],
        lines.select("file_name"),
        signatures.select(
            file_name,
            F.lit(1).alias("n_docs"),
            F.col("is_short").cast("int").alias("n_short"),
        ),
        duplicates.select(
            file_name,
            F.lit(1).alias("n_duplicates"),
            (file_name != F.col("component.file_name")).cast("int").alias("n_foreign"),
        ),
    )
    return counts.withColumn("duplicate_share", F.try_divide("n_duplicates", "n_docs"))


def band_bucket_profile(documents: DataFrame, profile: Profile) -> DataFrame:
    """Return each band's bucket skew and its count of candidate pairs not found by a lower band."""
    signatures = stored_signatures(documents.select("doc_id", "text"), profile)
    edges = _materialize_star_edges(signatures, profile)
    band_indices = F.sequence(
        F.lit(0).cast("bigint"), F.lit(profile.banding.n_bands - 1)
    )
    n_bucket_edges = F.col("count")
    counts = merge_counts(
        ["band_idx"],
        signatures.agg(_count_matchable(profile).alias("n_docs")).select(
            F.explode(band_indices).alias("band_idx"), "n_docs"
        ),
        edges.groupBy("band_idx", "src")
        .count()
        .groupBy("band_idx")
        .agg(
            F.count("*").alias("n_shared"),
            F.max(n_bucket_edges).alias("most_others"),
            F.sum(n_bucket_edges).alias("n_star_edges"),
            F.sum(F.shiftright(n_bucket_edges * (n_bucket_edges + 1), 1)).alias(
                "n_all_pairs"
            ),
        ),
        edges.groupBy("src", "dst")
        .agg(F.min("band_idx").alias("band_idx"))
        .select("band_idx", F.lit(1).alias("n_new_edges")),
    )
    return counts.select(
        "band_idx",
        (F.col("n_docs") - F.col("n_star_edges")).alias("n_buckets"),
        "n_shared",
        F.least(F.col("most_others") + 1, "n_docs").alias("largest_bucket"),
        "n_star_edges",
        "n_all_pairs",
        "n_new_edges",
    )


def cluster_size_distribution(labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Count clusters, documents and non-root characters by cluster size, including singletons."""
    lengths = documents.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")
    )
    duplicate_chars = F.when(
        F.col("doc_id") != F.col("component"), F.col("n_chars")
    ).otherwise(0)
    clusters = (
        label_all(lengths, labels)
        .groupBy("component")
        .agg(
            F.count("*").alias("cluster_size"), F.sum(duplicate_chars).alias("n_chars")
        )
    )
    return clusters.groupBy("cluster_size").agg(
        F.count("*").alias("n_clusters"),
        F.sum("cluster_size").alias("n_docs"),
        F.sum("n_chars").alias("duplicate_chars"),
    )


def largest_clusters(
    labels: DataFrame, documents: DataFrame, profile: Profile, n: int = 10
) -> DataFrame:
    """Return the ``n`` largest clusters with their root and counts of distinct and short texts.

    Few distinct texts suggest boilerplate; many short texts suggest a false-positive merge.
    """
    labels = materialize_for_skew_scan(labels, "labels")
    sort_keys = cluster_sizes(labels).select(
        (-F.col("n_docs")).alias("order"), "component"
    )
    ranking = F.sort_array(F.collect_list(F.struct("order", "component")))["component"]
    ranks = (
        sort_keys.orderBy("order", "component").limit(n).select(F.posexplode(ranking))
    )
    ranks = ranks.select(
        F.col("col").alias("component"), (F.col("pos") + 1).alias("place")
    )
    is_root_text = (F.col("doc_id") == F.col("component")) & F.col("text").isNotNull()
    text_counts = (
        lookup_join(labels, ranks, ["component"], table_rows=n)
        .join(documents, "doc_id")
        .groupBy("place", "component", F.coalesce("text", F.lit("")).alias("content"))
        .agg(
            F.count("*").alias("n_copies"),
            F.bool_or(is_root_text).alias("is_root_text"),
        )
    )
    is_short = F.size(profile.tokenizer(F.col("content"))) < profile.min_tokens
    return text_counts.groupBy(
        F.col("place").cast("bigint").alias("place"), "component"
    ).agg(
        F.sum("n_copies").alias("n_docs"),
        F.count("*").alias("n_texts"),
        F.sum(F.when(is_short, F.col("n_copies")).otherwise(0)).alias("n_short"),
        F.max(F.when(F.col("is_root_text"), F.col("content"))).alias("root_text"),
    )


def source_overlap(labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Count non-root members and their clusters by root ``source`` and member ``source``."""
    sources = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source")
    )
    members = filter_non_roots(labels).join(
        sources.toDF("doc_id", "member_source"), "doc_id"
    )
    member_counts = materialize_for_skew_scan(
        members.groupBy("component", "member_source").count(), "members"
    )
    return (
        lookup_join(
            member_counts, sources.toDF("component", "root_source"), ["component"]
        )
        .groupBy("root_source", "member_source")
        .agg(F.sum("count").alias("n_docs"), F.count("*").alias("n_clusters"))
    )
