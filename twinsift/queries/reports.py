"""Queries that report on a run of the cluster job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.plans import reports
from twinsift.plans.clustering import matched_labels
from twinsift.queries.inputs import corpus, load_signed_profile
from twinsift.sources.tables import read_table


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of per-stage counts for the cluster job on the line corpus."""
    return reports.run_summary(
        read_table(spark, sf_dir, "corpus_lines"), load_signed_profile(spark, sf_dir)
    )


def file_duplicate_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each file's duplicate rate, counting duplicates of earlier text in any file."""
    lines = read_table(spark, sf_dir, "corpus_lines")
    return reports.file_duplicate_rates(lines, load_signed_profile(spark, sf_dir))


def band_bucket_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each band's bucket skew and how many of its candidate pairs earlier bands missed."""
    return reports.band_bucket_profile(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir)
    )


def cluster_size_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the cluster count and volume of duplicate text for each cluster size."""
    documents = corpus(spark, sf_dir)
    labels = matched_labels(documents, load_signed_profile(spark, sf_dir))
    return reports.cluster_size_distribution(labels, documents)


def largest_clusters(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` largest clusters with root texts, to spot boilerplate and false merges."""
    documents = corpus(spark, sf_dir)
    profile = load_signed_profile(spark, sf_dir)
    return reports.largest_clusters(
        matched_labels(documents, profile), documents, profile, n
    )


def source_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicates among the long documents by root source and member source."""
    documents = read_table(spark, sf_dir, "documents")
    return reports.source_overlap(
        matched_labels(documents, load_signed_profile(spark, sf_dir)), documents
    )
