"""Queries that estimate data volume and skew before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.plans import estimates, mirrors
from twinsift.queries.inputs import load_signed_profile, with_readable_bucket
from twinsift.sources.tables import read_table


def estimate_run_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the input documents and estimate the cardinality of texts, shingles and buckets."""
    return estimates.estimate_cardinalities(
        read_table(spark, sf_dir, "corpus_lines"), load_signed_profile(spark, sf_dir)
    )


def estimate_hot_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored buckets containing at least 1% of the documents, with approximate sizes."""
    hot_buckets = estimates.find_hot_buckets(read_table(spark, sf_dir, "archive_bands"))
    return with_readable_bucket(hot_buckets, "n_docs")


def estimate_mirror_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of input files that are near-duplicates at the file level."""
    return mirrors.find_mirror_files(read_table(spark, sf_dir, "corpus_lines"))
