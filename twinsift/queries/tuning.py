"""Queries for parameter tuning: sweeps, quality metrics and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.plans import fitting, quality, sweeps
from twinsift.profiles import signed_profile
from twinsift.queries.inputs import corpus, load_signed_profile, load_unsigned_profile
from twinsift.sources.tables import read_table

BAND_LAYOUTS = ((16, 2), (10, 3), (8, 4), (4, 8))
SEEDS = (0, 1, 2)
SHINGLE_SIZES = (2, 3, 5)
SIGNATURE_LENGTHS = (16, 32, 64, 128)


def _read_review_pairs_and_corpus(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "review_pairs"), corpus(spark, sf_dir)


def banding_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare pair and cluster counts across four band layouts on the same signatures."""
    return sweeps.banding_sweep(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir), BAND_LAYOUTS
    )


def shingle_size_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare pair and cluster counts across three shingle sizes on the same corpus."""
    return sweeps.shingle_size_sweep(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir), SHINGLE_SIZES
    )


def seed_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how the corpus's pairs and clusters vary when only the seed changes."""
    profiles = {seed: signed_profile(seed=seed) for seed in SEEDS}
    return sweeps.seed_sweep(corpus(spark, sf_dir), profiles)


def profile_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the corpus's cluster assignments under the cluster job and pair job profiles."""
    profiles = load_signed_profile(spark, sf_dir), load_unsigned_profile(spark, sf_dir)
    return sweeps.profile_agreement(
        corpus(spark, sf_dir), *profiles
    ).withColumnsRenamed(
        {
            "first_component": "signed_component",
            "second_component": "unsigned_component",
        }
    )


def candidate_pair_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute estimated and exact similarity for the cluster job's unverified candidate pairs."""
    return quality.candidate_pair_audit(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir)
    )


def cluster_cohesion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize member-to-root similarity per cluster to detect transitive chaining."""
    return quality.cluster_cohesion(
        corpus(spark, sf_dir), load_signed_profile(spark, sf_dir)
    )


def signature_error_by_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the similarity estimation error at each signature length."""
    profile = load_signed_profile(spark, sf_dir, max(SIGNATURE_LENGTHS))
    return quality.error_by_length(
        *_read_review_pairs_and_corpus(spark, sf_dir), profile, SIGNATURE_LENGTHS
    )


def band_recall_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the cluster job's recall on review pairs, binned by exact Jaccard similarity."""
    return quality.recall_curve(
        *_read_review_pairs_and_corpus(spark, sf_dir),
        load_signed_profile(spark, sf_dir),
    )


def fit_similarity_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a similarity threshold to the review labels and apply it to all review pairs."""
    predictions = fitting.predict_by_threshold(
        *_read_review_pairs_and_corpus(spark, sf_dir),
        load_signed_profile(spark, sf_dir),
    )
    return predictions.select("pair_id", "similarity", "threshold", "predicted")


def calibrate_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each review pair's similarity to the probability of being labelled a duplicate."""
    predictions = fitting.predict_probability(
        *_read_review_pairs_and_corpus(spark, sf_dir),
        load_signed_profile(spark, sf_dir),
    )
    return predictions.select("pair_id", "similarity", "probability")


def fit_band_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each band layout's errors against the review labels and flag the best layout."""
    return fitting.rank_band_layouts(
        *_read_review_pairs_and_corpus(spark, sf_dir),
        load_signed_profile(spark, sf_dir),
    )
