"""Input readers, profile loaders and column helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.operators.signatures import compute_signatures
from twinsift.profiles import Profile, signed_profile, unsigned_profile
from twinsift.sources.tables import read_coefficients, read_table


def corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stored corpus, whose documents have integer ids."""
    return read_table(spark, sf_dir, "corpus_docs")


def read_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read crawl records as documents with string ids, including duplicate rows from retries."""
    return read_table(spark, sf_dir, "crawl_records").withColumnRenamed("id", "doc_id")


def records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read crawl records, deduplicated by ``doc_id``."""
    return read_downloads(spark, sf_dir).dropDuplicates(["doc_id"])


def record_signatures(spark: SparkSession, sf_dir: str, profile: Profile) -> DataFrame:
    """Compute each record's signature, deduplicating afterwards to avoid shuffling the text."""
    return compute_signatures(
        read_downloads(spark, sf_dir), profile, packed=False
    ).dropDuplicates(["doc_id"])


def restore_record_id(df: DataFrame) -> DataFrame:
    """Rename ``doc_id`` back to ``id``, its name in the crawl records."""
    return df.withColumnRenamed("doc_id", "id")


def with_readable_bucket(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``band_idx``, the hex-encoded band as ``band_hex``, and ``extra_cols``."""
    band_idx = F.col("band_idx").cast("bigint")
    return df.select(band_idx, F.lower(F.hex("band")).alias("band_hex"), *extra_cols)


def load_signed_profile(
    spark: SparkSession, sf_dir: str, num_perm: int = 32, **settings
) -> Profile:
    """Load the cluster job's profile using the coefficients stored in ``sf_dir``."""
    coefficients = read_coefficients(spark, sf_dir, "signed", range(num_perm))
    return signed_profile(num_perm=num_perm, coefficients=coefficients, **settings)


def load_unsigned_profile(
    spark: SparkSession, sf_dir: str, positions: range = range(32), **settings
) -> Profile:
    """Load the pair job's profile using the coefficients stored in ``sf_dir``."""
    coefficients = read_coefficients(spark, sf_dir, "unsigned", positions)
    return unsigned_profile(
        num_perm=len(positions), coefficients=coefficients, **settings
    )
