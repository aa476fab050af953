"""Queries that compute MinHash signatures, LSH bands and the similarity of review pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.banding import Banding
from twinsift.operators.signatures import compute_signatures
from twinsift.plans.fitting import score_pairs
from twinsift.queries.inputs import (
    restore_record_id,
    corpus,
    record_signatures,
    load_signed_profile,
    load_unsigned_profile,
)
from twinsift.sources.tables import read_table


def _explode_signatures(signatures: DataFrame) -> DataFrame:
    exploded = signatures.select("doc_id", F.posexplode("signature"))
    return exploded.select(
        "doc_id",
        F.col("pos").cast("bigint").alias("perm_idx"),
        F.col("col").alias("value"),
    )


def _to_decimal_strings(signatures: DataFrame) -> DataFrame:
    return signatures.select(
        "doc_id", F.col("signature").cast("array<string>").alias("values")
    )


def _band_texts(banding: Banding, *extra_fields: Column) -> list[Column]:
    return [
        F.struct(
            *extra_fields,
            F.lit(band_idx).cast("bigint").alias("band_idx"),
            F.expr(
                f"array_join(slice(values, {first + 1}, {last - first + 1}), ' ') AS band"
            ),
        )
        for band_idx, (first, last) in enumerate(banding.ranges)
    ]


def minhash_signed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cluster job's signature for each document, one row per permutation."""
    return _explode_signatures(
        compute_signatures(
            corpus(spark, sf_dir), load_signed_profile(spark, sf_dir), packed=False
        )
    )


def minhash_unsigned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pair job's signature for each record, one row per permutation."""
    signatures = record_signatures(spark, sf_dir, load_unsigned_profile(spark, sf_dir))
    return restore_record_id(_explode_signatures(signatures))


def minhash_custom_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute record signatures with a custom hash (CRC-32) and coefficients (rows 32 to 95)."""
    profile = load_unsigned_profile(
        spark, sf_dir, positions=range(32, 96), shingle_hash=F.crc32
    )
    signatures = restore_record_id(
        _to_decimal_strings(record_signatures(spark, sf_dir, profile))
    )
    return signatures.select("id", F.array_join("values", " ").alias("signature"))


def lsh_bands_fixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each document's signature into ten bands of three values, as decimal strings."""
    profile = load_signed_profile(spark, sf_dir)
    bands = F.array(*_band_texts(profile.banding))
    signatures = _to_decimal_strings(
        compute_signatures(corpus(spark, sf_dir), profile, packed=False)
    )
    return signatures.select("doc_id", F.inline(bands))


def lsh_bands_derived(
    spark: SparkSession, sf_dir: str, requests: Sequence[int] = (16, 9)
) -> DataFrame:
    """Compute each record's bands per requested band count, deriving the width from the count."""
    profile = load_unsigned_profile(spark, sf_dir)
    bands = []
    for n_requested in requests:
        banding = Banding.derived(profile.num_perm, n_requested)
        bands += _band_texts(
            banding, F.lit(n_requested).cast("bigint").alias("requested")
        )
    signatures = restore_record_id(
        _to_decimal_strings(record_signatures(spark, sf_dir, profile))
    )
    return signatures.select("id", F.inline(F.array(*bands)))


def signature_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each review pair whose documents both exist."""
    pairs = read_table(spark, sf_dir, "review_pairs").drop("is_duplicate")
    return score_pairs(pairs, corpus(spark, sf_dir), load_signed_profile(spark, sf_dir))
