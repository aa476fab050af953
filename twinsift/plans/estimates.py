"""Estimates for sizing a run in advance. They scan every row but shuffle only aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators.buckets import BUCKET_KEYS, bucket_sizes
from twinsift.operators.documents import drop_empty
from twinsift.operators.signatures import compute_signatures
from twinsift.operators.skew import semi_join
from twinsift.profiles import Profile
from twinsift.storage.scratch import materialize_and_count

# 2^14 HyperLogLog registers: 8 kB per sketch and a standard error of 0.8%.
_HLL_BITS = 14

# Expected number of sampled documents in a bucket right at the hot threshold. The probability of
# sampling fewer than half that many is 10^-14.
_EXPECTED_HITS = 200


def _distinct_estimate(value: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, _HLL_BITS))


def estimate_cardinalities(lines: DataFrame, profile: Profile) -> DataFrame:
    """Count documents and estimate distinct texts, shingles and buckets in a single pass."""
    text = F.col("text")
    bands = profile.banding.bands(F.col("signature"))
    buckets = F.transform(bands, lambda band, band_idx: F.xxhash64(band_idx, band))
    if profile.skip_short:
        buckets = F.when(~F.col("is_short"), buckets)
    hashes_by_metric = {
        "n_texts": F.array(F.xxhash64(text)),
        "n_shingles": profile.shingles(text, F.xxhash64),
        "n_buckets": buckets,
    }
    items = (
        compute_signatures(drop_empty(lines), profile, keep_text=True)
        .select(
            F.posexplode(F.array(*hashes_by_metric.values())).alias("kind", "items")
        )
        .select("kind", F.explode("items").alias("item"))
    )
    estimates = (
        _distinct_estimate(F.when(F.col("kind") == metric_idx, F.col("item"))).alias(
            name
        )
        for metric_idx, name in enumerate(hashes_by_metric)
    )
    return items.agg(F.count_if(F.col("kind") == 0).alias("n_docs"), *estimates)


def find_hot_buckets(bands: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Find buckets holding at least ``min_fraction`` of the documents and estimate ``n_docs``.

    Candidate buckets come from a document sample of fixed expected size, selected by id hash so
    that duplicate rows do not bias it. Each candidate is then counted over all rows with a
    HyperLogLog sketch. The cutoff is 75% of the threshold to allow for estimation error.
    """
    n_docs = bands.agg(_distinct_estimate(F.col("doc_id"))).first()[0]
    hot_threshold = max(1, min_fraction * n_docs)
    sample_rate = min(1, _EXPECTED_HITS / hot_threshold)
    sample = bands.filter(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < sample_rate * 2**53
    )
    candidates = bucket_sizes(sample).filter(
        F.col("n_docs") >= sample_rate * hot_threshold / 2
    )
    candidates, n_candidates = materialize_and_count(candidates, "candidates")
    return (
        semi_join(bands, candidates, BUCKET_KEYS, n_candidates)
        .groupBy(*BUCKET_KEYS)
        .agg(_distinct_estimate(F.col("doc_id")).alias("n_docs"))
        .filter(F.col("n_docs") >= 0.75 * hot_threshold)
    )
