"""Fit matching parameters from pairs labelled with ``is_duplicate`` (null means unlabelled).

Spark aggregates the labelled pairs into a histogram whose size depends only on the signature
length. The models are fitted exactly on that histogram.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.minhash import slice_signature
from twinsift.operators.pairs import estimated_similarity, with_signatures
from twinsift.profiles import Profile
from twinsift.storage.scratch import materialize

_IS_LABELLED = "is_duplicate IS NOT NULL"


def score_pairs(pairs: DataFrame, documents: DataFrame, profile: Profile) -> DataFrame:
    """Add the estimated ``similarity``, keeping only pairs with both endpoints in ``documents``."""
    similarity = estimated_similarity(profile.num_perm).alias("similarity")
    return with_signatures(pairs, documents, profile).select(*pairs.columns, similarity)


def _agreement_count(num_perm: int) -> Column:
    return F.round(F.col("similarity") * num_perm).cast("int")


def _count_pair_labels(scored: DataFrame, num_perm: int) -> Counter[tuple[int, bool]]:
    """Count labelled pairs by number of matching signature positions and label."""
    counts = (
        scored.filter(_IS_LABELLED)
        .groupBy(_agreement_count(num_perm), "is_duplicate")
        .count()
    )
    return Counter({(n_matches, label): n for n_matches, label, n in counts.collect()})


def fit_threshold(scored: DataFrame, num_perm: int) -> float:
    """Return the highest similarity threshold that minimizes classification errors."""
    counts = _count_pair_labels(scored, num_perm)

    def count_errors(cutoff: int) -> int:
        return sum(
            n
            for (n_matches, label), n in counts.items()
            if (n_matches >= cutoff) != label
        )

    return min(range(num_perm + 1, -1, -1), key=count_errors) / num_perm


def fit_probabilities(scored: DataFrame, num_perm: int) -> list[float | None]:
    """Return the duplicate probability for 0 to ``num_perm`` matching signature positions.

    Fits an isotonic regression to the labels with the pool adjacent violators algorithm. Values
    between two observed match counts use the lower count's probability. If no pairs are labelled,
    every probability is None.
    """
    counts = _count_pair_labels(scored, num_perm)
    pools: list[tuple[int, int, int]] = []
    for start in sorted({n_matches for n_matches, _ in counts}):
        positive, total = (
            counts[start, True],
            counts[start, True] + counts[start, False],
        )
        while pools and pools[-1][1] * total > positive * pools[-1][2]:
            start, pooled_positive, pooled_total = pools.pop()
            positive, total = positive + pooled_positive, total + pooled_total
        pools.append((start, positive, total))
    probabilities = [positive / total for _, positive, total in pools] or [None]
    boundaries = [start for start, _, _ in pools[1:]]
    return [
        probabilities[bisect_right(boundaries, n_matches)]
        for n_matches in range(num_perm + 1)
    ]


def predict_by_threshold(
    pairs: DataFrame, documents: DataFrame, profile: Profile
) -> DataFrame:
    """Score all pairs, fit a ``threshold`` on the labelled ones and add a ``predicted`` column."""
    scored = materialize(score_pairs(pairs, documents, profile), "scored")
    threshold = F.lit(fit_threshold(scored, profile.num_perm))
    return scored.withColumns(
        {"threshold": threshold, "predicted": scored.similarity >= threshold}
    )


def predict_probability(
    pairs: DataFrame, documents: DataFrame, profile: Profile
) -> DataFrame:
    """Score all pairs and add the fitted duplicate ``probability`` for their similarity."""
    scored = materialize(score_pairs(pairs, documents, profile), "scored")
    probabilities = F.lit(fit_probabilities(scored, profile.num_perm)).cast(
        "array<double>"
    )
    return scored.withColumn(
        "probability", probabilities[_agreement_count(profile.num_perm)]
    )


def _first_agreeing_bands(num_perm: int) -> Column:
    """Return the 1-based index of the first matching band (0 if none) for each width from 1."""

    def find_first_match(width: Column) -> Column:
        def band_matches(offset: Column) -> Column:
            src = F.col("src_signature")
            dst = F.col("dst_signature")
            return slice_signature(src, offset, width) == slice_signature(
                dst, offset, width
            )

        offsets = F.sequence(F.lit(0), num_perm - width, width)
        return F.array_position(F.transform(offsets, band_matches), True)

    return F.transform(F.sequence(F.lit(1), F.lit(num_perm)), find_first_match)


def rank_band_layouts(
    pairs: DataFrame, documents: DataFrame, profile: Profile
) -> DataFrame:
    """Count false positives and false negatives for every band layout that fits the signature.

    ``chosen`` marks the layout with the fewest errors. Ties go to fewer, then narrower, bands.
    """
    num_perm = profile.num_perm
    labelled = with_signatures(pairs.filter(_IS_LABELLED), documents, profile)
    first_matches = labelled.select(
        "is_duplicate", F.posexplode(_first_agreeing_bands(num_perm))
    )
    histogram = first_matches.groupBy("pos", "col", "is_duplicate").count().collect()
    counts = Counter(
        {(pos + 1, n_bands, label): n for pos, n_bands, label, n in histogram}
    )
    n_positive = sum(counts[1, n_bands, True] for n_bands in range(num_perm + 1))

    layouts = []
    for width in range(1, num_perm + 1):
        n_false_positives = 0
        n_false_negatives = n_positive
        for n_bands in range(1, num_perm // width + 1):
            n_false_positives += counts[width, n_bands, False]
            n_false_negatives -= counts[width, n_bands, True]
            layouts.append((n_bands, width, n_false_positives, n_false_negatives))
    best_layout = min(layouts, key=lambda layout: (sum(layout[2:]), layout))
    columns = [*map(list, zip(*layouts)), [layout == best_layout for layout in layouts]]
    column_names = ["n_bands", "band_width", "n_false_hits", "n_misses", "chosen"]
    return pairs.sparkSession.createDataFrame(pa.table(columns, names=column_names))
