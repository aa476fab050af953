"""Exact nearest-neighbour search within LSH buckets, without materializing all candidate pairs.

1. Deduplicate by signature. Documents with equal signatures are each other's nearest neighbours.
2. Compare each distinct signature with the first block of each of its buckets, in id order. This
   fully resolves buckets that fit in one block and gives a lower bound on the score for the rest.
3. Search larger buckets with prefix filtering (Chaudhuri et al., ICDE 2006): signatures that agree
   at ``s`` of ``k`` positions share a value that is among the ``k - s + 1`` rarest of both. Only
   that prefix is searched, so frequent values, such as those from templated text, are mostly skipped.

Comparisons run block against block inside tasks, which emit only each document's best match per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.functions.minhash import slice_signature, unpack_signatures
from twinsift.limits import BLOCK_SIGNATURES, TILE_SIGNATURES
from twinsift.operators.buckets import shared_bucket_members, smallest_members
from twinsift.operators.signatures import band_rows, filter_matchable
from twinsift.operators.skew import lookup_join, with_group_minimum
from twinsift.operators.tiles import TILE_KEYS, assign_tiles
from twinsift.profiles import Profile
from twinsift.storage.scratch import materialize, materialize_and_count

# The number of element-wise comparisons in one vectorized NumPy step.
_MAX_VALUES_PER_STEP = 1 << 23


def _find_best_candidates(
    tiles: pa.RecordBatch, band_ranges: tuple[tuple[int, int], ...]
) -> pa.RecordBatch:
    """Return the highest-scoring candidate for each query in each tile, taking the first on ties.

    Only candidates that share a band with the query are considered. Most tiles are tiny, so tiles
    of the same shape are batched together. Large tiles are processed a few queries at a time.
    """
    queries = tiles["seekers"].flatten()
    candidates = tiles["offers"].flatten()
    query_sigs, candidate_sigs = (
        unpack_signatures(side.field("signature")).T.copy()
        for side in (queries, candidates)
    )
    shapes = np.transpose(
        [tiles[side].value_lengths() for side in ("seekers", "offers")]
    )
    offsets = np.cumsum(shapes, axis=0) - shapes
    best_idx, scores = np.zeros((2, len(queries)), np.int64)
    for shape in np.unique(shapes, axis=0):
        shape_offsets = offsets[(shapes == shape).all(axis=1)]
        n_queries = max(1, _MAX_VALUES_PER_STEP // (len(query_sigs) * shape[1]))
        n_tiles = max(1, n_queries // shape[0])
        for tile_start, query_start in product(
            range(0, len(shape_offsets), n_tiles), range(0, shape[0], n_queries)
        ):
            batch_offsets = shape_offsets[tile_start : tile_start + n_tiles]
            rows = batch_offsets[:, :1] + np.arange(
                query_start, min(query_start + n_queries, shape[0])
            )
            columns = batch_offsets[:, 1:] + np.arange(shape[1])
            # The axes are signature position, tile, query and candidate.
            equal = (
                query_sigs.take(rows, 1)[..., :, None]
                == candidate_sigs.take(columns, 1)[..., None, :]
            )
            match_counts = equal.sum(axis=0, dtype=np.min_scalar_type(len(query_sigs)))
            shares_band = np.any(
                [equal[lo : hi + 1].all(axis=0) for lo, hi in band_ranges], axis=0
            )
            # Signatures are distinct here, so a match at every position is a self-match.
            match_counts *= shares_band & (match_counts < len(query_sigs))
            best_idx[rows] = np.take_along_axis(
                columns, match_counts.argmax(axis=2), axis=1
            )
            scores[rows] = match_counts.max(axis=2)
    output_columns = [
        queries.field("doc_id"),
        candidates.field("doc_id").take(best_idx),
        scores,
    ]
    return pa.record_batch(output_columns, names=["doc_id", "mate_id", "score"]).filter(
        scores > 0
    )


def _search_groups(
    members: DataFrame, signatures: DataFrame, profile: Profile
) -> DataFrame:
    """Compare queries (``seek``) with candidates (``offer``) within each ``group``."""
    entry = F.struct("doc_id", "signature")
    tiles = (
        assign_tiles(members, TILE_SIGNATURES.of(members.sparkSession), signatures)
        # A tile's rows are spread across partitions, so map-side aggregation would not help.
        .repartition(*TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .agg(
            F.collect_list(F.when(F.col("is_seeker"), entry)).alias("seekers"),
            F.sort_array(F.collect_list(F.when(~F.col("is_seeker"), entry))).alias(
                "offers"
            ),
        )
        .filter("size(seekers) > 0 AND size(offers) > 0")
    )
    band_ranges = profile.banding.ranges

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_best_candidates(batch, band_ranges)
            for batch in batches
            if batch.num_rows
        )

    schema = members.selectExpr("doc_id", "doc_id AS mate_id", "0L AS score").schema
    return tiles.select("seekers", "offers").mapInArrow(
        compare_batches, schema.toNullable()
    )


def _rare_value_groups(thresholds: DataFrame, num_perm: int) -> DataFrame:
    """Build prefix-filter groups that cover every match scoring at least a document's ``goal``."""
    signature_values = F.array(
        *(slice_signature(F.col("signature"), i) for i in range(num_perm))
    )
    prefix_length = (num_perm - F.col("goal") + 1).alias("reach")
    values = thresholds.select(
        "doc_id", prefix_length, F.posexplode(signature_values)
    ).select("doc_id", "reach", F.struct("col", "pos").alias("group"))
    frequencies = values.groupBy("group").agg(F.count("*").alias("n_holders"))
    rarity_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("n_holders", "group")
    )
    ranked = lookup_join(values, frequencies, ["group"]).withColumn(
        "rarity", rarity_rank
    )
    shared_values = materialize(ranked.filter("n_holders > 1"), "shared-values")
    # A prefix length of 1 requires an identical signature, and none remain after deduplication.
    is_query = F.expr("reach > 1 AND rarity <= reach")
    queried_groups = (
        shared_values.filter(is_query)
        .groupBy("group")
        .agg(F.max("reach").alias("widest_reach"))
    )
    members = lookup_join(shared_values, queried_groups, ["group"]).filter(
        "rarity <= widest_reach"
    )
    return members.select(
        "group", "doc_id", is_query.alias("seek"), F.lit(True).alias("offer")
    )


def _match_distinct_signatures(
    distinct_signatures: DataFrame, profile: Profile
) -> DataFrame:
    """Return scored matches that include the best match for each distinct signature."""
    block_size = BLOCK_SIGNATURES.of(distinct_signatures.sparkSession)
    signatures = distinct_signatures.select("doc_id", "signature")
    members = shared_bucket_members(band_rows(distinct_signatures, profile))
    first_blocks = (
        smallest_members(members, ["group"], block_size)
        .groupBy("group")
        .agg(F.max("doc_id").alias("last_offer"), F.count("*").alias("n_offers"))
    )
    full_blocks, n_full = materialize_and_count(
        first_blocks.filter(F.col("n_offers") == block_size), "full"
    )
    is_candidate = F.coalesce(F.col("doc_id") <= F.col("last_offer"), F.lit(True))
    members = lookup_join(
        members, full_blocks, ["group"], "left", table_rows=n_full
    ).select(
        "group",
        "doc_id",
        "last_offer",
        F.lit(True).alias("seek"),
        is_candidate.alias("offer"),
    )
    matches = _search_groups(members, signatures, profile)
    if not n_full:
        return matches

    best_matches = materialize(_select_best_matches(matches), "best-so-far")
    # Unsearched candidates have ids above this bound, so they can only win ties against ids above it.
    searched_bounds = (
        members.filter(F.col("last_offer").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("last_offer").alias("seen_up_to"))
    )
    min_score = F.col("score") + (F.col("mate_id") <= F.col("seen_up_to")).cast("int")
    thresholds = searched_bounds.join(best_matches, "doc_id").select(
        "doc_id", min_score.alias("goal")
    )
    thresholds = materialize(thresholds.join(signatures, "doc_id"), "goals")
    groups = _rare_value_groups(thresholds, profile.num_perm)
    return best_matches.unionByName(
        _search_groups(groups, thresholds.drop("goal"), profile)
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    sort_key = F.struct((-F.col("score")).alias("negated"), "mate_id")
    best_matches = matches.groupBy("doc_id").agg(F.min(sort_key).alias("best"))
    return best_matches.select(
        "doc_id", "best.mate_id", (-F.col("best.negated")).alias("score")
    )


def find_nearest_neighbours(signatures: DataFrame, profile: Profile) -> DataFrame:
    """Return the nearest neighbour (``mate_id``, ``similarity``) of each document sharing a bucket.

    Ties are broken by smallest id.
    """
    signatures = filter_matchable(signatures, profile)
    grouped = materialize(
        with_group_minimum(signatures, ["signature"], "doc_id", "first"), "twins"
    )
    is_first = F.col("doc_id") == F.col("first")
    max_score = F.lit(profile.num_perm).cast("bigint")
    duplicates = grouped.filter(~is_first)
    matches = (
        _match_distinct_signatures(grouped.filter(is_first).drop("first"), profile)
        .union(duplicates.select("doc_id", "first", max_score))
        .union(duplicates.select("first", "doc_id", max_score))
    )
    similarity = (F.col("score") / profile.num_perm).alias("similarity")
    return _select_best_matches(matches).select("doc_id", "mate_id", similarity)
