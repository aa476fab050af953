"""Detect near-duplicate files using one long MinHash signature per file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.minhash import MAX_VALUE, segment_minima
from twinsift.limits import BLOCK_SIGNATURES
from twinsift.operators.buckets import shared_bucket_members
from twinsift.operators.documents import non_text_columns
from twinsift.operators.pairs import estimated_similarity, join_endpoints
from twinsift.operators.signatures import band_rows
from twinsift.operators.skew import (
    repartition_if_small,
    lookup_join,
    semi_join,
    materialize_for_skew_scan,
    ensure_parallelism,
    with_group_minimum,
)
from twinsift.operators.tiles import TILE_KEYS, assign_tiles
from twinsift.profiles import Profile, fast_profile
from twinsift.storage.scratch import materialize


def _compute_file_signatures(lines: DataFrame, profile: Profile) -> DataFrame:
    """Compute one signature per file from its lines' shingles, with the file name as ``doc_id``.

    Files without shingles are omitted. Each batch is pre-aggregated to per-file minima, so no
    single task has to process a whole file.
    """
    coefficients = profile.coefficients
    reduction = profile.reduction

    def compute_partial_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            by_file = batch.sort_by("file_name")
            files = pc.run_end_encode(by_file["file_name"])
            end_offsets = np.cumsum(by_file["hashes"].value_lengths())[
                files.run_ends.to_numpy() - 1
            ]
            lengths = np.diff(end_offsets, prepend=0)
            hashes = by_file["hashes"].flatten().to_numpy()
            minima = pa.array(
                list(segment_minima(hashes, lengths, coefficients, reduction))
            )
            yield pa.record_batch([files.values, minima], ["doc_id", "minima"]).filter(
                lengths > 0
            )

    hashed_lines = ensure_parallelism(lines, non_text_columns(lines)).select(
        "file_name", profile.hashes(F.col("text")).alias("hashes")
    )
    min_hash_hex = F.lpad(F.hex(F.min("col").bitwiseAND(MAX_VALUE)), 8, "0")
    ordered_values = F.sort_array(F.collect_list(F.struct("pos", "value")))["value"]
    return (
        hashed_lines.mapInArrow(
            compute_partial_minima, "doc_id string, minima array<bigint>"
        )
        .select("doc_id", F.posexplode("minima"))
        .groupBy("doc_id", "pos")
        .agg(min_hash_hex.alias("value"))
        .groupBy("doc_id")
        .agg(
            F.unhex(F.array_join(ordered_values, "")).alias("signature"),
            F.lit(False).alias("is_short"),
        )
    )


def _find_candidate_pairs(bands: DataFrame) -> DataFrame:
    """Return the distinct pairs of files that share a bucket, using a tiled self-join.

    Buckets with identical members are deduplicated first.
    """
    members = materialize(shared_bucket_members(bands), "members")
    bucket_hashes = members.groupBy("group").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("content")
    )
    distinct_buckets = bucket_hashes.groupBy("content").agg(
        F.min("group").alias("group")
    )
    join_sides = {"seek": F.lit(True), "offer": F.lit(True)}
    block_size = BLOCK_SIGNATURES.of(bands.sparkSession)
    tiles = assign_tiles(
        semi_join(members, distinct_buckets, ["group"]).withColumns(join_sides),
        block_size,
    )
    tiles = repartition_if_small(tiles, TILE_KEYS)
    left = tiles.filter("is_seeker").select(*TILE_KEYS, F.col("doc_id").alias("src"))
    right = tiles.filter("NOT is_seeker").select(
        *TILE_KEYS, F.col("doc_id").alias("dst")
    )
    # Prevent a broadcast join: Spark's size estimates ignore the rows replicated across tiles.
    pairs = left.join(right.hint("merge"), TILE_KEYS).filter("src < dst")
    return pairs.select("src", "dst").distinct()


def _expand_to_file_pairs(group_pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Expand each pair of identical-signature groups into file pairs, block by block."""
    block_size = BLOCK_SIGNATURES.of(files.sparkSession)
    block_counts = files.groupBy("first").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    files_by_block = lookup_join(files, block_counts, ["first"]).groupBy(
        "first", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).alias("block")
    )
    blocks = files_by_block.agg(F.collect_list("doc_id").alias("names"))
    tiles = join_endpoints(group_pairs, blocks.withColumnRenamed("first", "doc_id"))
    return (
        tiles.repartition("src", "src_block", "dst", "dst_block")
        .select(
            "src", "dst", "similarity", "dst_names", F.explode("src_names").alias("a")
        )
        .select("src", "dst", "similarity", "a", F.explode("dst_names").alias("b"))
        .filter("src != dst OR a < b")
        .selectExpr("least(a, b) AS file_a", "greatest(a, b) AS file_b", "similarity")
    )


def find_mirror_files(lines: DataFrame, min_similarity: float = 0.65) -> DataFrame:
    """Return pairs of files with nearly identical shingle sets, where ``file_a < file_b``.

    Signatures of 384 positions estimate the similarity with a standard error of at most 0.026.
    With 64 bands, the false negative rate is about 1 in 300 million at similarity 0.8, and the
    candidate false positive rate is 1 in a million at 0.05. Only one representative per distinct
    signature is compared, and the results are expanded to the remaining files at the end.
    """
    profile = fast_profile(n_bands=64, band_width=6)
    signatures = materialize(
        _compute_file_signatures(lines, profile), "file-signatures"
    )
    files = materialize(
        with_group_minimum(signatures, ["signature"], "doc_id", "first"), "files"
    )
    representatives = files.filter("doc_id = first").drop("first")
    pairs = materialize_for_skew_scan(
        _find_candidate_pairs(band_rows(representatives, profile)), "file-pairs"
    )
    scored = join_endpoints(
        repartition_if_small(pairs, ["src", "dst"]), representatives.drop("is_short")
    ).select("src", "dst", estimated_similarity(profile.num_perm).alias("similarity"))
    self_pairs = (
        files.filter("doc_id != first")
        .selectExpr("first", "first AS dst", "1D")
        .distinct()
    )
    scored = materialize(scored.union(self_pairs), "group-pairs")
    similar_pairs = scored.filter(F.col("similarity") >= min_similarity)
    return _expand_to_file_pairs(similar_pairs, files.select("first", "doc_id"))
