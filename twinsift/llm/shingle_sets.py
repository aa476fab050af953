"""Build globally ordered shingle sets from documents for a Jaccard similarity join.

A set with too many unique shingles (those found in no other set) cannot match anything. This is
true of most sets, so they are pruned in two exact counting passes: a prefilter over a fraction of
all shingles, then a full count over the remaining sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.llm.blocks import list_array, lengths_to_offsets, row_blocks, run_starts
from twinsift.llm.words import EncodedWords
from twinsift.operators.skew import lookup_join
from twinsift.storage.scratch import materialize, materialize_and_count

# A shingle's sort key is the log2 of its frequency, followed by this many bits of its hash.
HASH_BITS = 57

# The prefilter samples this multiple of the maximum fraction of unique shingles a set may have.
_PREFILTER_MARGIN = Fraction(3, 2)

_SUMMARY_SCHEMA = "doc_id bigint, n_shingles bigint, set_key binary"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lower-casing."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    starts, hashes = words.windows(width)
    ranges = pairwise(np.searchsorted(starts, words.offsets).tolist())
    sorted_hashes = (np.sort(hashes[low:high].view(np.int64)) for low, high in ranges)
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def min_required_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a set of ``n_shingles`` needs to reach the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


def _compute_sets(
    documents: DataFrame, width: int, include_shingles: bool
) -> DataFrame:
    """Compute each row's shingle set size, 128-bit ``set_key`` and, optionally, ``shingles``."""

    def summarise_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in row_blocks(batches):
            sets = shingle_sets(texts, width)
            sizes = [*map(len, sets)]
            keys = [*map(xxhash.xxh3_128_digest, sets)]
            columns = {"doc_id": block["doc_id"], "n_shingles": sizes, "set_key": keys}
            if include_shingles:
                columns["shingles"] = list_array(
                    lengths_to_offsets(sizes), np.concatenate(sets)
                )
            yield pa.record_batch(columns)

    return documents.mapInArrow(
        summarise_sets, _SUMMARY_SCHEMA + ", shingles array<bigint>" * include_shingles
    )


def set_members(documents: DataFrame, width: int) -> DataFrame:
    """Return ``n_rows``, ``n_shingles`` and ``set_id`` for each ``doc_id``.

    ``set_id`` is the smallest ``doc_id`` with the same shingle set.
    """
    largest = F.max(F.struct("n_shingles", "set_key")).alias("largest")
    per_doc = (
        _compute_sets(documents, width, False)
        .groupBy("doc_id")
        .agg(largest, F.count("*").alias("n"))
    )
    set_keys = materialize(
        per_doc.selectExpr("doc_id", "n AS n_rows", "largest.*"), "set-keys"
    )
    canonical_ids = set_keys.groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("n")
    )
    duplicate_sets, n_duplicate_sets = materialize_and_count(
        canonical_ids.filter("n > 1").drop("n"), "copied-sets"
    )
    members = lookup_join(
        set_keys, duplicate_sets, ["set_key"], "left", table_rows=n_duplicate_sets
    )
    members = members.withColumn("set_id", F.coalesce("set_id", "doc_id"))
    return materialize(members.drop("set_key"), "set-members")


def _count_unique_shingles(
    documents: DataFrame, width: int, sample_fraction: Fraction
) -> DataFrame:
    """Count the shingles unique to each document (``n_own``) in a fraction of the hash space."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in row_blocks(batches):
            samples = [
                shingles[shingles <= max_hash]
                for shingles in shingle_sets(texts, width)
            ]
            doc_ids = np.repeat(block["doc_id"].to_numpy(), [*map(len, samples)])
            yield pa.record_batch(
                {"shingle": np.concatenate(samples), "doc_id": doc_ids}
            )

    return (
        documents.mapInArrow(emit_postings, "shingle bigint, doc_id bigint")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy(F.col("doc_id").alias("set_id"))
        .agg(F.count("*").alias("n_own"))
    )


def _prefilter_sets(
    documents: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that pass the unique-shingle prefilter, with their ``n_copies``."""
    unique_counts = _count_unique_shingles(
        documents, width, _PREFILTER_MARGIN * (1 - threshold)
    )
    by_set = members.filter("n_shingles > 0").groupBy("set_id", "n_shingles")
    set_counts = by_set.agg(
        F.count("*").alias("n_copies"), F.sum("n_rows").alias("n_rows")
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
    candidates = set_counts.join(unique_counts, "set_id", "left").filter(
        (F.col("n_rows") > 1) | (max_overlap >= min_required_overlap(threshold))
    )
    candidates = candidates.selectExpr("set_id AS doc_id", "n_copies")
    candidates, n_candidates = materialize_and_count(candidates, "screened-ids")
    texts = lookup_join(
        documents, candidates, ["doc_id"], "left_semi", table_rows=n_candidates
    )
    sets = (
        _compute_sets(texts, width, True)
        .join(candidates, "doc_id")
        .groupBy("doc_id", "n_copies")
    )
    largest = sets.agg(
        F.max(F.struct("n_shingles", "set_key", "shingles")).alias("largest")
    )
    candidate_sets = largest.selectExpr(
        "doc_id AS set_id", "n_copies", "largest.*"
    ).drop("set_key")
    return materialize(candidate_sets, "screened-sets", compression="zstd")


def ordered_sets(
    documents: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``set_id``, ``n_copies``, ``n_shingles`` and ``shingles`` for each candidate set.

    ``shingles`` lists only those shared by multiple sets, in a global order with rare ones first.
    """
    set_columns = ["set_id", "n_copies", "n_shingles"]
    sets = _prefilter_sets(documents, members, width, threshold)
    postings = sets.select(*set_columns, F.explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    frequency_prefix = F.shiftleft(F.floor(F.log2("count")), HASH_BITS)
    sort_key = frequency_prefix + F.pmod("shingle", 1 << HASH_BITS)
    shared_shingles = (
        lookup_join(postings, frequencies, ["shingle"], salt_by=["set_id"])
        .select(*set_columns, sort_key.alias("shingle"))
        .repartition("set_id")
        .groupBy(*set_columns)
        .agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
    )
    candidates = shared_shingles.filter(
        F.size("shingles") >= min_required_overlap(threshold)
    )
    return materialize(candidates, "ordered-sets", compression="zstd")
