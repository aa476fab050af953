"""Select representatives so that no two share a bucket and every other document matches one.

A document is kept unless it shares a bucket with a kept document that has a smaller id. This is the
lexicographically first maximal independent set of the match graph, found without enumerating pairs.

In each round, tasks scan bounded chunks of documents in id order and resolve those that have no
dependency outside their chunk. Chunks are ordered by connected component, so a long chain of
near-duplicates is resolved in one pass. A join then drops every document that shares a bucket with
a kept one, regardless of bucket size, and only undecided documents enter the next round.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.batches import chunks, encode_edge_endpoints
from twinsift.limits import TASK_EDGES
from twinsift.operators.buckets import shared_bucket_members
from twinsift.operators.components import component_labels
from twinsift.operators.skew import lookup_join, semi_join
from twinsift.storage.scratch import materialize, materialize_and_count

log = logging.getLogger(__name__)


class UndecidedDocumentsError(RuntimeError):
    """Raised when the round limit is reached before every document is kept or dropped."""


def _resolve_chunk(chunk: pa.Table, n_bands: int) -> pa.Table:
    """Add ``kept`` to documents sorted by id; null if it depends on a smaller id in another chunk."""
    groups = chunk["groups"].combine_chunks()
    bucket_min_ids, band_indices = groups.flatten().flatten()
    member_ids = chunk["doc_id"].take(pc.list_parent_indices(groups))
    _, bucket_min_ids, member_ids = encode_edge_endpoints(
        pa.table({"src": bucket_min_ids, "dst": member_ids})
    )
    buckets = bucket_min_ids * n_bands + band_indices.to_numpy()
    # A bucket is free while all of its members so far are known to be dropped.
    free_buckets = set(buckets[bucket_min_ids == member_ids].tolist())
    claimed_buckets = set()
    decisions = []
    for start, end in pairwise(np.cumsum([0, *groups.value_lengths().to_numpy()])):
        doc_buckets = buckets[start:end].tolist()
        if not claimed_buckets.isdisjoint(doc_buckets):
            decisions.append(False)
            continue
        decisions.append(True if free_buckets.issuperset(doc_buckets) else None)
        free_buckets.difference_update(doc_buckets)
        claimed_buckets.update(doc_buckets if decisions[-1] else ())
    return chunk.append_column("kept", pa.array(decisions, pa.bool_()))


def _explode_groups(documents: DataFrame) -> DataFrame:
    return documents.select(F.explode("groups").alias("group"), "doc_id")


def _compute_keep_decisions(members: DataFrame, n_bands: int) -> tuple[DataFrame, int]:
    """Return the documents with their ``groups`` and ``kept`` flag, and the undecided count."""
    by_document = members.groupBy("doc_id").agg(F.collect_list("group").alias("groups"))
    documents, n_documents = materialize_and_count(by_document, "contenders")
    chunk_size = max(2, TASK_EDGES.of(members.sparkSession) // n_bands)
    if n_documents <= chunk_size:
        ordered = documents.coalesce(1).sortWithinPartitions("doc_id")
    else:
        labels = component_labels(
            _explode_groups(documents).selectExpr("group.src", "doc_id AS dst")
        )
        ordered = (
            documents.join(labels, "doc_id")
            .orderBy("component", "doc_id")
            .drop("component")
        )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_size):
            yield from _resolve_chunk(chunk, n_bands).to_batches()

    schema = documents.withColumn("kept", F.lit(None).cast("boolean")).schema
    return materialize_and_count(
        ordered.mapInArrow(resolve_partition, schema), "verdicts", F.isnull("kept")
    )


def _find_dropped_ids(
    members: DataFrame, n_bands: int, max_rounds: int | None
) -> DataFrame:
    dropped = members.select("doc_id").limit(0)
    for round_no in count(1):
        decisions, n_undecided = _compute_keep_decisions(members, n_bands)
        dropped = dropped.union(decisions.filter("NOT kept").select("doc_id"))
        if n_undecided:
            undecided = decisions.filter("kept IS NULL")
            duplicates = semi_join(
                _explode_groups(undecided),
                _explode_groups(decisions.filter("kept")),
                ["group"],
            )
            duplicates, n_duplicates = materialize_and_count(
                duplicates.select("doc_id").distinct(), "beaten"
            )
            dropped = dropped.union(duplicates)
            n_undecided = n_undecided - n_duplicates
        if not n_undecided:
            return dropped
        log.info("round %d leaves %d documents undecided", round_no, n_undecided)
        if max_rounds is not None and round_no >= max_rounds:
            raise UndecidedDocumentsError(
                f"{n_undecided} documents are open after round {round_no}"
            )
        remaining = _explode_groups(undecided.join(duplicates, "doc_id", "left_anti"))
        bands = remaining.selectExpr("group.src AS band", "group.band_idx", "doc_id")
        members = shared_bucket_members(materialize(bands, "open-bands"))


def assign_representatives(
    bands: DataFrame, n_bands: int, max_rounds: int | None = None
) -> DataFrame:
    """Map each dropped ``doc_id`` to ``kept_id``, the smallest kept id that shares a bucket with it.

    Expects at most one row per document in each of the ``n_bands`` bands. Every round resolves at
    least one chunk, so the search always terminates. Raises :class:`UndecidedDocumentsError` if
    ``max_rounds`` is reached first.
    """
    members = shared_bucket_members(bands)
    dropped = _find_dropped_ids(members, n_bands, max_rounds).withColumn(
        "is_dropped", F.lit(True)
    )
    flagged = materialize(members.join(dropped, "doc_id", "left"), "marked-members")
    representatives = flagged.filter("is_dropped IS NULL").selectExpr(
        "group", "doc_id AS kept_id"
    )
    matches = lookup_join(flagged.filter("is_dropped"), representatives, ["group"])
    return matches.groupBy("doc_id").agg(F.min("kept_id").alias("kept_id"))
