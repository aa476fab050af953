"""Streaming jobs that incrementally update the candidate graph and its clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.operators.buckets import BUCKET_KEYS, incremental_edges
from twinsift.operators.documents import lines_to_documents
from twinsift.operators.signatures import (
    band_rows,
    filter_matchable,
    compute_signatures,
)
from twinsift.operators.skew import lookup_join, with_group_minimum
from twinsift.plans.incremental import LabelTable
from twinsift.profiles import Profile
from twinsift.storage.batch_table import BatchTable, sum_by_key
from twinsift.storage.scratch import materialize, materialize_and_count
from twinsift.streaming.job import StreamJob
from twinsift.streaming.state import (
    get_first_seen_rows,
    track_bucket_state,
    get_touched_buckets,
)

_LINE_ID_TYPE = "struct<file_name: string, line_no: bigint>"
_LINES_SCHEMA = f"doc_id {_LINE_ID_TYPE}, first_copy {_LINE_ID_TYPE}, signature binary, is_short boolean"

_merge_edge_counts = sum_by_key(["src", "dst"], ["n_buckets"])


def _edge_delta(centre_col: str, n_buckets: int) -> Column:
    endpoints = F.col(centre_col).alias("src"), F.col("doc_id").alias("dst")
    return F.struct(*endpoints, F.lit(n_buckets).alias("n_buckets"))


class CandidateEdges(StreamJob):
    """Maintain candidate pairs and their bucket counts (``n_buckets``) from a stream of band rows.

    The state store tracks previously seen rows and each bucket's centre (its minimum ``doc_id``).
    Each new member adds one pair. Stored members are scanned only when a batch lowers a bucket's
    centre, to retract their pairs and link them to the new centre. A stream with monotonically
    increasing IDs never triggers this scan.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.members = self._table(
            "members", "band binary, band_idx int, doc_id bigint"
        )
        self.pairs = self._table(
            "pairs", "src bigint, dst bigint, n_buckets bigint", _merge_edge_counts
        )

    def result(self) -> DataFrame:
        """Return the candidate pairs still produced by at least one bucket."""
        return self.pairs.read()

    def _updates(self, stream: DataFrame) -> DataFrame:
        bucket = F.struct(*(F.col(f"row.{name}") for name in BUCKET_KEYS))
        return track_bucket_state(
            stream.select(*BUCKET_KEYS, "doc_id"), F.array(bucket), F.col("row.doc_id")
        )

    def _apply(self, updates: DataFrame, n_updates: int, batch_no: int) -> None:
        new_members = get_first_seen_rows(updates, batch_no)
        self.members.commit(batch_no, new_members)
        centres = get_touched_buckets(updates).withColumnRenamed("value", "centre")
        replaces_centre = (F.col("doc_id") == F.col("centre")) & (
            F.col("since") < batch_no
        )
        members_with_centres, n_changed = materialize_and_count(
            lookup_join(new_members, centres, BUCKET_KEYS, table_rows=n_updates),
            "joining",
            replaces_centre,
        )
        edge_deltas = members_with_centres.select(
            F.inline(F.array(_edge_delta("centre", 1)))
        )
        if n_changed:
            new_centres = members_with_centres.filter(replaces_centre).select(
                *BUCKET_KEYS, "centre"
            )
            affected = lookup_join(
                self.members.read(before=batch_no),
                new_centres,
                BUCKET_KEYS,
                table_rows=n_changed,
            )
            to_relink = with_group_minimum(
                materialize(affected, "moving"), BUCKET_KEYS, "doc_id", "former"
            )
            relink_deltas = F.array(_edge_delta("centre", 1), _edge_delta("former", -1))
            edge_deltas = edge_deltas.union(to_relink.select(F.inline(relink_deltas)))
        self.pairs.commit(
            batch_no, _merge_edge_counts(edge_deltas.filter("src != dst"))
        )


class LineClusters(StreamJob):
    """Incrementally cluster a stream of lines keyed by ``file_name`` and ``line_no``.

    A bucket's existing members already share a cluster, so each batch links to just one of them
    before merging labels. Nearly every line creates new buckets, too many for a state store, so
    lines are written to a table that each later batch scans once. Duplicate signatures within a
    batch are stored only for the first line. A line with no row in ``labels`` is its own root.
    """

    def __init__(self, spark: SparkSession, folder: str, profile: Profile) -> None:
        super().__init__(spark, folder, _LINES_SCHEMA + profile.describe())
        self._profile = profile
        # Exclude this table from snapshots, which would rewrite every signature without removing any.
        self.lines = BatchTable(spark, f"{folder}/lines", _LINES_SCHEMA)
        self.labels = LabelTable(spark, f"{folder}/labels", _LINE_ID_TYPE)
        self._tables.append(self.labels.table)

    def result(self) -> DataFrame:
        """Return each document with its cluster's first line as ``root_file`` and ``root_line``."""
        # Labels are committed last, so they determine which batches are complete.
        lines = self.lines.read(before=self.labels.table.next_batch())
        labels = self.labels.table.unmerged().union(lines.select("doc_id", "doc_id"))
        # Group by line_no first because it sorts much faster than file_name.
        by_line = labels.groupBy("doc_id.line_no", "doc_id.file_name")
        roots = by_line.agg(F.min("component").alias("root"))
        roots = roots.select("file_name", "line_no", "root.*")
        return roots.toDF("file_name", "line_no", "root_file", "root_line")

    def _updates(self, stream: DataFrame) -> DataFrame:
        return compute_signatures(lines_to_documents(stream), self._profile)

    def _apply(self, updates: DataFrame, n_updates: int, batch_no: int) -> None:
        with_first_copy = with_group_minimum(
            updates, ["signature", "is_short"], "doc_id", "first_copy"
        )
        deduped_signature = F.when(
            F.col("doc_id") == F.col("first_copy"), F.col("signature")
        )
        self.lines.commit(
            batch_no, with_first_copy.withColumn("signature", deduped_signature)
        )
        new_lines = self.lines.batch(batch_no)
        existing_bands = (
            self._bands(self.lines.read(before=batch_no)) if batch_no else None
        )
        edges = incremental_edges(
            self._bands(new_lines),
            n_updates * self._profile.banding.n_bands,
            existing_bands,
        )
        duplicate_edges = filter_matchable(new_lines, self._profile).select(
            "first_copy", "doc_id"
        )
        self.labels.merge(batch_no, edges.union(duplicate_edges))

    def _bands(self, lines: DataFrame) -> DataFrame:
        return band_rows(
            lines.filter("signature IS NOT NULL").drop("first_copy"), self._profile
        )
