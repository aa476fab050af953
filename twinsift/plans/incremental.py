"""Incremental updates to stored bands and labels.

Batch numbers must increase. Updates are idempotent: replaying an applied batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.limits import require_positive
from twinsift.operators.buckets import BUCKET_KEYS, star_edges
from twinsift.operators.components import component_labels, label_all, filter_non_roots
from twinsift.operators.edges import drop_self_loops, endpoint_ids
from twinsift.operators.pairs import join_endpoints
from twinsift.operators.signatures import filter_matchable, compute_signatures
from twinsift.operators.skew import lookup_join, semi_join, materialize_for_skew_scan
from twinsift.profiles import Profile
from twinsift.storage.batch_table import BatchTable, keep_max_by_key, smallest
from twinsift.storage.commits import pin_work_folder
from twinsift.storage.scratch import materialize, materialize_and_count, scratch_scope

# A document's current version is the maximum by these columns, regardless of arrival order.
VERSION_COLUMNS = ["fetched_at", "delivery_id"]

current_versions = keep_max_by_key(["doc_id"], VERSION_COLUMNS)
_current_bands = keep_max_by_key(["doc_id", "band_idx"], VERSION_COLUMNS)
_lowest_labels = smallest(["doc_id"], "component")


def _singleton_labels(ids: DataFrame) -> DataFrame:
    return ids.select("doc_id", F.col("doc_id").alias("component"))


def _read_last_change(labels: BatchTable) -> DataFrame:
    previous_labels = labels.read(before=labels.next_batch() - 1).toDF(
        "doc_id", "old_component"
    )
    return previous_labels.join(labels.read(), "doc_id", "right")


def arrival_batch(feed: DataFrame, n_batches: int) -> Column:
    """Return a 0-based batch number that splits the feed into ``received_at`` quantiles."""
    require_positive(n_batches=n_batches)
    received_at = F.unix_micros("received_at")
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = (
        feed.agg(F.percentile_approx(received_at, quantiles)).first()[0] or []
    )
    return sum(
        ((received_at > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )


class LabelTable:
    """Component labels for an append-only graph. Earlier edges are neither stored nor needed."""

    def __init__(
        self, spark: SparkSession, folder: str, id_type: str = "bigint"
    ) -> None:
        self._spark = spark
        schema = f"doc_id {id_type}, component {id_type}"
        self.table = BatchTable(spark, folder, schema, _lowest_labels)

    def merge(
        self, batch_no: int, edges: DataFrame, nodes: DataFrame | None = None
    ) -> None:
        """Merge a batch of edges. Optional ``nodes`` are labelled even if they have no edges."""
        if self.table.has(batch_no):
            return
        with scratch_scope(self._spark):
            updates = (
                self._relabel(edges)
                if self.table.next_batch()
                else component_labels(edges)
            )
            if nodes is not None:
                updates = updates.union(_singleton_labels(nodes))
            self.table.commit(batch_no, _lowest_labels(updates))

    def read(self) -> DataFrame:
        """Return the current label of every node, including roots."""
        return self.table.read()

    def last_change(self) -> DataFrame:
        """Return all labels with ``old_component``, the value before the last batch or null."""
        return _read_last_change(self.table)

    def _relabel(self, edges: DataFrame) -> DataFrame:
        """Run connected components on the roots linked by the edges and relabel their members.

        This scans the stored rows twice. They do not need to be merged first: a superseded row
        references a former root, and a former root never becomes a root again.
        """
        stored_labels = filter_non_roots(self.table.unmerged())
        edges, n_edges = materialize_and_count(
            drop_self_loops(edges).distinct(), "new-edges"
        )
        endpoints = endpoint_ids(edges)
        endpoint_labels = semi_join(stored_labels, endpoints, ["doc_id"], 2 * n_edges)
        endpoint_roots = materialize(
            _lowest_labels(endpoint_labels.union(_singleton_labels(endpoints))),
            "end-roots",
        )
        root_edges = join_endpoints(edges, endpoint_roots).select(
            "src_component", "dst_component"
        )
        new_roots, n_roots = materialize_and_count(
            component_labels(root_edges.toDF("src", "dst")), "new-roots"
        )
        root_mapping = filter_non_roots(new_roots).toDF("component", "target")
        relabelled = lookup_join(
            stored_labels, root_mapping, ["component"], table_rows=n_roots
        )
        return new_roots.union(relabelled.select("doc_id", "target"))


class BandIndex:
    """A versioned index of the band rows for each document's current text.

    Short texts are always indexed, flagged ``is_short``, as they also supersede earlier versions.
    """

    def __init__(self, spark: SparkSession, folder: str, profile: Profile) -> None:
        pin_work_folder(spark, folder, profile.describe())
        self._spark = spark
        self._profile = profile
        schema = (
            "doc_id bigint, band_idx int, band binary, is_short boolean, "
            "fetched_at timestamp_ltz, delivery_id bigint"
        )
        self.table = BatchTable(spark, folder, schema, _current_bands)

    def load(self, documents: DataFrame) -> None:
        """Index the initial corpus as batch 0. Any delivery supersedes these unversioned texts."""
        unversioned = documents.select(
            "doc_id", "text", *(F.lit(None).alias(c) for c in VERSION_COLUMNS)
        )
        self._commit(0, unversioned)

    def upsert(self, batch_no: int, deliveries: DataFrame) -> None:
        """Compute and store band rows for deliveries that are newer than the indexed version."""
        if self.table.has(batch_no):
            return
        version = F.struct(*VERSION_COLUMNS)
        is_versioned_first_band = (F.col("band_idx") == 0) & F.col(
            "delivery_id"
        ).isNotNull()
        indexed = self.table.unmerged().filter(is_versioned_first_band)
        indexed = indexed.select(
            F.col("doc_id").alias("indexed_id"), version.alias("indexed")
        )
        is_stale = (F.col("doc_id") == F.col("indexed_id")) & (
            version <= F.col("indexed")
        )
        latest_deliveries = current_versions(
            deliveries.select("doc_id", "text", *VERSION_COLUMNS)
        )
        self._commit(batch_no, latest_deliveries.join(indexed, is_stale, "left_anti"))

    def read(self) -> DataFrame:
        """Return the current band rows; ``delivery_id`` is null for rows from the initial load."""
        return self.table.read()

    def _commit(self, batch_no: int, documents: DataFrame) -> None:
        bands = F.posexplode(self._profile.banding.bands(F.col("signature")))
        signatures = compute_signatures(documents, self._profile)
        self.table.commit(
            batch_no, signatures.select("*", bands.alias("band_idx", "band"))
        )


class ClusterIndex:
    """Band rows and component labels for a corpus that receives inserts and updates."""

    def __init__(self, spark: SparkSession, folder: str, profile: Profile) -> None:
        self._spark = spark
        self._profile = profile
        self.bands = BandIndex(spark, f"{folder}/bands", profile)
        schema = "doc_id bigint, component bigint"
        self.labels = BatchTable(
            spark, f"{folder}/labels", schema, keep_max_by_key(["doc_id"])
        )

    def load(self, documents: DataFrame) -> None:
        """Index and cluster the initial corpus as batch 0."""
        self.bands.load(documents)
        if not self.labels.has(0):
            with scratch_scope(self._spark):
                self._cluster(0, self.bands.table.batch(0))

    def update(self, batch_no: int, deliveries: DataFrame) -> None:
        """Upsert deliveries and recluster the affected documents; clusters may merge or split."""
        self.bands.upsert(batch_no, deliveries)
        if not self.labels.has(batch_no):
            with scratch_scope(self._spark):
                self._cluster(batch_no, materialize(self._touched_bands(), "touched"))

    def last_change(self) -> DataFrame:
        """Return all labels with ``old_component``, the value before the last batch or null."""
        return _read_last_change(self.labels)

    def _cluster(self, batch_no: int, bands: DataFrame) -> None:
        ids = bands.filter(F.col("band_idx") == 0).select("doc_id")
        edges = star_edges(
            filter_matchable(bands, self._profile).select("doc_id", *BUCKET_KEYS)
        )
        self.labels.commit(batch_no, label_all(ids, component_labels(edges)))

    def _touched_bands(self) -> DataFrame:
        """Return current bands for the changed documents and every cluster they leave or link to.

        No edges lead outside this set of documents, so all other labels remain valid.
        """
        changed_bands = self.bands.table.since(self.labels.next_batch())
        stored_bands = self.bands.table.unmerged()
        labels = materialize_for_skew_scan(self.labels.read(), "labels")
        matching_bands = semi_join(
            stored_bands, changed_bands, BUCKET_KEYS, changed_bands.count()
        )
        roots = (
            semi_join(labels, matching_bands, ["doc_id"]).select("component").distinct()
        )
        roots, n_roots = materialize_and_count(roots, "touched-roots")
        members = semi_join(labels, roots, ["component"], n_roots)
        affected_ids = (
            members.select("doc_id").union(changed_bands.select("doc_id")).distinct()
        )
        affected_ids, n_ids = materialize_and_count(affected_ids, "touched-ids")
        return _current_bands(semi_join(stored_bands, affected_ids, ["doc_id"], n_ids))
