"""Queries that persist a result, update it incrementally and return the persisted state.

``folder`` is initialized from the stored data on first use, and each call applies one update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.minhash import signature_text
from twinsift.plans.incremental import (
    BandIndex,
    ClusterIndex,
    LabelTable,
    arrival_batch,
)
from twinsift.queries.inputs import corpus, load_signed_profile
from twinsift.sources.tables import read_table
from twinsift.storage.scratch import scratch_path


def components_merge_edges(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge late edges into the persisted labels and return each node's old and new component."""
    labels = LabelTable(spark, folder or scratch_path(spark, "label-table"))
    labels.merge(0, read_table(spark, sf_dir, "match_edges"))
    labels.merge(labels.table.next_batch(), read_table(spark, sf_dir, "late_edges"))
    return labels.last_change()


def band_index_upsert(
    spark: SparkSession, sf_dir: str, folder: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert the feed's new and updated documents into the corpus band index and return its rows."""
    index = BandIndex(
        spark,
        folder or scratch_path(spark, "band-index"),
        load_signed_profile(spark, sf_dir),
    )
    index.load(corpus(spark, sf_dir))
    feed = read_table(spark, sf_dir, "doc_feed")
    batch_col = arrival_batch(feed, n_batches)
    for batch_idx in range(n_batches):
        index.upsert(index.table.next_batch(), feed.filter(batch_col == batch_idx))
    band = signature_text(F.col("band")).alias("band")
    return index.read().select(
        "doc_id", F.col("band_idx").cast("bigint"), band, "delivery_id"
    )


def recluster_after_feed(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed into the cluster index and return each document's old and new cluster."""
    index = ClusterIndex(
        spark,
        folder or scratch_path(spark, "clusters"),
        load_signed_profile(spark, sf_dir),
    )
    index.load(corpus(spark, sf_dir))
    index.update(index.bands.table.next_batch(), read_table(spark, sf_dir, "doc_feed"))
    return index.last_change()
