"""Clustering and deduplication jobs that read and write files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.operators.buckets import candidate_pairs, star_edges
from twinsift.operators.components import component_labels, label_all, filter_non_roots
from twinsift.operators.signatures import (
    band_rows,
    compute_signatures,
    stored_signatures,
)
from twinsift.plans.clustering import label_signatures
from twinsift.profiles import Profile
from twinsift.sources import cluster_lines, text_files
from twinsift.sources.text_files import Paths
from twinsift.storage.commits import commit_once, fingerprint, pin_work_folder
from twinsift.storage.filesystem import require_absent
from twinsift.storage.scratch import scratch_scope, write_and_read


def _with_text_hash(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text_hash", F.xxhash64("text"))


def _fingerprint_input(documents: DataFrame) -> str:
    """Fingerprint line contents and positions. Ids are positional, so clusters depend on both."""
    return fingerprint(documents.select("doc_id", "file_name", "line_no", "text_hash"))


def cluster_files(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    profile: Profile,
    max_rounds: int | None = None,
) -> None:
    """Cluster the non-empty lines of text files and write one line of ids per cluster.

    Signatures are computed during the scan, so texts are read once and never shuffled or copied.
    """
    require_absent(spark, output_path)
    with scratch_scope(spark):
        hashed_docs = text_files.read_documents(
            spark,
            input_path,
            lambda lines: compute_signatures(_with_text_hash(lines), profile),
        )
        signatures = hashed_docs.select("doc_id", "signature", "is_short")
        labels = label_signatures(signatures, profile, max_rounds)
        provenance = {
            "input": _fingerprint_input(hashed_docs),
            "settings": profile.describe(),
        }
        cluster_lines.write_clusters(labels, output_path, **provenance)


def cluster_edges(
    edges: DataFrame, output_path: str, max_rounds: int | None = None
) -> None:
    """Write the connected components of an edge list, one line per cluster."""
    require_absent(edges.sparkSession, output_path)
    with scratch_scope(edges.sparkSession):
        cluster_lines.write_clusters(component_labels(edges, max_rounds), output_path)


def export_bands(documents: DataFrame, profile: Profile, output_path: str) -> DataFrame:
    """Write the documents' band rows to Parquet for :func:`cluster_bands` and return them."""
    signatures = compute_signatures(documents.select("doc_id", "text"), profile)
    bands = band_rows(signatures, profile).select("band_idx", "band", "doc_id")
    return write_and_read(bands, output_path)


def cluster_bands(
    bands: DataFrame, output_path: str, max_rounds: int | None = None
) -> None:
    """Cluster stored band rows and write one line per cluster, without reading the texts."""
    require_absent(bands.sparkSession, output_path)
    with scratch_scope(bands.sparkSession):
        cluster_lines.write_clusters(
            component_labels(star_edges(bands), max_rounds), output_path
        )


def read_clustered_input(
    spark: SparkSession,
    input_path: Paths,
    clusters_path: str,
    trust_input: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read the input documents and the labels that :func:`cluster_files` wrote for them.

    Clusters built from different input are rejected; a moved or copied corpus is still accepted.
    ``trust_input`` skips this check, for cluster files from other tools that record no provenance.
    """
    labels = cluster_lines.read_labels(spark, clusters_path)
    documents = text_files.read_documents(spark, input_path)
    if not trust_input:
        input_fingerprint = _fingerprint_input(_with_text_hash(documents))
        cluster_lines.validate_provenance(spark, clusters_path, input=input_fingerprint)
    return documents, labels


def keep_roots(
    spark: SparkSession,
    input_path: Paths,
    clusters_path: str,
    output_path: str,
    trust_input: bool = False,
) -> DataFrame:
    """Drop non-root documents from :func:`read_clustered_input`, then write and return the rest."""
    require_absent(spark, output_path)
    documents, labels = read_clustered_input(
        spark, input_path, clusters_path, trust_input
    )
    deduplicated = documents.join(filter_non_roots(labels), "doc_id", "left_anti")
    deduplicated.select("text").write.text(output_path)
    return deduplicated


class ResumableRun:
    """A clustering job with three checkpointed stages, each skipped if already committed.

    The work folder is tied to the profile and the input files' names, sizes and timestamps.
    """

    def __init__(
        self, spark: SparkSession, input_path: Paths, work_folder: str, profile: Profile
    ) -> None:
        self._spark = spark
        self._input_path = input_path
        self._folder = work_folder
        self._profile = profile
        pin_work_folder(
            spark,
            work_folder,
            text_files.describe_files(spark, input_path) + profile.describe(),
        )

    def documents(self) -> DataFrame:
        """Return the documents with their ids, file names and line numbers."""
        return commit_once(
            self._spark,
            self._folder,
            "documents",
            lambda: text_files.read_documents(self._spark, self._input_path),
        )

    def links(self) -> DataFrame:
        """Return the distinct candidate pairs."""

        def build_pairs() -> DataFrame:
            signatures = stored_signatures(
                self.documents().select("doc_id", "text"), self._profile
            )
            return candidate_pairs(band_rows(signatures, self._profile))

        return commit_once(self._spark, self._folder, "links", build_pairs)

    def labels(self, max_rounds: int | None = None) -> DataFrame:
        """Return ``doc_id``, ``file_name``, ``line_no`` and ``component`` for every document."""

        def build_labels() -> DataFrame:
            doc_metadata = self.documents().drop("text")
            return label_all(doc_metadata, component_labels(self.links(), max_rounds))

        return commit_once(self._spark, self._folder, "labels", build_labels)

    def write_clusters(self, output_path: str, max_rounds: int | None = None) -> None:
        """Run any remaining stages and write the same output as :func:`cluster_files`."""
        require_absent(self._spark, output_path)
        labels = self.labels(max_rounds)
        input_fingerprint = _fingerprint_input(_with_text_hash(self.documents()))
        provenance = {"input": input_fingerprint, "settings": self._profile.describe()}
        cluster_lines.write_clusters(labels, output_path, **provenance)
