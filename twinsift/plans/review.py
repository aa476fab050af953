"""Join the ids from a completed run on text files back to their texts for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.operators.buckets import star_edges
from twinsift.operators.components import filter_non_roots
from twinsift.operators.pairs import join_endpoints
from twinsift.operators.signatures import band_rows, stored_signatures
from twinsift.plans.files import read_clustered_input
from twinsift.profiles import Profile
from twinsift.sources import cluster_lines
from twinsift.sources.text_files import Paths
from twinsift.storage.filesystem import require_absent
from twinsift.storage.scratch import materialize, scratch_scope, write_and_read

_DISPLAY_COLUMNS = ("file", "line", "text")


def export_review_pairs(
    spark: SparkSession,
    input_path: Paths,
    clusters_path: str,
    output_path: str,
    profile: Profile,
) -> DataFrame:
    """Write all candidate pairs and root-member pairs to Parquet and return the written rows.

    Each row has ``component``, ``src`` < ``dst``, ``is_candidate``, and the file, line and full
    text of both endpoints. Raises if the input or profile differs from the original run's. Only
    clustered documents can appear in a pair, so only their signatures are recomputed.
    """
    require_absent(spark, output_path)
    with scratch_scope(spark):
        documents, labels = read_clustered_input(spark, input_path, clusters_path)
        cluster_lines.validate_provenance(
            spark, clusters_path, settings=profile.describe()
        )
        doc_details = documents.selectExpr(
            "doc_id", "file_name AS file", "line_no AS line", "text"
        )
        members = materialize(doc_details.join(labels, "doc_id"), "members")
        signatures = stored_signatures(members.select("doc_id", "text"), profile)
        pairs = (
            star_edges(band_rows(signatures, profile))
            .selectExpr("src", "dst", "true AS is_candidate")
            .union(filter_non_roots(members).selectExpr("component", "doc_id", "false"))
            .groupBy("src", "dst")
            .agg(F.bool_or("is_candidate").alias("is_candidate"))
        )
        review_pairs = join_endpoints(materialize(pairs, "pairs"), members).select(
            F.col("src_component").alias("component"),
            *pairs.columns,
            *(
                f"{endpoint}_{name}"
                for endpoint in ("src", "dst")
                for name in _DISPLAY_COLUMNS
            ),
        )
        return write_and_read(review_pairs, output_path)
