"""Read a data directory's tables, each a Parquet file or directory, with explicit schemas."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.minhash import Coefficients

SCHEMAS = {
    "archive_bands": "band_idx int, band binary, doc_id bigint",
    "corpus_docs": "doc_id bigint, text string",
    "corpus_files": "file_name string, content binary",
    "corpus_lines": "file_name string, line_no bigint, text string",
    "crawl_records": "id string, text string",
    "doc_feed": (
        "delivery_id bigint, doc_id bigint, text string, "
        "fetched_at timestamp_ltz, received_at timestamp_ltz"
    ),
    "documents": "doc_id bigint, text string, source string",
    "hash_coefficients": (
        "perm_idx bigint, signed_a bigint, signed_b bigint, unsigned_a bigint, unsigned_b bigint"
    ),
    "late_edges": "src bigint, dst bigint",
    "match_edges": "src bigint, dst bigint",
    "review_pairs": "pair_id bigint, src bigint, dst bigint, is_duplicate boolean",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``, ignoring undeclared columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_coefficients(
    spark: SparkSession,
    folder: str,
    kind: Literal["signed", "unsigned"],
    positions: range,
) -> Coefficients:
    """Read the hash coefficients for consecutive signature positions, requiring one row for each."""
    rows = (
        read_table(spark, folder, "hash_coefficients")
        .filter(F.col("perm_idx").between(positions.start, positions.stop - 1))
        .select("perm_idx", f"{kind}_a", f"{kind}_b")
        .take(len(positions) + 1)
    )
    rows.sort()
    if [row.perm_idx for row in rows] != list(positions):
        raise ValueError(
            f"hash_coefficients needs exactly one row for each of {positions}"
        )
    return tuple((a, b) for _, a, b in rows)
