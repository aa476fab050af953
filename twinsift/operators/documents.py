"""Filter documents and explode them into token, shingle and hash tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators.skew import ensure_parallelism
from twinsift.profiles import Profile


def non_text_columns(documents: DataFrame) -> list[str]:
    """Return the columns other than ``text``, which the text operators pass through."""
    return [name for name in documents.columns if name != "text"]


def drop_empty(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines. Whitespace-only lines are kept as documents."""
    return lines.filter(F.col("text") != "")


def lines_to_documents(lines: DataFrame) -> DataFrame:
    """Convert non-empty lines to documents with the composite id ``(file_name, line_no)``.

    These ids sort the same way as dense ids, so they give the same clusters without a separate
    pass to assign ids.
    """
    return drop_empty(lines).select(
        F.struct("file_name", "line_no").alias("doc_id"), "text"
    )


def limit_by_id(documents: DataFrame, n: int) -> DataFrame:
    """Return a deterministic subset: the ``n`` documents with the smallest ids."""
    return documents.orderBy("doc_id").limit(n)


def filter_by_ids(documents: DataFrame, ids: DataFrame | Iterable) -> DataFrame:
    """Keep documents whose id is in a list or a DataFrame's ``doc_id``, ignoring unknown ids."""
    if isinstance(ids, DataFrame):
        return documents.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return documents.filter(F.col("doc_id").isin(list(ids)))


def _explode_with_position(
    documents: DataFrame, array_col: Column, output_col: str
) -> DataFrame:
    other_cols = non_text_columns(documents)
    exploded = ensure_parallelism(documents, other_cols).select(
        *other_cols, F.posexplode(array_col).alias("pos", output_col)
    )
    return exploded.withColumn("pos", F.col("pos").cast("bigint"))


def token_table(documents: DataFrame, profile: Profile) -> DataFrame:
    """Return one row per ``token``, with its zero-based ``pos`` in the document."""
    return _explode_with_position(documents, profile.tokenizer(F.col("text")), "token")


def shingle_table(documents: DataFrame, profile: Profile) -> DataFrame:
    """Return one row per ``shingle``, with the ``pos`` of its first token. Duplicates are kept."""
    return _explode_with_position(documents, profile.shingles(F.col("text")), "shingle")


def hash_table(documents: DataFrame, profile: Profile) -> DataFrame:
    """Return the shingle table with each shingle replaced by its hash ``h``."""
    return _explode_with_position(documents, profile.hashes(F.col("text")), "h")
