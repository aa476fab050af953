"""Queries that filter, tokenize, shingle and hash documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.operators import documents
from twinsift.operators.edges import endpoint_ids
from twinsift.profiles import signed_profile, unsigned_profile
from twinsift.queries.inputs import restore_record_id, corpus, records
from twinsift.sources.tables import read_table


def drop_empty_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop zero-length lines; every other line counts as a document."""
    return documents.drop_empty(read_table(spark, sf_dir, "corpus_lines"))


def head_documents(spark: SparkSession, sf_dir: str, n: int = 1000) -> DataFrame:
    """Return the ``n`` documents with the smallest ids as a deterministic subset."""
    return documents.limit_by_id(corpus(spark, sf_dir), n)


def lookup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents referenced by either side of a review pair."""
    doc_ids = endpoint_ids(read_table(spark, sf_dir, "review_pairs"))
    return documents.filter_by_ids(corpus(spark, sf_dir), doc_ids)


def tokenize_alnum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the corpus as the cluster job does: runs of alphabetic characters and ASCII digits."""
    return documents.token_table(corpus(spark, sf_dir), signed_profile())


def tokenize_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the records as the pair job does: runs of letters, numbers and underscores."""
    return restore_record_id(
        documents.token_table(records(spark, sf_dir), unsigned_profile())
    )


def shingle_sliding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate word 3-grams for each document with at least three tokens."""
    return documents.shingle_table(corpus(spark, sf_dir), signed_profile())


def shingle_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate word 2-grams for each record."""
    return restore_record_id(
        documents.shingle_table(records(spark, sf_dir), unsigned_profile())
    )


def hash_shingles_signed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the signed 32-bit hash of each shingle in the corpus."""
    return documents.hash_table(corpus(spark, sf_dir), signed_profile())


def hash_shingles_unsigned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the unsigned 32-bit hash of each shingle in the records."""
    return restore_record_id(
        documents.hash_table(records(spark, sf_dir), unsigned_profile())
    )
