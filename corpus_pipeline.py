"""Turn raw documents into training tokens: filter, deduplicate, sanitise, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, fits any models it needs on its input ``docs``, and
returns a DataFrame with the same columns, except the last stage, which returns token ids. Empty
input yields empty output. See each stage's operator for how it handles nulls, duplicate rows and
extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.llm import bpe, jaccard, mixing, quality, sanitising
from twinsift.llm.queries import (
    DOMAIN_WEIGHTS,
    load_byte_vocabulary,
    fit_domains_from_labels,
)
from twinsift.storage.scratch import materialize

# Documents are never oversampled, so reweighting domains requires downsampling the corpus.
RECIPE = mixing.MixConfig(DOMAIN_WEIGHTS, token_share=0.6, max_rate=1.0)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, too short, repetitive or unlike natural language."""
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group."""
    return jaccard.drop_near_duplicates(docs)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and identifying terms, keeping all rows and updating ``n_chars`` if present."""
    length_cols = (
        {"n_chars": F.length("text").cast("bigint")}
        if "n_chars" in docs.columns
        else {}
    )
    return sanitising.sanitise(docs).withColumns(length_cols)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows to match the ``RECIPE`` weights, fitting domains on ``labels`` in ``sf_dir``."""
    return mixing.mix_documents(
        docs, fit_domains_from_labels(spark, docs, sf_dir), RECIPE
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids``; ``round_trips`` flags whether they decode to its text."""
    decoded_df = bpe.round_trip(docs, load_byte_vocabulary())
    round_trips = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias(
        "round_trips"
    )
    return decoded_df.select("doc_id", "lang", "source", "n_tokens", "ids", round_trips)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("personal_data", sanitise_personal_data),
    ("domain_mixing", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
