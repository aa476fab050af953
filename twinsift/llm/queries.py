"""Predefined ``(spark, sf_dir)`` queries that run each operator on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.llm import (
    bpe,
    chat,
    jaccard,
    language,
    mixing,
    quality,
    sanitising,
    token_files,
)
from twinsift.llm.collocations import mine_collocations
from twinsift.llm.domains import DomainClassifier, fit_domains
from twinsift.llm.identifiers import KINDS
from twinsift.llm.lattice import SubwordVocabulary
from twinsift.llm.main_text import extract_main_text, fit_block_classifier
from twinsift.llm.neighbours import TreeIndex
from twinsift.llm.repair import repair_conversations
from twinsift.llm.repeats import find_repeats
from twinsift.llm.tokenizing import BlockTokenizer
from twinsift.llm.tokens import resolve_tokenizer_path
from twinsift.storage.scratch import scratch_path

# Weights for clean text, upsampling smaller languages. Toxic and low-quality text get zero weight.
DOMAIN_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def chat_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one formatted example per assistant turn, with a loss mask covering only that reply."""
    return chat.build_prefix_examples(read(spark, sf_dir, "conversations"))


def load_byte_vocabulary() -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary."""
    return bpe.Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    return bpe.round_trip(
        read(spark, sf_dir, "documents"), load_byte_vocabulary(), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each one's offset, length and checksum."""
    path = path or scratch_path(spark, "token-files")
    tokenizer = BlockTokenizer(
        resolve_tokenizer_path("word_bpe_49k.json"), by_words=True
    )
    token_files.write_tokens(
        read(spark, sf_dir, "documents"), path, tokenizer, end_id=1
    )
    stored_tokens = token_files.read_tokens(spark, path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    documents = read(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary = SubwordVocabulary.load(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    model = language.fit_languages(documents.filter(~held_out), vocabulary)
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances to the nearest language and ``kept`` flag."""
    documents = read(spark, sf_dir, "documents")
    return quality.quality_report(documents, quality.fit_quality_model(documents))


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and degree (5-word shingles, Jaccard >= 0.75)."""
    return jaccard.jaccard_join(read(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, plus its identifier and sensitive-term spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitising.find_personal_data(read(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(sanitising.format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        sanitising.format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(filter_spans(*KINDS)))
        .cast("bigint")
        .alias("n_terms"),
    )


def fit_domains_from_labels(
    spark: SparkSession, documents: DataFrame, sf_dir: str
) -> DomainClassifier:
    """Fit a domain classifier on the ``labels`` table: toxic, low quality, or clean by language."""
    labels = read(spark, sf_dir, "labels").select("doc_id", "quality", "toxic")
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when((F.col("toxic") == 0) & (F.col("quality") == 1), F.col("lang"))
    )
    labelled = labels.join(documents.select("doc_id", "lang"), "doc_id")
    return fit_domains(documents, labelled.select("doc_id", domain.alias("domain")))


def domain_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's sampling rate for a corpus-sized mixture with ``DOMAIN_WEIGHTS``."""
    documents = read(spark, sf_dir, "documents")
    classifier = fit_domains_from_labels(spark, documents, sf_dir)
    return mixing.mixing_rates(documents, classifier, mixing.MixConfig(DOMAIN_WEIGHTS))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours, by inner product, of every twentieth id."""
    embeddings = read(spark, sf_dir, "embeddings")
    return TreeIndex(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=20)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, notices, ads, comments and markup."""
    pages = read(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages))


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations by association score."""
    return mine_collocations(read(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a hash of the remaining text.

    Repeated passages of at least 400 bytes are removed. ``n_repeated_words`` counts the words in
    repeated passages of more than 50 words, including those retained for being under 400 bytes.
    """
    zero = F.lit(0).cast("bigint")
    n_words = F.aggregate(
        "word_spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return find_repeats(read(spark, sf_dir, "documents"), passage_words=51).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
    )


def repaired_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all turns after the minimum-cost edits that make each conversation well formed."""
    return repair_conversations(read(spark, sf_dir, "conversations")).turns


QUERIES = (
    chat_examples,
    bpe_round_trip,
    token_file_round_trip,
    predicted_languages,
    quality_verdicts,
    jaccard_components,
    personal_data_spans,
    domain_mixing_rates,
    nearest_embeddings,
    page_main_texts,
    top_collocations,
    repeated_passages,
    repaired_turns,
)
