"""Domain classification: estimate each text's posterior probability for every domain."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinsift.limits import require_positive
from twinsift.llm.blocks import flatten_lists, matrix_to_list_array, make_text_udf
from twinsift.llm.sampling import sample_by_hash
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.words import EncodedWords, count_words
from twinsift.operators.skew import ensure_parallelism
from twinsift.storage.scratch import materialize

_FIT_STEPS = 150
_L2_PENALTY = 1e-5


def _extract_features(words: EncodedWords, vocabulary: pa.Array) -> np.ndarray:
    """Build one feature row per text: binary bag of words, log length and an intercept."""
    present = words.histograms(vocabulary)[:, :-1] > 0
    extra_features = [np.log1p(words.lengths) / 4, np.ones(len(present))]
    return np.column_stack([present, *extra_features]).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-penalised softmax regression with Nesterov acceleration and Böhning's Hessian bound."""
    hessian_bound = features.T @ features / (2 * len(features)) + _L2_PENALTY * np.eye(
        features.shape[1]
    )
    preconditioner = np.linalg.inv(hessian_bound).astype(np.float32)
    weights = prev_weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    for step in range(_FIT_STEPS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        gradient = (
            features.T @ (_softmax(features @ lookahead) - targets) / len(features)
        )
        weights, prev_weights = (
            lookahead - preconditioner @ (gradient + _L2_PENALTY * lookahead),
            weights,
        )
    return weights.astype(float)


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on the presence of a small set of discriminative words."""

    domains: list[str]
    vocabulary: pa.Array
    weights: np.ndarray

    def posteriors(self, words: EncodedWords) -> np.ndarray:
        """Return posterior probabilities, with one row per text and one column per domain."""
        return _softmax(_extract_features(words, self.vocabulary) @ self.weights)

    def membership(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of the full text's word count ``n_tokens`` and per-domain ``posterior``."""
        broadcast_model = broadcast_value(spark, self)

        def classify(texts: pa.Array) -> pa.StructArray:
            words = EncodedWords.of(texts)
            posterior = matrix_to_list_array(broadcast_model.value.posteriors(words))
            return pa.StructArray.from_arrays(
                [words.lengths, posterior], ["n_tokens", "posterior"]
            )

        return make_text_udf(classify, "n_tokens bigint, posterior array<double>")(text)


def _select_discriminative_words(sample: DataFrame, n_words: int) -> pa.Array:
    """Select the ``n_words`` most overrepresented words per label, by document frequency."""
    counts = count_words(sample, lambda texts: EncodedWords.of(texts).once_per_text())
    counts = materialize(counts, "label-words")
    totals = dict(counts.groupBy("label").sum("n").collect())
    if not totals:
        return pa.array([], pa.string())
    fractions = F.lit([total / sum(totals.values()) for total in totals.values()])
    label_fraction = F.map_from_arrays(F.lit(list(totals)), fractions)[F.col("label")]
    expected = F.sum("n").over(Window.partitionBy("word")) * label_fraction
    scored = counts.withColumn("excess", (F.col("n") - expected) / F.sqrt(expected + 1))
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("excess"), "word")
    )
    top_words = scored.withColumn("place", rank).filter(F.col("place") <= n_words)
    return pa.array(sorted({row.word for row in top_words.collect()}), pa.string())


def fit_domains(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    words_per_domain: int = 96,
    max_domains: int = 32,
) -> DomainClassifier:
    """Fit a classifier on the full texts of up to ``max_labelled`` (``doc_id``, ``domain``) rows.

    Label rows are deduplicated, and those with nulls or no matching document are ignored. If no
    labels remain, the classifier has no domains. Raises ``ValueError`` if the sample contains more
    than ``max_domains`` domains.
    """
    require_positive(words_per_domain=words_per_domain)
    valid_labels = labels.select(
        "doc_id", F.col("domain").cast("string").alias("label")
    ).dropna()
    valid_labels = valid_labels.distinct().join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(sample_by_hash(valid_labels, max_labelled))
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    sample = ensure_parallelism(
        materialize(texts.agg(F.max("text").alias("text")), "labelled"), ["doc_id"]
    )
    domains = sorted(row.label for row in sample.select("label").distinct().collect())
    if len(domains) > max_domains:
        raise ValueError(f"the labels name more than max_domains={max_domains} domains")
    vocabulary = _select_discriminative_words(sample, words_per_domain)
    if not domains:
        return DomainClassifier([], vocabulary, np.zeros((2, 0)))

    features_udf = make_text_udf(
        lambda batch: matrix_to_list_array(
            _extract_features(EncodedWords.of(batch), vocabulary)
        ),
        "array<float>",
    )
    table = sample.select(
        "doc_id", "label", features_udf("text").alias("features")
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = flatten_lists(table["features"])[1].reshape(len(table), -1)
    targets = table["label"].to_numpy()[:, None] == np.array(domains, object)
    return DomainClassifier(domains, vocabulary, _fit_softmax(features, targets))
