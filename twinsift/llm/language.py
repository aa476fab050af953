"""Language identification using unigram models marginalised over all segmentations.

Each language assigns a probability to every piece in a fixed public subword vocabulary. A text's
likelihood is summed over all segmentations, so no single tokenization biases the result towards a
language. Pieces never span whitespace, so the likelihood factorises over words: training runs on
corpus word counts, and inference scores each distinct word once. The probabilities are fitted
by expectation maximisation, as in Kudo, *Subword Regularization*, 2018.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.limits import require_positive
from twinsift.llm.blocks import bounded_ranges, text_blocks, make_text_udf
from twinsift.llm.lattice import Lattice, SubwordVocabulary
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.words import WordCache, EncodedWords, count_words
from twinsift.operators.skew import ensure_parallelism
from twinsift.storage.scratch import materialize

UNDETERMINED = "und"

# Size limit per lattice: total word bytes times the number of languages.
_LATTICE_CELLS = 1 << 18


def lettered_terms(texts: pa.Array) -> EncodedWords:
    """Extract the model input: terms that contain a letter, each prefixed with a space."""
    terms = EncodedWords.of(texts).terms()
    terms = terms.only(pc.match_substring_regex(terms.distinct, r"\pL"))
    return replace(terms, distinct=pc.binary_join_element_wise(" ", terms.distinct, ""))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has shape ``(n_pieces, n_languages)``."""

    pieces: SubwordVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def word_scores(self, words: pa.Array) -> pa.FixedSizeListArray:
        """Return the log likelihood of each word in each language."""
        blocks = text_blocks(words, _LATTICE_CELLS // len(self.languages))
        scores = [
            Lattice(block, self.pieces).log_likelihoods(self.log_probs)
            for block in blocks
        ]
        flat_scores = np.concatenate([[], *scores], axis=None, dtype=np.float32)
        return pa.FixedSizeListArray.from_arrays(flat_scores, len(self.languages))


def _expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step over the word counts, collecting a model-sized result to the driver."""
    broadcast_model = broadcast_value(words.sparkSession, model)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = broadcast_model.value.pieces
        log_probs = broadcast_model.value.log_probs
        counts = np.zeros(log_probs.shape)
        for batch in batches:
            for label in batch["label"].unique():
                lang_index = broadcast_model.value.languages.index(label.as_py())
                lang_log_probs = log_probs[:, [lang_index]]
                rows = batch.filter(pc.equal(batch["label"], label))
                sizes = pc.binary_length(rows["word"]).to_numpy()
                n = rows["n"].to_numpy()
                for start, end in bounded_ranges(sizes, _LATTICE_CELLS):
                    lattice = Lattice(rows["word"][start:end], vocabulary)
                    counts[:, lang_index] += lattice.expected_counts(
                        lang_log_probs, n[start:end]
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    totals = (
        words.mapInArrow(compute_partial_counts, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(model.log_probs.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["sum(n)"].to_numpy()
    return counts


def fit_languages(
    documents: DataFrame,
    vocabulary: SubwordVocabulary,
    iterations: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the full ``text`` of all rows with a non-null ``lang``, including duplicates.

    A language is included only if one of its texts contains a letter, so empty input yields a model
    with no languages. ``smoothing`` is the probability mass distributed uniformly over all pieces.
    To bound the model size, raises ``ValueError`` if ``lang`` has over ``max_languages`` values.
    """
    require_positive(iterations=iterations, max_languages=max_languages)
    labelled = ensure_parallelism(documents, ["doc_id"]).filter("lang IS NOT NULL")
    labelled = labelled.select(F.col("lang").cast("string").alias("label"), "text")
    words = materialize(count_words(labelled, lettered_terms), "language-words")
    lang_totals = dict(sorted(words.groupBy("label").sum("n").take(max_languages + 1)))
    if len(lang_totals) > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    n_words = np.array(list(lang_totals.values()), float)
    uniform = np.full(
        (len(vocabulary), len(lang_totals)), -np.log(len(vocabulary)), np.float32
    )
    model = LanguageModel(
        vocabulary, list(lang_totals), np.log(n_words / n_words.sum()), uniform
    )
    for _ in range(iterations if lang_totals else 0):
        counts = _expected_counts(words, model)
        probs = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(
            vocabulary
        )
        model = replace(model, log_probs=np.log(probs, dtype=np.float32))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its posterior ``score``.

    Predictions use the full ``text`` and no other column. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the model has no languages. Ties go to the language that
    sorts first. Each input row yields one output row, including duplicates, and empty input yields
    an empty result. Scoring is vectorised across words and advances one byte per step, so a single
    400 kB word takes seconds.
    """
    if not model.languages:
        return documents.select("doc_id").withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    cache = broadcast_value(documents.sparkSession, WordCache(model.word_scores))
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors

    def predict(texts: pa.Array) -> pa.StructArray:
        terms = lettered_terms(texts)
        scores = (
            cache.value.get(terms.distinct)
            .flatten()
            .to_numpy()
            .reshape(-1, len(log_priors))
        )
        log_joint = (
            np.column_stack([terms.sums(col[terms.codes]) for col in scores.T])
            + log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = terms.lengths > 0
        best = labels.take(
            np.where(has_letter, log_joint.argmax(axis=1), len(log_priors))
        )
        return pa.StructArray.from_arrays(
            [best, posterior * has_letter], ["lang_pred", "score"]
        )

    predict_udf = make_text_udf(
        predict, "lang_pred string, score double", WordCache.BLOCK_BYTES
    )
    predictions = ensure_parallelism(documents, ["doc_id"]).select(
        "doc_id", predict_udf("text").alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")
