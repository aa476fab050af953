"""Document quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and frequent words, unlike
all-caps text, symbol noise, tables and keyword lists. Each document's two histograms are compared
with per-language references by Jensen-Shannon distance and must be close to the nearest one. The
references are fitted on the corpus itself, then refitted on the documents that pass the filter.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinsift.limits import require_positive
from twinsift.llm.blocks import row_blocks, make_text_udf
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.words import EncodedWords, mix_hashes
from twinsift.operators.skew import ensure_parallelism
from twinsift.storage.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"

# Character classes in index order: explicit lists, Unicode categories, then a catch-all class.
_LISTED_CLASSES = (_WHITE_SPACE, _SYMBOLS, "abcdefghijklmnopqrstuvwxyz")
_CATEGORY_CLASSES = (("Ll",), ("Lu", "Lt"), ("L", "M"), ("N",), ("P", "Z"), ("S",))
_N_CLASSES = len(_LISTED_CLASSES) + len(_CATEGORY_CLASSES) + 1

_REPEAT_WINDOW = 8

_MEASURES_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, "
    "nearest_lang string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are in repeated n-grams. The distance thresholds apply only to
    documents with at least ``guard_chars`` characters or ``guard_words`` words, respectively. Each
    is relaxed by ``noise_allowance`` times the divergence expected from sampling noise, given the
    sizes of the document and the reference.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.3
    max_word_distance: float = 0.35
    guard_chars: int = 100
    guard_words: int = 25
    noise_allowance: float = 1.0


@dataclass(frozen=True)
class LanguageReference:
    """A language's histograms of frequent ``words`` (plus an "other" bin) and character classes."""

    lang: str | None
    words: list[str]
    word_counts: np.ndarray
    class_counts: np.ndarray


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""

    @cache
    def get_class_index(category: str) -> int:
        matches = [category.startswith(prefixes) for prefixes in _CATEGORY_CLASSES]
        return len(_LISTED_CLASSES) + [*matches, True].index(True)

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(map(get_class_index, categories), np.uint8)
    for class_index, chars in enumerate(_LISTED_CLASSES):
        table[[*map(ord, chars)]] = class_index
    return table


def jensen_shannon_distance(
    counts: np.ndarray, reference_probs: np.ndarray
) -> np.ndarray:
    """Return the distance, in [0, 1], from each row of counts to a reference distribution."""
    row_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mixture = (row_probs + reference_probs) / 2

    def kl_divergence(probs: np.ndarray) -> np.ndarray:
        ratios = np.divide(probs, mixture, out=np.ones_like(mixture), where=probs > 0)
        return (probs * np.log2(ratios)).sum(axis=1)

    return np.sqrt(
        np.maximum(kl_divergence(row_probs) + kl_divergence(reference_probs), 0) / 2
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    starts, hashes = words.windows(_REPEAT_WINDOW)
    keys = hashes + mix_hashes(words.owners[starts].astype(np.uint64))
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return words.sums(covered).astype(np.int64)


class _TextBlock:
    """Histograms and base metrics for a block of texts."""

    def __init__(self, texts: pa.Array, class_table: np.ndarray) -> None:
        self.classes = np.zeros((len(texts), _N_CLASSES), np.int64)
        n_dup_lines = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts.to_pylist()):
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            self.classes[row] = np.bincount(
                class_table.take(code_points), minlength=_N_CLASSES
            )
            n_dup_lines[row] = _count_duplicate_lines(text)
        words = EncodedWords.of(texts)
        self.terms = words.terms()
        self.base = {
            "n_words": words.lengths,
            "word_chars": self.classes[:, 1:].sum(axis=1),
            "n_symbols": self.classes[:, 1],
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(words),
        }


@dataclass(frozen=True)
class QualityModel:
    """Quality thresholds and the per-language reference distributions to score against."""

    rules: QualityRules = QualityRules()
    references: Sequence[LanguageReference] = ()
    class_table: np.ndarray = field(default_factory=_build_char_class_table, repr=False)

    def judge(self, block: _TextBlock) -> dict[str, np.ndarray | pa.Array]:
        """Compute all quality metrics and pass/fail flags for a block."""
        rules, n_words = self.rules, block.base["n_words"]
        is_repetitive = (
            100 * block.base["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        nearest = np.zeros(len(n_words), int)
        best_distances = np.full((2, len(n_words)), np.inf)
        is_outlier = np.zeros(len(n_words), bool)
        for index, reference in enumerate(self.references):
            distances, exceeds_threshold = self._compare(block, reference)
            is_closer = distances.sum(axis=0) < best_distances.sum(axis=0)
            nearest[is_closer], best_distances[:, is_closer] = (
                index,
                distances[:, is_closer],
            )
            is_outlier[is_closer] = exceeds_threshold[is_closer]
        is_unscored = (n_words == 0) | (not self.references)
        languages = pa.array(
            [reference.lang for reference in self.references], pa.string()
        )
        return block.base | {
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_outlier,
            "nearest_lang": languages.take(pa.array(nearest, mask=is_unscored)),
            "char_distance": pa.array(best_distances[0], mask=is_unscored),
            "word_distance": pa.array(best_distances[1], mask=is_unscored),
        }

    def _compare(
        self, block: _TextBlock, reference: LanguageReference
    ) -> tuple[np.ndarray, np.ndarray]:
        rules = self.rules
        word_counts = block.terms.histograms(pa.array(reference.words, pa.string()))
        distances, exceeds_threshold = [], False
        for counts, ref_counts, threshold, min_length in (
            (
                block.classes,
                reference.class_counts,
                rules.max_char_distance,
                rules.guard_chars,
            ),
            (
                word_counts,
                reference.word_counts,
                rules.max_word_distance,
                rules.guard_words,
            ),
        ):
            length = counts.sum(axis=1)
            distance = jensen_shannon_distance(counts, ref_counts / ref_counts.sum())
            noise = 1 / np.maximum(length, 1) + 1 / ref_counts.sum()
            expected_divergence = noise * (len(ref_counts) - 1) / (8 * np.log(2))
            adjusted_threshold = np.sqrt(
                threshold**2 + rules.noise_allowance * expected_divergence
            )
            exceeds_threshold = exceeds_threshold | (
                (length >= min_length) & (distance > adjusted_threshold)
            )
            distances.append(distance)
        return np.array(distances), exceeds_threshold

    def measures(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with the fields described in :func:`quality_report`."""
        broadcast_model = broadcast_value(spark, self)

        def compute_metrics(texts: pa.Array) -> pa.StructArray:
            model = broadcast_model.value
            return pa.record_batch(
                model.judge(_TextBlock(texts, model.class_table))
            ).to_struct_array()

        return make_text_udf(compute_metrics, _MEASURES_SCHEMA)(text)


def _compute_partial_counts(
    documents: DataFrame, model: QualityModel, kept: bool
) -> DataFrame:
    """Compute partial counts ``n`` of each ``word`` and each ``char_class`` per ``label``.

    Only texts that pass the base rules and whose filter result equals ``kept`` are counted.
    """
    broadcast_model = broadcast_value(documents.sparkSession, model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_blocks(batches):
            block = _TextBlock(texts, broadcast_model.value.class_table)
            metrics = broadcast_model.value.judge(block)
            mask = ~metrics["base_failed"] & (metrics["kept"] == kept)
            word_counts = block.terms.of_texts(mask).counts_by(
                rows["label"].filter(mask)
            )
            yield word_counts.append_column(
                "char_class", pa.nulls(len(word_counts), pa.int64())
            )
            row_indices, classes = np.nonzero(block.classes * mask[:, None])
            labels = rows["label"].take(row_indices)
            null_words = pa.nulls(len(row_indices), pa.string())
            columns = [labels, null_words, block.classes[row_indices, classes], classes]
            yield pa.record_batch(columns, names=["label", "word", "n", "char_class"])

    labelled_texts = documents.select(
        F.col("lang").cast("string").alias("label"), "text"
    )
    return labelled_texts.mapInArrow(
        count_partition, "label string, word string, n bigint, char_class bigint"
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("label", "word", "char_class").agg(F.sum("n").alias("n"))
    return materialize(totals.filter("n > 0"), "reference-counts")


def _collect_references(
    counts: DataFrame, common_words: int, max_languages: int
) -> list[LanguageReference]:
    """Build each language's reference, collecting a few dozen rows per language to the driver."""
    words = counts.filter("word IS NOT NULL")
    n_words = dict(words.groupBy("label").sum("n").take(max_languages + 1))
    if len(n_words) > max_languages:
        raise ValueError(f"there are more than max_languages={max_languages} languages")
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), "word"))
    ranked_words = words.filter("word != ''").withColumn("place", rank)
    bins = ranked_words.filter(F.col("place") <= common_words).drop("place")
    bins = bins.union(counts.filter("word IS NULL OR word = ''"))
    # Punctuation-only words map to the empty term, which gets a bin in every language.
    word_counts_by_lang = defaultdict(lambda: {"": 0})
    class_counts_by_lang = defaultdict(lambda: np.zeros(_N_CLASSES))
    for row in bins.collect():
        if row.word is None:
            class_counts_by_lang[row.label][row.char_class] = row.n
        else:
            word_counts_by_lang[row.label][row.word] = row.n
    references = []
    for lang, total in n_words.items():
        vocabulary, frequencies = zip(*sorted(word_counts_by_lang[lang].items()))
        word_counts = np.array([*frequencies, total - sum(frequencies)])
        references.append(
            LanguageReference(
                lang, list(vocabulary), word_counts, class_counts_by_lang[lang]
            )
        )
    return sorted(
        references, key=lambda reference: (reference.lang is None, reference.lang)
    )


def fit_quality_model(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 20,
    max_languages: int = 256,
    refits: int = 1,
) -> QualityModel:
    """Fit one reference per ``lang`` on all accepted documents, treating null as its own language.

    The initial fit filters on the base rules only; each refit also uses the previous references.
    Every language with at least one accepted word gets a reference. Raises ``ValueError`` if there
    are more than ``max_languages`` such languages.
    """
    require_positive(common_words=common_words, max_languages=max_languages)
    documents = ensure_parallelism(documents, ["doc_id"])
    model = QualityModel(rules)
    base_counts = _aggregate_counts(
        _compute_partial_counts(documents, model, kept=True)
    )
    model = replace(
        model, references=_collect_references(base_counts, common_words, max_languages)
    )
    for _ in range(refits):
        # Outliers are rare, so subtracting their counts shuffles far less than recounting the rest.
        outlier_deltas = _compute_partial_counts(
            documents, model, kept=False
        ).withColumn("n", -F.col("n"))
        counts = _aggregate_counts(base_counts.unionByName(outlier_deltas))
        references = _collect_references(counts, common_words, max_languages)
        model = replace(model, references=references or model.references)
    return model


def quality_report(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, quality metrics and pass/fail flags for every row, including duplicates.

    Metrics cover the full ``text``. Words are split on ASCII whitespace; a null text has none.
    ``word_chars`` counts their code points, ``n_symbols`` the characters in ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in repeated 8-grams. ``kept`` is false if ``base_failed`` is true or if ``char_distance``
    or ``word_distance`` to ``nearest_lang`` violates the :class:`QualityRules`. Ties go to the
    language that sorts first. If there are no words or no references, those three columns are null
    and only the base rules apply. Other columns are ignored, and empty input gives an empty result.
    """
    metrics = model.measures(documents.sparkSession, "text").alias("measures")
    return (
        ensure_parallelism(documents, ["doc_id"])
        .select("doc_id", metrics)
        .select("doc_id", "measures.*")
    )


def filter_by_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the full rows that :func:`quality_report` marks ``kept``; the filter needs no shuffle."""
    return ensure_parallelism(documents, ["doc_id"]).filter(
        model.measures(documents.sparkSession, "text").kept
    )
