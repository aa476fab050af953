from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import regex

from tests.llm.rows import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal, create_df, get_query_plan
from twinsift.llm import quality, queries
from twinsift.llm.words import PUNCTUATION, WORD_PATTERN

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_metrics(doc_id, text) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *metrics, failed


@cache
def class_of(character: str) -> int:
    patterns = [
        r"[\t-\r ]",
        "[#*$%&|<>]",
        "[a-z]",
        r"\p{Ll}",
        r"[\p{Lu}\p{Lt}]",
        r"[\pL\pM]",
    ]
    patterns += [r"\pN", r"[\pP\pZ]", r"\pS", "(?s)."]
    return next(
        n for n, pattern in enumerate(patterns) if regex.match(pattern, character)
    )


def binned(counts: Counter, bins) -> list[int]:
    bin_counts = [counts[key] for key in bins]
    return [*bin_counts, counts.total() - sum(bin_counts)]


def compare_histograms(
    observed: list[int], reference: list[int], threshold: float, min_count: int
) -> tuple[float, bool]:
    """Return the Jensen-Shannon distance and whether the observed histogram is an outlier."""
    pairs = [
        (obs / sum(observed), ref / sum(reference))
        for obs, ref in zip(observed, reference)
    ]
    divergence = (
        sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )
    sampling_bias = (
        (len(observed) - 1)
        * (1 / sum(observed) + 1 / sum(reference))
        / (8 * math.log(2))
    )
    return (
        math.sqrt(max(0, divergence)),
        sum(observed) >= min_count and divergence > threshold**2 + sampling_bias,
    )


def brute_force_quality_results(rows: list[dict]) -> list[tuple]:
    def tokenize(text):
        return (
            word.strip(PUNCTUATION).lower() for word in re.findall(WORD_PATTERN, text)
        )

    def compare_to_reference(lang, class_counts, word_counts):
        by_class = compare_histograms(
            binned(class_counts, range(9)), references[lang][0], 0.3, 100
        )
        by_word = compare_histograms(
            binned(word_counts, top_words[lang]), references[lang][1], 0.35, 25
        )
        return (
            by_class[0] + by_word[0],
            lang,
            by_class[0],
            by_word[0],
            by_class[1] or by_word[1],
        )

    counts = [
        (Counter(map(class_of, row["text"])), Counter(tokenize(row["text"])))
        for row in rows
    ]
    keep_mask = base_passed = [
        not expected_base_metrics(0, row["text"])[-1] for row in rows
    ]
    for _ in range(2):
        references = defaultdict(lambda: (Counter(), Counter()))
        for row, histograms, is_kept in zip(rows, counts, keep_mask):
            for total, histogram in (
                zip(references[row["lang"]], histograms) if is_kept else ()
            ):
                total.update(histogram)
        top_words = {
            lang: [
                "",
                *sorted(
                    word_counts.keys() - {""},
                    key=lambda word: (-word_counts[word], word),
                )[:20],
            ]
            for lang, (_, word_counts) in references.items()
        }
        references = {
            lang: [*map(binned, references[lang], [range(9), top_words[lang]])]
            for lang in references
        }
        nearest = [
            min(compare_to_reference(lang, *histograms) for lang in references)
            for histograms in counts
        ]
        keep_mask = [
            passed and not match[-1] for passed, match in zip(base_passed, nearest)
        ]
    return [
        (row["doc_id"], is_kept, *match[1:4])
        for row, is_kept, match in zip(rows, keep_mask, nearest)
    ]


def test_jensen_shannon_distance_matches_known_values():
    distances = quality.jensen_shannon_distance(
        np.array([[3, 0], [0, 5], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_computes_base_metrics(spark, rows):
    df = documents(spark, rows, lang=None)
    report_df = quality.quality_report(df, quality.fit_quality_model(df))
    assert_rows_equal(
        report_df.select(*BASE_COLUMNS), [expected_base_metrics(*row) for row in rows]
    )


def test_drops_outliers_unless_below_minimum_sample_size(spark):
    words = generate_text(0, 200).split()
    # Synthetic text, deliberately corrupted.
    corrupted = [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(w for w in words if len(w) > 4),
    ]
    short_outlier = " ".join("ABCDEFGHIJKLMNOPQRSTU")
    texts = [
        *corrupted,
        short_outlier,
        *(generate_text(seed, 25 + 5 * seed) for seed in range(1, 60)),
    ]
    df = documents(spark, enumerate(texts))
    filtered_df = quality.filter_by_quality(df, quality.fit_quality_model(df))
    assert (filtered_df.columns, "Exchange" in get_query_plan(filtered_df)) == (
        df.columns,
        False,
    )
    assert_rows_equal(filtered_df.select("text"), zip(texts[len(corrupted) :]))


def test_falls_back_to_base_rules_without_reference_histograms(spark):
    df = documents(spark, [(1, generate_text(0, 50).upper()), (2, "short")])
    report_df = quality.quality_report(df, quality.QualityModel())
    assert_rows_equal(
        report_df.select("kept", "word_distance"), [(True, None), (False, None)]
    )


def test_drops_uppercase_document_from_small_corpus(spark):
    texts = [
        generate_text(0, 50).upper(),
        *(generate_text(seed, 60) for seed in range(1, 6)),
    ]
    df = documents(spark, enumerate(texts))
    filtered_df = quality.filter_by_quality(df, quality.fit_quality_model(df))
    assert_rows_equal(filtered_df.select("doc_id"), zip(range(1, 6)))


def test_keeps_clean_documents_in_low_resource_languages(
    spark, sample_documents, sample_labels
):
    by_lang = defaultdict(list)
    for row in sample_documents:
        if (
            sample_labels.get(row["doc_id"], {}).get("quality")
            and 200 < row["n_chars"] < 1500
        ):
            by_lang[row["lang"]].append((row["doc_id"], row["text"], row["lang"]))
    rows = by_lang["en"] + by_lang["de"][:10] + by_lang["fr"][:3] + by_lang["es"][:1]
    df = create_df(spark, rows, "doc_id bigint, text string, lang string")
    assert_rows_equal(
        quality.filter_by_quality(df, quality.fit_quality_model(df)), rows
    )
    with pytest.raises(ValueError, match="max_languages"):
        quality.fit_quality_model(df, max_languages=3)


def test_breaks_language_ties_alphabetically(spark):
    rows = [(1, generate_text(0, 50), lang) for lang in (None, "b", "a")]
    df = create_df(spark, rows, "doc_id bigint, text string, lang string")
    report_df = quality.quality_report(df, quality.fit_quality_model(df))
    assert_rows_equal(report_df.select("nearest_lang"), [("a",)] * 3)


def test_quality_results_match_brute_force_and_held_out_labels(
    spark, sample_dir, sample_documents, sample_labels
):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        expected_base_metrics(row["doc_id"], row["text"]) for row in sample_documents
    ]
    assert_rows_equal([row[: len(BASE_COLUMNS)] for row in rows], expected)
    actual_by_id = {row.doc_id: row[-4:] for row in rows}
    for doc_id, *expected_result in brute_force_quality_results(sample_documents):
        assert list(actual_by_id[doc_id]) == pytest.approx(expected_result, abs=1e-6)
    eval_rows = [
        row for row in rows if not row.base_failed and row.doc_id in sample_labels
    ]
    predictions_by_label = [[], []]
    for row in eval_rows:
        predictions_by_label[sample_labels[row.doc_id]["quality"]].append(row.kept)
    assert np.mean(predictions_by_label[0]) < 0.1
    assert np.mean(predictions_by_label[1]) > 0.99
