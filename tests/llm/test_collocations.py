from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from twinsift.llm import collocations, misra_gries, phrases, queries
from twinsift.llm.collocations import mine_collocations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_collocations(rows, min_count=10, max_words=3, top=2000) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        counts = counts_by_lang["und" if lang is None else lang]
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", clause)
            for size in range(1, max_words + 1):
                counts.update(zip(*(words[offset:] for offset in range(size))))
    expected = []
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase: a
            for phrase, a in counts.items()
            if len(phrase) > 1 and a >= min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase, a in candidates.items()
            for start in range(len(phrase))
            for end in range(start + 1, len(phrase) + bool(start))
            if 100 * a >= 50 * counts[phrase[start:end]]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            a = counts[phrase]
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, *split_counts = min(
                (10**6 * a * a // (s[1] * s[2]), *s) for s in splits
            )
            scored.append((" ".join(phrase), a, *split_counts, n_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 30), max_size=40), min_size=1), st.integers(1, 12)
)
def test_heavy_hitters_are_retained_in_any_merge_order(streams, threshold):
    counts = Counter(key for stream in streams for key in stream)
    capacity = counts.total() // threshold + 1
    exact = (
        np.unique(np.array(stream, np.int64), return_counts=True) for stream in streams
    )
    summaries = [
        misra_gries.merge([misra_gries.Summary(*part)], capacity) for part in exact
    ]
    while len(summaries) > 2:
        summaries = [*summaries[2:], misra_gries.merge(summaries[:2], capacity)]
    merged = misra_gries.merge_stream(summaries, capacity)
    estimates = Counter(dict(zip(merged.keys, merged.counts)))
    assert len(estimates) <= capacity and merged.error < threshold
    assert all(n - merged.error <= estimates[key] <= n for key, n in counts.items())
    assert {key for key, n in counts.items() if n >= threshold} <= set(
        merged.candidates(threshold)
    )


def test_heavy_hitter_spread_across_summaries_is_retained():
    def make_summary(index: int) -> misra_gries.Summary:
        keys = np.append(np.arange(50_000) + 50_000 * index, -1)
        return misra_gries.Summary(keys, np.ones(len(keys), np.int32))

    merged = misra_gries.merge_stream(map(make_summary, range(10)), capacity=50_002)
    assert merged.error > 0 and list(merged.candidates(10)) == [-1]


def test_sample_collocations_match_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_collocations(
        (row["lang"], row["text"]) for row in sample_documents
    )
    result = queries.top_collocations(spark, sample_dir)
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("max_words", [2, 4])
def test_edge_cases_with_many_partitions_and_saturated_filter(
    spark, large_scale, monkeypatch, max_words
):
    monkeypatch.setattr(phrases, "_CHUNK_KEYS", 5000)
    monkeypatch.setattr(collocations, "_FAN_IN", 2)
    texts = [
        *EDGE_CASE_TEXTS,
        "x x x x x",
        "Z é, z É;z\té",
        "a b\va b\rb",
        "～ a. \U0001f600 a",
    ]
    rows = [(lang, text) for text in texts for lang in (None, "und", "en")]
    rows += [("", generate_text(n, 40)) for n in range(50)]
    docs = with_conflicting_columns(create_df(spark, rows, "lang string, text string"))
    options = {"min_count": 2, "max_words": max_words, "top": 3000}
    actual = mine_collocations(docs, partition_bytes=20_000, filter_bytes=8, **options)
    assert_rows_equal(actual, brute_force_collocations(rows, **options))


def test_scores_are_exact_beyond_64_bits(spark):
    a = 10**15
    unigram_rows = [("en", "x", a + 1), ("en", "y", a)]
    counts_df = create_df(spark, unigram_rows, "lang string, phrase string, n bigint")
    candidates_df = spark.sql(
        f"SELECT 'en' lang, 'x y' phrase, {a}L a, array('x', 'y') words"
    )
    assert (
        collocations._score_weakest_splits(candidates_df, counts_df).first().score
        == 999_999
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "..")]])
def test_input_without_words_yields_no_collocations(spark, rows):
    assert mine_collocations(documents(spark, rows)).isEmpty()
