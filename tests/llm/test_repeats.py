from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal
from twinsift.llm import bwt, queries, repeats
from twinsift.llm.anchors import split_into_segments
from twinsift.llm.blocks import lengths_to_offsets
from twinsift.llm.repeats import SearchConfig, find_repeats, remove_repeats

SYMBOL_STRINGS = st.lists(
    st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=4
)


def windows(data: bytes, length: int) -> list[bytes]:
    return [data[start : start + length] for start in range(len(data) - length + 1)]


def brute_force_byte_repeats(rows: list[tuple], length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(window) for _, data in encoded for window in windows(data, length)
    )
    expected = []
    for doc_id, data in encoded:
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(windows(data, length)):
            if window_counts[hash(window)] > 1:
                repeat_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), spans, deduplicated)
        )
    return expected


def brute_force_word_repeats(rows: list[tuple], n_words: int) -> list[tuple]:
    tokenized = [tuple((text or "").encode().split()) for _, text in rows]
    window_counts = Counter(
        hash(window) for words in tokenized for window in windows(words, n_words)
    )
    expected = []
    for words in tokenized:
        repeat_mask = bytearray(len(words))
        for start, window in enumerate(windows(words, n_words)):
            if window_counts[hash(window)] > 1:
                repeat_mask[start : start + n_words] = b"x" * n_words
        expected.append(
            tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        )
    return expected


def assert_matches_brute_force(spark, rows: list[tuple], config: SearchConfig) -> None:
    result_rows = find_repeats(documents(spark, rows), config).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    ]
    assert_rows_equal(actual, brute_force_byte_repeats(rows, config.length))


@settings(deadline=None, max_examples=300)
@given(st.lists(SYMBOL_STRINGS, min_size=1, max_size=4), st.integers(1, 15))
def test_bwt_merge_matches_global_suffix_sort(shard_strings, depth):
    texts = [
        [s for string in strings for s in (*string, bwt.END)]
        for strings in shard_strings
    ]
    shards = [bwt.ShardBwt(np.array(text), 4) for text in texts]
    for text, shard in zip(texts, shards):
        assert list(shard.suffixes) == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
    merged = bwt.merge(shards, depth)
    suffixes_by_shard = [
        iter(
            [
                text[start : text.index(bwt.END, start)][:depth]
                for start in shard.suffixes
            ]
        )
        for text, shard in zip(texts, shards)
    ]
    suffixes = [next(suffixes_by_shard[shard_id]) for shard_id in merged.interleave]
    assert len(suffixes) == sum(map(len, texts)) and suffixes == sorted(suffixes)
    assert list(merged.common) == [
        len(commonprefix(p)) for p in zip([[], *suffixes], suffixes)
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.text("ab", max_size=40), max_size=4),
    st.integers(1, 14),
    st.integers(0, 13),
)
def test_duplicate_windows_share_anchor_with_multiple_segments(
    texts, length, length_diff
):
    strings = [text.encode() for text in [*texts, "c" * length]]
    data = b"".join(strings)
    offsets = lengths_to_offsets([*map(len, strings)])
    segments = split_into_segments(
        np.frombuffer(data, np.uint8), offsets, length, max(1, length - length_diff)
    )
    assignments = [
        (window, anchor)
        for _, start, n_windows, anchor in zip(*segments)
        for window in windows(data[start : start + n_windows + length - 1], length)
    ]
    window_counts = Counter(
        window for string in strings for window in windows(string, length)
    )
    assert Counter(window for window, _ in assignments) == window_counts and len(
        set(assignments)
    ) == len(window_counts)
    segment_counts = Counter(segments.anchors)
    assert all(
        segment_counts[anchor] > 1
        for window, anchor in assignments
        if window_counts[window] > 1
    )


def test_adjacent_windows_usually_share_anchor():
    data = np.frombuffer(generate_text(0, 30_000).encode(), np.uint8)
    assert (
        split_into_segments(data, np.array([0, len(data)]), 400, 50).n_windows.mean()
        > 150
    )


def test_repeats_match_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    n_words = [
        sum(end - start for start, end in spans)
        for spans in brute_force_word_repeats(rows, 51)
    ]
    expected = [
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest(), n)
        for (*counts, spans, deduplicated), n in zip(
            brute_force_byte_repeats(rows, 400), n_words
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)


def test_word_repeat_below_byte_threshold_is_reported_but_not_removed(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold}",
        f"four {below_threshold} five",
        f"six {below_threshold}",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, len(text), 0, 0, hashlib.sha256(text.encode()).hexdigest(), n_words)
        for doc_id, (text, n_words) in enumerate(zip(texts, [51, 51, 0, 0]))
    ]
    assert_rows_equal(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_word_spans_match_brute_force_on_edge_cases_and_skewed_data(spark, any_scale):
    shared_words = generate_text(3, 20).split()
    texts = [
        "a b c d e f",
        " a\tb\nc  d e\r\nf ",
        "g h i j k l",
        "a b c d e f g h i j k l",
    ]
    texts += [
        "a b c d e f - g h i j k l",
        "A b c d e f",
        "a\u00a0b c d e f",
        "g h i",
        "j k l",
    ]
    texts += [
        " ".join([generate_text(n, 2), *shared_words[: n % 20], generate_text(-n, 3)])
        for n in range(10, 70)
    ]
    duplicate_row = (-1, generate_text(4, 9))
    rows = [
        *edge_case_rows(),
        *enumerate(texts, 100),
        duplicate_row,
        duplicate_row,
        (None, texts[0]),
    ]
    result_df = find_repeats(
        documents(spark, rows), SearchConfig(bucket_bytes=300), passage_words=6
    )
    actual = [
        (row.doc_id, tuple(map(tuple, row.word_spans))) for row in result_df.collect()
    ]
    assert_rows_equal(
        actual, zip([doc_id for doc_id, _ in rows], brute_force_word_repeats(rows, 6))
    )


def test_byte_spans_match_brute_force_on_edge_cases_and_boundary_lengths(spark):
    at_threshold = generate_text(3, 99)[:400]
    below_threshold = generate_text(4, 99)[:399]
    split_passage = generate_text(5, 99)[:500]
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "y" * 400,
        "z" * 401,
    ]
    texts += [
        split_passage,
        split_passage[:250],
        split_passage[250:],
        generate_text(6, 80) * 2,
        "é" * 300,
        "ab" * 200 + "a",
    ]
    duplicate_row = (-1, generate_text(7, 90))
    rows = [
        *edge_case_rows(),
        *enumerate(texts, 100),
        duplicate_row,
        duplicate_row,
        (None, f"{at_threshold}!"),
    ]
    assert_matches_brute_force(spark, rows, SearchConfig())


def test_bucket_sizes_are_bounded_on_skewed_data(spark, large_scale, monkeypatch):
    rng = random.Random(0)
    passage = generate_text(0, 12)
    config = SearchConfig(24, bucket_bytes=300, n_shards=3)
    texts = [
        generate_text(n, 2) + passage[: rng.randint(15, 70)] + generate_text(-n, 3)
        for n in range(1, 60)
    ]
    original_fn = repeats._repeated_in_bucket

    def search_with_size_check(bucket, config):
        if sum(map(len, bucket["data"].to_pylist())) > 2 * config.bucket_bytes:
            raise ValueError("a bucket is too large")
        return original_fn(bucket, config)

    monkeypatch.setattr(repeats, "_repeated_in_bucket", search_with_size_check)
    assert_matches_brute_force(spark, [*enumerate(texts + [passage] * 30)], config)


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    rows = [(1, "aé12345éb"), (2, "cũ12345èd"), (3, None), (4, "1234")]
    df = documents(spark, rows)
    cleaned_df = remove_repeats(df, SearchConfig(5))
    assert cleaned_df.columns == df.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(1, "ab"), (2, "cd"), *rows[2:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).isEmpty()


def test_empty_input_returns_no_word_spans(spark):
    assert find_repeats(documents(spark, []), passage_words=51).collect() == []


def test_rejects_zero_passage_words(spark):
    with pytest.raises(ValueError, match="passage_words"):
        find_repeats(documents(spark, []), passage_words=0)


def test_rejects_zero_window_length():
    with pytest.raises(ValueError, match="length"):
        SearchConfig(0)
