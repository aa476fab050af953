from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.llm.rows import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal, task_totals
from tests.test_recovery import losing_shuffle_output
from twinsift.llm import queries
from twinsift.llm.blocks import lengths_to_offsets
from twinsift.llm.jaccard import drop_near_duplicates, jaccard_join
from twinsift.llm.prefix_tree import PrefixTree, SetBatch


def brute_force_jaccard_join(rows, threshold=0.75, shingle_size=5) -> list[tuple]:
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        sets[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    sets.pop(None, None)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(
            sorted(sets.items(), key=lambda item: len(item[1])), 2
        )
        if len(a) >= threshold * len(b) > 0 and not a.isdisjoint(b)
        if len(a & b) >= threshold * len(a | b)
    ]
    roots = brute_force.components(edges)
    degrees = Counter(chain.from_iterable(edges))
    return [
        (i, len(shingles), roots.get(i, i), degrees[i]) for i, shingles in sets.items()
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"w{rng.randrange(10**6)}"]
    return " ".join(words)


def near_duplicate_rows() -> list[tuple]:
    """Return edge cases, chained edits, near-threshold variants, boilerplate and duplicates."""
    rng = random.Random(0)
    texts = [generate_text(seed, 40 + 60 * seed) for seed in range(3, 9)]
    for _ in range(120):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randrange(12)))
    texts += [apply_random_edits(generate_text(20, 60), rng, 1) for _ in range(60)]
    texts += [f"{generate_text(21, 64)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += texts[:1] * 30
    return [*edge_case_rows(), *zip(rng.sample(range(100, 1000), len(texts)), texts)]


def make_set_batch(sets, pad_modulus) -> SetBatch:
    """Build a batch in which set ``i`` is padded with ``i % pad_modulus`` elements unique to it."""
    sizes = np.array([*map(len, sets)])
    elements = np.concatenate([*map(sorted, sets)])
    return SetBatch(
        sizes + np.arange(len(sets)) % pad_modulus, lengths_to_offsets(sizes), elements
    )


SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12
)


@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.integers(1, 3),
    st.sampled_from([1, 40]),
    st.integers(1, 4),
)
@settings(database=None, deadline=None, max_examples=300)
def test_prefix_tree_finds_each_match_exactly_once(
    indexed, probes, pad_modulus, scale, numerator
):
    indexed, probes = (
        [{scale * n + i for n in elements for i in range(scale)} for elements in sets]
        for sets in (indexed, probes)
    )
    tree = PrefixTree(make_set_batch(indexed * 2, pad_modulus), Fraction(numerator, 4))
    matches = tree.matches(make_set_batch(probes, pad_modulus))
    actual = [
        (p, s)
        for probe_ids, start, end in matches
        for p in probe_ids
        for s in tree.order[start:end]
    ]
    assert sorted(actual) == [
        (p, s)
        for p, a in enumerate(probes)
        for s, b in enumerate(indexed * 2)
        if 4 * len(a & b)
        >= numerator * (len(a | b) + p % pad_modulus + s % pad_modulus)
    ]


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.25, 2)])
def test_jaccard_join_matches_brute_force(spark, large_scale, threshold, width):
    result = jaccard_join(
        documents(spark, near_duplicate_rows()), threshold, width, trie_shingles=2000
    )
    assert_rows_equal(
        result, brute_force_jaccard_join(near_duplicate_rows(), threshold, width)
    )


def test_components_are_correct_with_small_tries_and_lost_shuffle_output(spark):
    docs = documents(spark, near_duplicate_rows())
    with losing_shuffle_output(spark) as injected_failures:
        rows = jaccard_join(docs, count_links=False, trie_shingles=300).collect()
    assert len(injected_failures) > 3
    assert_rows_equal(
        rows, [row[:3] for row in brute_force_jaccard_join(near_duplicate_rows())]
    )


def test_sample_components_and_link_counts_match_brute_force(
    spark, sample_dir, sample_documents
):
    expected = brute_force_jaccard_join(
        (row["doc_id"], row["text"]) for row in sample_documents
    )
    assert_rows_equal(queries.jaccard_components(spark, sample_dir), expected)
    components_df = jaccard_join(
        queries.read(spark, sample_dir, "documents"), count_links=False
    )
    assert_rows_equal(components_df, [row[:3] for row in expected])


def test_shuffle_size_scales_linearly_with_near_duplicate_group_size(spark, tmp_path):
    unrelated_pairs = [
        generate_text(1 + n // 2, 100) + " more" * (n % 2) for n in range(400)
    ]

    def measure_shuffle_bytes(n: int) -> int:
        rng = random.Random(0)
        original = generate_text(0, 100)
        docs = documents(
            spark, enumerate([apply_random_edits(original, rng, 1) for _ in range(n)])
        )
        docs = docs.union(documents(spark, enumerate(unrelated_pairs, n)))
        with task_totals(spark, tmp_path) as metrics:
            result = jaccard_join(docs, count_links=False, trie_shingles=2000)
            assert result.filter("component_id = 0").count() == n
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(6000) < 4 * measure_shuffle_bytes(1500)


@pytest.mark.parametrize("n_edits", [1, 3], ids=["linked", "near misses"])
def test_shuffle_size_scales_near_linearly_when_counting_links(
    spark, tmp_path, n_edits
):
    def measure_shuffle_bytes(n: int) -> int:
        rng = random.Random(0)
        original = generate_text(0, 100)
        docs = documents(
            spark,
            enumerate([apply_random_edits(original, rng, n_edits) for _ in range(n)]),
        )
        with task_totals(spark, tmp_path) as metrics:
            avg_links = jaccard_join(docs).agg({"n_links": "avg"}).first()[0]
        assert avg_links == n - 1 if n_edits == 1 else avg_links < 0.05 * n
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(6000) < 6 * measure_shuffle_bytes(1500)


def test_deduplication_keeps_one_row_per_group(spark):
    # Docs 5 and 4 share 3 of 4 shingles, exactly the threshold; docs 4 and 3 share only 2 of 3.
    rows = [
        (5, "a b c d e f g h"),
        (4, "A b c d e f g"),
        (3, "a b c d e f"),
        (2, None),
        (1, ""),
    ]
    extra_rows = [(6, "x"), (6, "y y y y y z"), (7, "x"), (None, "no id")]
    docs = documents(spark, [*rows, *rows, *extra_rows])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [*rows[1:], (6, "y y y y y z"), (7, "x")],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
