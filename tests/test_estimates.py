"""Compare approximate results with exact results computed by brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests import brute_force, odd_tables
from tests.support import assert_rows_equal, create_df, read_table_rows
from twinsift.plans import estimates, mirrors
from twinsift.queries import estimates as queries
from twinsift.queries.clusters import approximate_duplicate_labels
from twinsift.sources.tables import SCHEMAS


def test_estimate_run_size(spark, data_dir):
    texts = [text for _, _, text in read_table_rows(data_dir, "corpus_lines") if text]
    shingles = set().union(*map(brute_force.shingle_set, texts))
    signatures = map(brute_force.signed_signature, set(texts))
    buckets = set().union(*map(brute_force.bucket_keys, signatures))
    [(n_docs, *estimated)] = queries.estimate_run_size(spark, data_dir).collect()
    assert n_docs == len(texts)
    exact = [len(set(texts)), len(shingles), len(buckets)]
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_estimate_hot_buckets(spark, data_dir):
    buckets = defaultdict(set)
    for band_idx, band, doc_id in read_table_rows(data_dir, "archive_bands"):
        buckets[band_idx, band.hex()].add(doc_id)
    n_docs = len(set().union(*buckets.values()))
    actual = {
        (i, key): n
        for i, key, n in queries.estimate_hot_buckets(spark, data_dir).collect()
    }
    assert {key for key, ids in buckets.items() if len(ids) >= 0.01 * n_docs} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert len(buckets[key]) >= 0.005 * n_docs
        assert estimate == pytest.approx(len(buckets[key]), rel=0.1, abs=1)


@pytest.mark.parametrize("n_repeats", [50_000, 5_000_000])
def test_hot_buckets_ignore_duplicate_rows(spark, n_repeats):
    band_expr = (
        "CASE WHEN id < 400 THEN 'hot' WHEN id < 599 THEN 'warm' ELSE string(id) END"
    )
    unique_df = spark.range(40_000).selectExpr("0", f"binary({band_expr})", "id")
    duplicates_df = spark.range(n_repeats).selectExpr("0", "binary('777')", "777L")
    bands_df = unique_df.union(duplicates_df).toDF("band_idx", "band", "doc_id")
    [hot_bucket] = estimates.find_hot_buckets(bands_df).collect()
    assert (hot_bucket.band, hot_bucket.n_docs) == (b"hot", pytest.approx(400, rel=0.1))


def assert_similarity_estimates(result_df, lines):
    shingles = defaultdict(frozenset)
    for name, _, text in lines:
        shingles[name] |= brute_force.shingle_set(text)
    names = sorted(name for name in shingles if shingles[name])
    exact = {
        (a, b): brute_force.jaccard(shingles[a], shingles[b])
        for a, b in combinations(names, 2)
    }
    rows = result_df.collect()
    estimated = {(a, b): similarity for a, b, similarity in rows}
    assert len(estimated) == len(rows)
    assert {pair for pair, jaccard in exact.items() if jaccard >= 0.8} <= set(estimated)
    for pair, similarity in estimated.items():
        assert exact[pair] >= 0.5
        assert similarity == pytest.approx(
            exact[pair], abs=0 if exact[pair] == 1 else 0.15
        )


def test_estimate_mirror_files(spark, data_dir):
    result_df = queries.estimate_mirror_files(spark, data_dir)
    assert_similarity_estimates(result_df, read_table_rows(data_dir, "corpus_lines"))


def test_mirror_files_with_varying_overlap(spark, any_scale):
    rng = random.Random(0)
    texts = [" ".join(odd_tables.random_words(rng, 3)) for _ in range(70)]
    offsets = [*range(30), *[0] * 12]
    lines = [
        (f"file{file_idx}.txt", line_no, text)
        for file_idx, offset in enumerate(offsets)
        for line_no, text in enumerate(rng.sample(texts[offset : offset + 40], 40) * 2)
    ]
    assert_similarity_estimates(
        mirrors.find_mirror_files(create_df(spark, lines, SCHEMAS["corpus_lines"])),
        lines,
    )


def test_approximate_duplicate_labels(spark, data_dir):
    shingles = {
        i: brute_force.shingle_set(text)
        for i, text in read_table_rows(data_dir, "corpus_docs")
    }
    rows = approximate_duplicate_labels(spark, data_dir).collect()
    assert_rows_equal(approximate_duplicate_labels(spark, data_dir), rows)
    assert sorted(doc_id for doc_id, _ in rows) == sorted(shingles)

    clusters, root_by_shingles = defaultdict(list), {}
    for doc_id, root in rows:
        clusters[root].append(doc_id)
        assert root == (
            root_by_shingles.setdefault(shingles[doc_id], root)
            if shingles[doc_id]
            else doc_id
        )
    assert all(root == min(members) for root, members in clusters.items())

    sorted_sets = sorted(root_by_shingles, key=len)
    similar_pairs = [
        (a, b)
        for a, b in combinations(sorted_sets, 2)
        if len(a) >= 0.8 * len(b) and brute_force.jaccard(a, b) >= 0.8
    ]
    assert sum(
        root_by_shingles[a] != root_by_shingles[b] for a, b in similar_pairs
    ) <= math.ceil(0.05 * len(similar_pairs))

    intra_cluster_pairs = (
        pair for members in clusters.values() for pair in combinations(members, 2)
    )
    verified_labels = brute_force.components(
        (a, b)
        for a, b in intra_cluster_pairs
        if brute_force.jaccard(shingles[a], shingles[b]) >= 0.1
    )
    is_false_positive = [
        verified_labels.get(doc_id) != root for doc_id, root in rows if doc_id != root
    ]
    assert sum(is_false_positive) <= math.ceil(0.1 * len(is_false_positive))
