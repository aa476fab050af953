from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests import brute_force, odd_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    session_settings,
    read_table_rows,
)
from twinsift import cli
from twinsift.functions.coefficients import signed_coefficients
from twinsift.limits import TASK_EDGES
from twinsift.operators.components import UnfinishedComponents
from twinsift.operators.representatives import (
    UndecidedDocumentsError,
    assign_representatives,
)
from twinsift.plans.thinning import cluster_in_passes
from twinsift.queries import clusters
from twinsift.sources.tables import SCHEMAS


def sequential_greedy_dedup(buckets: dict) -> list[tuple]:
    representatives, assignments = [], []
    for doc_id, doc_buckets in sorted(buckets.items()):
        rep_id = next(
            (
                other_id
                for other_id in representatives
                if buckets[other_id] & doc_buckets
            ),
            doc_id,
        )
        representatives += [doc_id] * (rep_id == doc_id)
        assignments.append((doc_id, rep_id == doc_id, rep_id))
    return assignments


def sequential_multi_pass_dedup(texts: dict, seeds) -> list[tuple]:
    assignments = {doc_id: (None, doc_id) for doc_id in texts}
    for pass_no, seed in enumerate(seeds, 1):
        root_texts = {root: texts[root] for _, root in assignments.values()}
        roots = brute_force.labels(root_texts, signed_coefficients(32, seed))
        for doc_id, (merge_pass, root) in assignments.items():
            assignments[doc_id] = (
                merge_pass or (pass_no if roots[root] != doc_id else None),
                roots[root],
            )
    return [(doc_id, *result) for doc_id, result in assignments.items()]


def make_chain_band_rows(ids: range) -> list[tuple]:
    """Build band rows in which each document shares a bucket only with the adjacent ids."""
    return [(n % 2, b"%d" % n, doc_id) for doc_id in ids for n in (doc_id, doc_id + 1)]


def test_select_representatives_matches_sequential_reference(spark, data_dir, tmp_path):
    texts = dict(read_table_rows(data_dir, "corpus_docs"))
    signatures = {
        doc_id: brute_force.signed_signature(text) for doc_id, text in texts.items()
    }
    expected = sequential_greedy_dedup(
        {doc_id: brute_force.bucket_keys(sig) for doc_id, sig in signatures.items()}
    )
    assert_rows_equal(
        clusters.select_representatives(spark, data_dir, f"{tmp_path}/kept"), expected
    )
    deduplicated_rows = [
        (doc_id, texts[doc_id]) for doc_id, is_kept, _ in expected if is_kept
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/kept"), deduplicated_rows)


def test_assign_representatives_with_chain_random_graph_and_hot_bucket_across_chunks(
    spark, large_scale
):
    rng = random.Random(0)
    rows = make_chain_band_rows(range(50)) + [
        (2, b"hot", doc_id) for doc_id in range(45, 400, 3)
    ]
    rows += [
        (i, b"t%d" % rng.randrange(90), n) for n in range(100, 250) for i in range(2)
    ]
    buckets = defaultdict(set)
    for *bucket, doc_id in rows:
        buckets[doc_id].add(tuple(bucket))
    expected = [
        (doc_id, rep_id)
        for doc_id, is_kept, rep_id in sequential_greedy_dedup(buckets)
        if not is_kept
    ]
    assert_rows_equal(
        assign_representatives(create_df(spark, rows, SCHEMAS["archive_bands"]), 3),
        expected,
    )


def test_long_chain_converges_in_one_round_or_raises_above_task_edge_limit(spark):
    bands_df = create_df(
        spark, make_chain_band_rows(range(3000)), SCHEMAS["archive_bands"]
    )
    assert_rows_equal(
        assign_representatives(bands_df, 2, max_rounds=1),
        [(n + 1, n) for n in range(0, 3000, 2)],
    )
    with session_settings(spark, {TASK_EDGES.key: 4000}), pytest.raises(
        UndecidedDocumentsError
    ):
        assign_representatives(bands_df, 2, max_rounds=1)


def test_cluster_in_passes_matches_sequential_reference(spark, data_dir):
    assert signed_coefficients(1, 1) == ((1136740511850911432, 957902805449477451),)
    expected = sequential_multi_pass_dedup(
        dict(read_table_rows(data_dir, "corpus_docs")), [0, 1, 2]
    )
    assert_rows_equal(clusters.cluster_in_passes(spark, data_dir), expected)


def test_cluster_in_passes_raises_without_seeds_or_convergence(spark):
    documents = create_df(
        spark, enumerate(odd_tables.make_texts()), SCHEMAS["corpus_docs"]
    )
    with pytest.raises(ValueError, match="seed"):
        cluster_in_passes(documents, [])
    with pytest.raises(UnfinishedComponents):
        cluster_in_passes(documents, [0, 1], max_rounds=1)


def test_thin_and_passes_commands_support_string_ids(spark, tmp_path):
    rows = [
        ("10", "one two three four"),
        ("9", "one, two; three four!"),
        ("a", "?"),
        ("b", None),
    ]
    create_df(spark, rows, "doc_id string, text string").write.parquet(f"{tmp_path}/in")
    cli.main(["thin", f"{tmp_path}/in", f"{tmp_path}/thin"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/thin/kept"), rows[::2])
    cli.main(
        [
            "passes",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "--skip-short",
            "--seeds",
            "7",
            "8",
        ]
    )
    expected = [("10", None, "10"), ("9", 1, "10"), ("a", None, "a"), ("b", None, "b")]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), expected)
