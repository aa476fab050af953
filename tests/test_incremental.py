from __future__ import annotations

import pytest

from tests import brute_force, odd_tables
from tests.support import assert_rows_equal, create_df
from twinsift.plans.incremental import (
    BandIndex,
    ClusterIndex,
    LabelTable,
    arrival_batch,
)
from twinsift.profiles import signed_profile
from twinsift.queries import upkeep
from twinsift.sources.tables import SCHEMAS
from twinsift.storage.commits import ForeignState

TEXTS = dict(enumerate(odd_tables.make_texts()))
FEED = odd_tables.deliveries(list(TEXTS), list(TEXTS.values()), seed=5)


def create_table_df(spark, table_name, rows):
    return create_df(spark, rows, SCHEMAS[table_name])


def expected_labels_after(feed_rows):
    oldest_first = sorted(feed_rows, key=lambda row: (row[3], row[0]))
    return brute_force.labels(
        TEXTS | {doc_id: text for _, doc_id, text, _, _ in oldest_first}
    )


def test_merging_edge_batches_updates_labels(spark, tmp_path):
    edges = odd_tables.make_edges(seed=2)
    labels = LabelTable(spark, str(tmp_path))
    for batch_id in range(3):
        labels.merge(
            batch_id, create_table_df(spark, "match_edges", edges[batch_id::3])
        )
    expected = brute_force.components(edges)
    assert_rows_equal(labels.read(), expected.items())

    labels.merge(3, create_table_df(spark, "match_edges", edges[1::3]))
    assert_rows_equal(
        labels.last_change(), [(node, root, root) for node, root in expected.items()]
    )


def test_upsert_indexes_only_newer_versions(spark, tmp_path):
    index = BandIndex(spark, str(tmp_path), signed_profile())
    index.load(create_table_df(spark, "corpus_docs", TEXTS.items()))
    index.upsert(1, create_table_df(spark, "doc_feed", FEED))
    assert index.table.batch(1).count() == 10 * len({row[1] for row in FEED})

    rows_before_replay = index.read().collect()
    index.upsert(1, create_table_df(spark, "doc_feed", FEED))
    index.upsert(2, create_table_df(spark, "doc_feed", FEED[:30]))
    assert index.table.batch(2).isEmpty()
    assert_rows_equal(index.read(), rows_before_replay)


def test_index_rejects_mismatched_profile(spark, tmp_path):
    BandIndex(spark, str(tmp_path), signed_profile())
    with pytest.raises(ForeignState):
        BandIndex(spark, str(tmp_path), signed_profile(seed=1))


def test_clusters_match_full_recompute_after_each_batch(spark, tmp_path):
    index = ClusterIndex(spark, str(tmp_path), signed_profile())
    index.load(create_table_df(spark, "corpus_docs", TEXTS.items()))
    old_labels, processed_rows = brute_force.labels(TEXTS), []
    for batch_id, batch in enumerate([FEED[:4], FEED[4:40], FEED[40:]], start=1):
        index.update(batch_id, create_table_df(spark, "doc_feed", batch))
        processed_rows += batch
        new_labels = expected_labels_after(processed_rows)
        assert_rows_equal(
            index.last_change(),
            [(i, old_labels.get(i), root) for i, root in new_labels.items()],
        )
        old_labels = new_labels


def test_labels_recover_after_partial_update(spark, tmp_path):
    index = ClusterIndex(spark, str(tmp_path), signed_profile())
    index.load(create_table_df(spark, "corpus_docs", TEXTS.items()))
    index.bands.upsert(1, create_table_df(spark, "doc_feed", FEED))
    index.update(2, create_table_df(spark, "doc_feed", []))
    assert_rows_equal(index.labels.read(), expected_labels_after(FEED).items())


def test_document_updated_to_short_text_becomes_singleton(spark, tmp_path):
    index = ClusterIndex(spark, str(tmp_path), signed_profile(skip_short=True))
    index.load(
        create_table_df(
            spark, "corpus_docs", [(1, "a b c"), (2, "a b c"), (3, "a b c"), (4, "?")]
        )
    )
    index.update(
        1,
        create_table_df(spark, "doc_feed", [(9, 1, "?", *[odd_tables.FEED_START] * 2)]),
    )
    assert_rows_equal(index.last_change(), [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 4, 4)])


def test_backlog_is_batched_in_arrival_order_without_dropping_rows(spark):
    feed_df = create_table_df(spark, "doc_feed", FEED)
    batch_col = arrival_batch(feed_df, 3)
    batches = [feed_df.filter(batch_col == batch_id).collect() for batch_id in range(3)]
    assert all(batches)
    timestamps = [
        row.received_at
        for batch in batches
        for row in sorted(batch, key=lambda r: r[4])
    ]
    assert (len(timestamps), timestamps) == (len(FEED), sorted(timestamps))


def test_repeated_calls_update_same_state_directory(spark, tmp_path_factory):
    tables = odd_tables.edge_case_rows()
    now = odd_tables.FEED_START
    tables |= {"match_edges": [(5, 6)], "corpus_docs": [(5, "a b c"), (6, "a b c")]}
    state_dir = tmp_path_factory.mktemp("work")
    for new_id, old_root, new_root in [(4, 5, 4), (3, 4, 3), (3, 3, 3)]:
        updates = {
            "late_edges": [(new_id, 6)],
            "doc_feed": [(new_id, new_id, "a b c", now, now)],
        }
        input_dir = odd_tables.write(tmp_path_factory.mktemp("data"), tables | updates)
        for query in (upkeep.components_merge_edges, upkeep.recluster_after_feed):
            result_df = query(spark, input_dir, f"{state_dir}/{query.__name__}")
            assert_rows_equal(result_df.filter("doc_id = 6"), [(6, old_root, new_root)])
