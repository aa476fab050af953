"""Test each streaming job on three micro-batches of unordered rows, with a crash in the second."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, odd_tables
from tests.support import assert_rows_equal, feed_stream, create_df, session_settings
from twinsift.functions.minhash import signature_text
from twinsift.limits import BROADCAST_ROWS
from twinsift.profiles import signed_profile
from twinsift.sources.tables import SCHEMAS
from twinsift.storage import batch_table
from twinsift.storage.commits import ForeignState
from twinsift.streaming.feed import (
    CorpusMatches,
    DailyDuplicates,
    RecentRepeats,
    SignatureTable,
)
from twinsift.streaming.graph import CandidateEdges, LineClusters
from twinsift.streaming.job import read_parquet_stream

ROWS = odd_tables.edge_case_rows()
PROFILE = signed_profile()
CRASH_MESSAGE = "made-up crash"
FEED_EVENTS = sorted(set(ROWS["doc_feed"]), key=lambda row: (row[3], row[0]))


def get_bucket_keys(text):
    return brute_force.bucket_keys(brute_force.signed_signature(text))


def expected_corpus_matches() -> dict[int, tuple]:
    corpus_keys = {
        doc_id: get_bucket_keys(text) for doc_id, text in ROWS["corpus_docs"]
    }
    matches = {}
    for delivery_id, doc_id, text, _, _ in FEED_EVENTS:
        event_keys = get_bucket_keys(text)
        shared_keys = {
            other_id: event_keys & keys
            for other_id, keys in corpus_keys.items()
            if other_id != doc_id
        }
        match_id = min(
            (other_id for other_id, keys in shared_keys.items() if keys), default=None
        )
        matches[delivery_id] = doc_id, match_id, len(set().union(*shared_keys.values()))
    return matches


@pytest.fixture(params=["first commit", "last commit at large scale"])
def run(request, spark, tmp_path, monkeypatch):
    """Return a runner that crashes a job after a batch's first or last commit, then restarts it."""
    crash_after_first_commit = request.param == "first commit"
    if not crash_after_first_commit:
        request.getfixturevalue("large_scale")

    def inject_crash_after(func, should_crash):
        def wrapper(*args, **kwargs):
            result = func(*args, **kwargs)
            if should_crash(*args):
                raise RuntimeError(CRASH_MESSAGE)
            return result

        return wrapper

    def run_job(table_name, job_factory):
        rows = random.Random(0).sample(ROWS[table_name], len(ROWS[table_name]))
        for batch_idx in range(3):
            batch_df = create_df(spark, rows[batch_idx::3], SCHEMAS[table_name])
            batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = read_parquet_stream(
            spark, f"{tmp_path}/inbox", SCHEMAS[table_name], files_per_batch=1
        )

        job = job_factory(f"{tmp_path}/work")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match=CRASH_MESSAGE
        ):
            if crash_after_first_commit:
                commit = inject_crash_after(
                    batch_table.commit, lambda *args: args[-1].endswith("1")
                )
                patch.setattr(batch_table, "commit", commit)
            else:
                patch.setattr(
                    job,
                    "process",
                    inject_crash_after(job.process, lambda _, batch_id: batch_id == 1),
                )
            job.catch_up(stream)
        assert not job.result().isEmpty()

        restarted_job = job_factory(f"{tmp_path}/work")
        restarted_job.catch_up(stream)
        return restarted_job.result()

    return run_job


@pytest.fixture
def corpus(spark):
    return create_df(spark, ROWS["corpus_docs"], SCHEMAS["corpus_docs"])


def test_signature_table(spark, run):
    result = run("doc_feed", lambda work_dir: SignatureTable(spark, work_dir, PROFILE))
    latest_by_doc = {
        doc_id: (
            doc_id,
            delivery_id,
            " ".join(map(str, brute_force.signed_signature(text))),
        )
        for delivery_id, doc_id, text, _, _ in FEED_EVENTS
    }
    formatted_df = result.select("doc_id", "delivery_id", signature_text("signature"))
    assert_rows_equal(formatted_df, latest_by_doc.values())


def test_corpus_matches(spark, run, corpus):
    result = run(
        "doc_feed", lambda work_dir: CorpusMatches(spark, work_dir, PROFILE, corpus)
    )
    assert_rows_equal(
        result, [(key, *match) for key, match in expected_corpus_matches().items()]
    )


def test_daily_duplicates(spark, run, corpus):
    result = run(
        "doc_feed", lambda work_dir: DailyDuplicates(spark, work_dir, PROFILE, corpus)
    )
    matches = expected_corpus_matches()
    flags_by_day = defaultdict(list)
    for delivery_id, _, text, fetched_at, received_at in FEED_EVENTS:
        is_short = not brute_force.shingle_set(text)
        is_matched = not is_short and matches[delivery_id][1] is not None
        is_late = received_at - fetched_at > timedelta(hours=1)
        flags_by_day[fetched_at.date()].append((1, is_late, is_short, is_matched))
    counts = {day: list(map(sum, zip(*flags))) for day, flags in flags_by_day.items()}
    assert_rows_equal(result, [(day, *n, n[3] / n[0]) for day, n in counts.items()])


def test_recent_repeats(spark, run):
    result = run("doc_feed", lambda work_dir: RecentRepeats(spark, work_dir, PROFILE))
    keys = {row[0]: get_bucket_keys(row[2]) for row in FEED_EVENTS}
    expected = []
    for idx, (delivery_id, doc_id, _, fetched_at, _) in enumerate(FEED_EVENTS):
        prior_matches = [
            prior_id
            for prior_id, _, _, prior_fetched_at, _ in FEED_EVENTS[:idx]
            if fetched_at - prior_fetched_at <= timedelta(hours=24)
            and keys[prior_id] & keys[delivery_id]
        ]
        expected.append(
            (delivery_id, doc_id, prior_matches[-1] if prior_matches else None)
        )
    assert_rows_equal(result, expected)


def test_candidate_edges(spark, run):
    result = run("archive_bands", lambda work_dir: CandidateEdges(spark, work_dir))
    buckets = defaultdict(set)
    for band_idx, band, doc_id in ROWS["archive_bands"]:
        buckets[band_idx, band].add(doc_id)
    edge_counts = Counter(
        (min(ids), dst) for ids in buckets.values() for dst in ids - {min(ids)}
    )
    assert_rows_equal(result, [(*edge, n) for edge, n in edge_counts.items()])


def test_line_clusters(spark, run):
    result = run(
        "corpus_lines", lambda work_dir: LineClusters(spark, work_dir, PROFILE)
    )
    texts = {
        (name, line_no): text for name, line_no, text in ROWS["corpus_lines"] if text
    }
    assert_rows_equal(
        result, [(*line, *root) for line, root in brute_force.labels(texts).items()]
    )


def test_line_clusters_with_duplicates_empty_batch_and_saturated_filter(
    spark, tmp_path
):
    job = LineClusters(spark, f"{tmp_path}/work", PROFILE)
    rows = ROWS["corpus_lines"]
    with session_settings(spark, {BROADCAST_ROWS.key: 2}):
        for batch in [[], rows[1::2] * 2, rows[::2] + rows[::3]]:
            feed_stream(
                job,
                create_df(spark, batch, SCHEMAS["corpus_lines"]),
                tmp_path / "inbox",
            )
    texts = {(name, line_no): text for name, line_no, text in rows if text}
    assert_rows_equal(
        job.result(),
        [(*line, *root) for line, root in brute_force.labels(texts).items()],
    )


def test_skipped_short_texts_and_empty_batches_do_not_drop_events(spark, tmp_path):
    job = RecentRepeats(spark, f"{tmp_path}/work", signed_profile(skip_short=True))
    now = odd_tables.FEED_START
    rows = [
        (n, 10 * n, text, now, now)
        for n, text in enumerate(["?", "a b c", "?", "a b c"])
    ]
    for batch in [rows[2:], [], rows[2:], rows[:2]]:
        feed_stream(
            job, create_df(spark, batch, SCHEMAS["doc_feed"]), tmp_path / "inbox"
        )
    assert_rows_equal(
        job.result(), [(0, 0, None), (1, 10, None), (2, 20, None), (3, 30, 1)]
    )


def test_reusing_work_dir_with_different_job_or_settings_raises(spark, tmp_path):
    RecentRepeats(spark, str(tmp_path), PROFILE)
    with pytest.raises(ForeignState):
        RecentRepeats(spark, str(tmp_path), PROFILE, timedelta(hours=1))
    with pytest.raises(ForeignState):
        SignatureTable(spark, str(tmp_path), PROFILE)


@pytest.mark.parametrize("job_type", [CorpusMatches, DailyDuplicates])
def test_reusing_work_dir_with_different_corpus_raises(
    spark, tmp_path, corpus, job_type
):
    job_type(spark, str(tmp_path), PROFILE, corpus)
    job_type(spark, str(tmp_path), PROFILE, corpus.repartition(3))
    with pytest.raises(ForeignState):
        job_type(spark, str(tmp_path), PROFILE, corpus.filter("doc_id % 2 = 0"))


def test_job_resumes_after_snapshot_with_rocksdb_state_store(spark, tmp_path):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    job = LineClusters(spark, f"{tmp_path}/work", signed_profile(skip_short=True))
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        for name in "dcba":
            lines_df = create_df(
                spark, [(name, 1, "a b c"), (name, 2, "?")], SCHEMAS["corpus_lines"]
            )
            feed_stream(job, lines_df, tmp_path / "inbox")
            if name == "b":
                assert len(job.snapshot()) == 2
    expected = [
        row for name in "abcd" for row in [(name, 1, "a", 1), (name, 2, name, 2)]
    ]
    assert_rows_equal(job.result(), expected)


def test_candidate_edges_with_rocksdb_state_store(spark, tmp_path):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    job = CandidateEdges(spark, f"{tmp_path}/work")
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        for ids in [(2, 3), (1, 3)]:
            bands_df = create_df(
                spark, [(0, b"key", doc_id) for doc_id in ids], SCHEMAS["archive_bands"]
            )
            feed_stream(job, bands_df, tmp_path / "inbox")
    assert_rows_equal(job.result(), [(1, 2, 1), (1, 3, 1)])
