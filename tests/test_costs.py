"""Check that each job's read and shuffle volume is proportional to its workload."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    feed_stream,
    create_df,
    session_settings,
    task_totals,
)
from twinsift.limits import BROADCAST_ROWS, LINE_IDS
from twinsift.operators.nearest import find_nearest_neighbours
from twinsift.plans import clustering, mirrors
from twinsift.profiles import signed_profile, unsigned_profile
from twinsift.sources import cluster_lines
from twinsift.storage.scratch import materialize
from twinsift.streaming.feed import CorpusMatches, DailyDuplicates
from twinsift.streaming.graph import CandidateEdges, LineClusters

NO_BROADCAST_CONF = {BROADCAST_ROWS.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def make_skewed_stream_rows(spark, ids: range):
    """Generate rows where a third share the same text and bucket and the rest are unique."""
    word_expr = "md5(string(if(id % 3 = 0, 0, id)))"
    return spark.range(ids.start, ids.stop).selectExpr(
        *(f"id AS {name}" for name in ("doc_id", "delivery_id", "line_no")),
        *(f"timestamp_seconds(0) AS {name}" for name in ("fetched_at", "received_at")),
        "'a.txt' AS file_name",
        f"repeat({word_expr} || ' ', 3) AS text",
        "0 AS band_idx",
        f"binary({word_expr}) AS band",
    )


@pytest.mark.parametrize(
    ("job_type", "n_scans"),
    [(CandidateEdges, 0), (CorpusMatches, 0), (DailyDuplicates, 0), (LineClusters, 2)],
)
def test_micro_batch_reads_stay_bounded_when_state_grows_tenfold(
    spark, tmp_path, record_property, job_type, n_scans
):
    def measure_rows_read(n_stored: int) -> int:
        initial_df = make_skewed_stream_rows(spark, range(n_stored))
        run_dir = tmp_path / str(n_stored)
        n_arguments = {CandidateEdges: 0, LineClusters: 1}.get(job_type, 2)
        job = job_type(
            spark, f"{run_dir}/work", *[signed_profile(), initial_df][:n_arguments]
        )
        feed_stream(job, initial_df, run_dir / "inbox")
        batch_df = make_skewed_stream_rows(
            spark, range(n_stored - 100, n_stored + 4900)
        )
        with task_totals(spark, tmp_path) as metrics:
            feed_stream(job, batch_df, run_dir / "inbox")
        return metrics["rows_read"]

    small_state_reads = measure_rows_read(3_000)
    large_state_reads = measure_rows_read(30_000)
    record_property("rows_read", (small_state_reads, large_state_reads))
    assert large_state_reads < min(
        2 * small_state_reads, 1.01 * small_state_reads + n_scans * 27_000
    )


def test_line_clusters_state_size_is_about_one_signature_per_line(spark, tmp_path):
    job = LineClusters(spark, f"{tmp_path}/work", signed_profile())
    for start in (0, 5_000):
        feed_stream(
            job,
            make_skewed_stream_rows(spark, range(start, start + 5_000)),
            tmp_path / "inbox",
        )
    assert_rows_equal(
        job.result(), [("a.txt", n, "a.txt", n if n % 3 else 0) for n in range(10_000)]
    )
    state_bytes = sum(
        path.stat().st_size for path in (tmp_path / "work").rglob("*") if path.is_file()
    )
    assert state_bytes < 10_000 * 160


def test_reading_cluster_lines_does_not_shuffle_ids(spark, tmp_path):
    labels_df = spark.range(50_000).selectExpr(
        "id AS doc_id", "if(id < 21000, 0, id - id % 3)"
    )
    with session_settings(spark, {LINE_IDS.key: 2000}):
        cluster_lines.write_clusters(
            labels_df.toDF("doc_id", "component"), f"{tmp_path}/out"
        )
        with task_totals(spark, tmp_path) as metrics:
            rows = cluster_lines.read_labels(spark, f"{tmp_path}/out").collect()
    assert len(rows) == 50_000 and metrics["bytes_shuffled"] < 2000


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [(clustering.duplicate_labels, 0), (clustering.duplicate_pairs, 1)],
)
def test_texts_are_shuffled_once_for_pairs_and_never_for_labels(
    spark, tmp_path, job, n_shuffles
):
    words_expr = (
        "transform(sequence(1, 100), n -> sha2(concat(n, ' ', greatest(id, 5)), 512))"
    )
    docs_df = spark.range(0, 500, 1, 4).selectExpr(
        "string(id)", f"array_join({words_expr}, ' ')"
    )
    docs_df = materialize(docs_df.toDF("doc_id", "text"), "documents")
    with session_settings(spark, NO_BROADCAST_CONF), task_totals(
        spark, tmp_path
    ) as metrics:
        assert job(docs_df, unsigned_profile(), drop_repeats=True).collect()
    assert metrics["bytes_shuffled"] < (n_shuffles + 0.2) * 500 * 100 * 128


def test_shuffle_size_scales_linearly_for_templated_documents(spark, tmp_path):
    def measure_shuffle_bytes(n: int) -> int:
        rng = np.random.default_rng(0)
        values = (rng.random((n, 32)) < 0.3) * rng.integers(1, 7, (n, 32))
        rows = enumerate(row.astype("<u4").tobytes() for row in values)
        signatures_df = create_df(spark, rows, "doc_id bigint, signature binary")
        with session_settings(spark, NO_BROADCAST_CONF), task_totals(
            spark, tmp_path
        ) as metrics:
            assert find_nearest_neighbours(signatures_df, signed_profile()).collect()
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(12_000) < 2.3 * measure_shuffle_bytes(6_000)


def test_exact_mirrors_do_not_shuffle_signatures_per_pair(spark, tmp_path):
    lines_df = spark.range(600).selectExpr(
        "string(id) AS file_name", "'one two three' AS text"
    )
    with session_settings(spark, NO_BROADCAST_CONF), task_totals(
        spark, tmp_path
    ) as metrics:
        assert (
            mirrors.find_mirror_files(lines_df).filter("similarity = 1").count()
            == 600 * 599 // 2
        )
    assert metrics["bytes_shuffled"] < 600 * 20_000
