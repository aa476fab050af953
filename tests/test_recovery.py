"""Verify that results are unchanged when shuffle output is lost, as after an executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from tests import brute_force, odd_tables
from tests.support import assert_rows_equal, create_df
from twinsift import duplicate_labels, signed_profile


@contextmanager
def losing_shuffle_output(spark) -> Iterator[set[int]]:
    """Unregister all shuffle output once per multi-stage job and yield the affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_jobs, stop_event = set(), Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            for job_id in set(status_tracker.getActiveJobsIds()) - affected_jobs:
                if len(status_tracker.getJobInfo(job_id).stageIds) > 1:
                    affected_jobs.add(job_id)
                    map_output_tracker.removeOutputsOnExecutor(
                        spark._jsc.sc().env().executorId()
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


def test_clustering_recovers_from_lost_shuffle_output(spark, large_scale):
    texts = dict(enumerate(odd_tables.make_texts()))
    documents_df = create_df(spark, texts.items(), "doc_id bigint, text string")
    with losing_shuffle_output(spark) as affected_jobs:
        labels = (
            duplicate_labels(documents_df, signed_profile()).drop("is_short").collect()
        )
    assert len(affected_jobs) > 3
    assert_rows_equal(labels, brute_force.labels(texts).items())
