"""Shuffle file cleanup for steps that build intermediate tables from corpus-sized shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as soon as their query finishes.

    Later steps read only materialized tables, so only one step's shuffle files are on disk at a
    time. The setting is session-wide and also applies to concurrent queries in the same session,
    but does not affect their results or output files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
