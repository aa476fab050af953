"""Intermediate tables in the cluster's checkpoint directory.

Materializing a table truncates lineage, and the data survives executor loss. Unlike caching, it
also gives the optimizer accurate size statistics and allows column pruning in downstream steps.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from twinsift.storage import filesystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, creating a temporary one if unset in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="twinsift-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return (
        f"{_scope_folder.get() or checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    DataFrames built inside the block must be written out or consumed before it exits.
    """
    scratch_folder = scratch_path(spark, "scope")
    token = _scope_folder.set(scratch_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.remove_tree(spark, scratch_folder)


def write_and_read(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a scratch table for reuse, passing ``options`` to the Parquet writer."""
    return write_and_read(df, scratch_path(df.sparkSession, label), **options)


def materialize_and_count(
    df: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or those matching ``condition``, in the same pass."""
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    observation = Observation()
    materialized = materialize(df.observe(observation, count_expr.alias("n")), label)
    return materialized, observation.get["n"]
