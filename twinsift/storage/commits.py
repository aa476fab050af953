"""Atomic commits of Parquet directories using marker files.

Each attempt writes to a new directory and creates the commit marker last. Nothing is renamed,
overwritten or deleted, so earlier data stays readable after any interruption, even on object stores.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.storage import filesystem
from twinsift.storage.scratch import scratch_scope

_COMMIT_MARKER = "_COMMITTED"
_PIN_MARKER = "_PINNED"


class ForeignState(RuntimeError):
    """Raised when a work directory contains results from different inputs or settings."""


def digest(description: str) -> str:
    """Return the SHA-256 hex digest of a description, for use in file names."""
    return hashlib.sha256(description.encode()).hexdigest()


def fingerprint(rows: DataFrame) -> str:
    """Return a fingerprint of a DataFrame's contents that is independent of row order."""
    hash_sum = F.sum(F.xxhash64(*rows.columns).cast("decimal(20)"))
    return "{} rows, hashed to {}".format(*rows.agg(F.count("*"), hash_sum).first())


def pin_work_folder(spark: SparkSession, folder: str, description: str) -> None:
    """Pin a work directory to its inputs and settings on first use; raise if they later differ."""
    name = f"pin-{digest(description)}"
    existing_pins = filesystem.list_subfolders_containing(spark, folder, _PIN_MARKER)
    if not existing_pins:
        filesystem.touch(spark, f"{folder}/{name}/{_PIN_MARKER}")
    elif existing_pins != [name]:
        raise ForeignState(
            f"{folder} was made from other inputs or settings; use a new folder"
        )


def commit(rows: DataFrame, folder: str, name: str) -> str:
    """Write and commit ``rows`` under ``name`` and return the new path."""
    path = f"{folder}/{name}.{uuid.uuid4().hex}"
    rows.write.parquet(path)
    filesystem.touch(rows.sparkSession, f"{path}/{_COMMIT_MARKER}")
    return path


def list_commits(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a mapping from each commit name in a directory to its path."""
    attempts = filesystem.list_subfolders_containing(spark, folder, _COMMIT_MARKER)
    return {attempt.rpartition(".")[0]: f"{folder}/{attempt}" for attempt in attempts}


def commit_once(
    spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the commit called ``name``, building and committing it first if it does not exist."""
    path = list_commits(spark, folder).get(name)
    if not path:
        with scratch_scope(spark):
            path = commit(build(), folder, name)
    return spark.read.parquet(filesystem.escape_glob(path))
