"""A merge-on-read table stored as one plain Parquet directory per numbered batch.

Updates write only the changed rows. Each batch number is committed once, and a batch can read the
table as it was before that batch, so retrying after an interruption is idempotent.
Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinsift.storage.commits import ForeignState, commit, list_commits
from twinsift.storage.filesystem import escape_glob

Merge = Callable[[DataFrame], DataFrame]

BATCH_COLUMN = "batch_no"


def appended(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged. This is the merge function for append-only tables."""
    return rows


def keep_max_by_key(
    keys: Sequence[str], order_by: Sequence[str] = (BATCH_COLUMN,)
) -> Merge:
    """Build a merge that keeps the row with the highest ``order_by`` per key; nulls rank lowest.

    Spark also applies the rank limit before the shuffle, so hot keys do not cause skew.
    """

    def merge(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
        ranked = rows.withColumn("place", F.row_number().over(window))
        return ranked.filter(F.col("place") == 1).drop("place")

    return merge


def smallest(keys: Sequence[str], value: str) -> Merge:
    """Build a merge that keeps the minimum ``value`` per key."""
    return lambda rows: rows.groupBy(*keys).agg(F.min(value).alias(value))


def sum_by_key(keys: Sequence[str], counts: Sequence[str]) -> Merge:
    """Build a merge that sums ``counts`` per key and drops keys whose first count sums to zero."""

    def merge(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in counts))
        return totals.filter(F.col(counts[0]) != 0)

    return merge


class _Part(NamedTuple):
    """A committed directory containing the merged rows of batches ``first`` through ``last``."""

    first: int
    last: int
    path: str


class BatchTable:
    """A directory of committed batches. Existing data is never modified or deleted."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, merge: Merge = appended
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(f"{schema}, {BATCH_COLUMN} bigint")
        self._columns = self._schema.names[:-1]
        self._merge = merge

    def has(self, batch_no: int) -> bool:
        """Return whether the table already covers this batch. Batch numbers strictly increase."""
        return batch_no < self.next_batch()

    def next_batch(self) -> int:
        """Return the lowest batch number that can still be committed, or 0 for a new table."""
        return 1 + max((part.last for part in self._parts()), default=-1)

    def commit(self, batch_no: int, rows: DataFrame) -> None:
        """Commit a batch unless the table already covers it. Expects at most one row per key."""
        if not self.has(batch_no):
            self._write(batch_no, batch_no, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before a batch, which must be the last or later."""
        parts = self._live(before)
        rows = self._load(parts)
        return (self._merge(rows) if len(parts) > 1 else rows).select(*self._columns)

    def unmerged(self) -> DataFrame:
        """Scan the rows underlying :meth:`read`, including superseded ones, without a shuffle."""
        return self.since(0)

    def batch(self, batch_no: int) -> DataFrame:
        """Return the rows committed by a single batch."""
        [part] = (part for part in self._parts() if part.first == part.last == batch_no)
        return self._load([part]).select(*self._columns)

    def since(self, batch_no: int) -> DataFrame:
        """Return unmerged rows that include at least all changes from ``batch_no`` onward."""
        recent_parts = [part for part in self._live(None) if part.last >= batch_no]
        return self._load(recent_parts).select(*self._columns)

    def snapshot(self) -> None:
        """Compact all batches except the last into one directory for subsequent reads."""
        last_batch = self.next_batch() - 1
        if len(parts := self._live(last_batch)) > 1:
            self._write(0, parts[-1].last, self.read(before=last_batch))

    def superseded_paths(self) -> list[str]:
        """List the directories no longer needed by readers or by a retry of the last batch."""
        return sorted(part.path for part in set(self._parts()) - set(self._live(None)))

    def _parts(self) -> list[_Part]:
        paths = list_commits(self._spark, self._folder)
        if not all(name.replace("-", "").isdigit() for name in paths):
            raise ForeignState(
                f"{self._folder} holds a table of another format; use a new folder"
            )
        return [_Part(*map(int, name.split("-")), path) for name, path in paths.items()]

    def _live(self, before: int | None) -> list[_Part]:
        """Return the fewest parts that cover all batches prior to ``before``, oldest first."""
        live_parts: list[_Part] = []
        for part in sorted(self._parts(), key=lambda part: (part.first, -part.last)):
            is_covered = live_parts and part.last <= live_parts[-1].last
            if not is_covered and (before is None or part.last < before):
                live_parts.append(part)
        return live_parts

    def _write(self, first_batch: int, last_batch: int, rows: DataFrame) -> None:
        typed_columns = (
            F.col(field.name).cast(field.dataType) for field in self._schema
        )
        batch_df = rows.withColumn(BATCH_COLUMN, F.lit(last_batch)).select(
            *typed_columns
        )
        commit(batch_df, self._folder, f"{first_batch:010d}-{last_batch:010d}")

    def _load(self, parts: list[_Part]) -> DataFrame:
        schema = self._schema
        if not parts:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self._spark.range(0).select(*null_columns).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(escape_glob(part.path) for part in parts)
        )
