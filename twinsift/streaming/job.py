"""Shared support for streaming jobs: work folders, restart recovery and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinsift.storage.batch_table import BatchTable, Merge, appended
from twinsift.storage.commits import pin_work_folder
from twinsift.storage.filesystem import escape_glob
from twinsift.storage.scratch import scratch_path, scratch_scope

# Work folders with a different format version are rejected because their checkpoint state is incompatible.
_FORMAT_VERSION = 3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files from a folder or glob as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint, state and tables in one work folder.

    On restart, Spark replays the incomplete micro-batch with the same batch number and state.
    Table commits are idempotent per batch number, so no row is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: str = "") -> None:
        pin_work_folder(
            spark, folder, repr((type(self).__name__, _FORMAT_VERSION, settings))
        )
        self._spark = spark
        self._folder = folder
        self._tables: list[BatchTable] = []

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = (
            self._updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def process(self, updates: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch.

        Updates are staged to Parquet first so the state advances exactly once. This also lets the
        remaining work run in the job's own session, since Spark disables adaptive query execution
        in a stateful stream's session.
        """
        with scratch_scope(self._spark):
            path = scratch_path(self._spark, "updates")
            updates.write.parquet(path)
            staged_updates = self._spark.read.schema(updates.schema).parquet(
                escape_glob(path)
            )
            self._apply(staged_updates, staged_updates.count(), batch_no)

    def snapshot(self) -> list[str]:
        """Compact each table into a snapshot and return the superseded paths. The job must be stopped."""
        for table in self._tables:
            table.snapshot()
        return [path for table in self._tables for path in table.superseded_paths()]

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _updates(self, stream: DataFrame) -> DataFrame:
        """Build the streaming transformations: signature computation and any stateful operations."""

    @abstractmethod
    def _apply(self, updates: DataFrame, n_updates: int, batch_no: int) -> None:
        """Commit the batch's changes to each table."""

    def _table(self, name: str, schema: str, merge: Merge = appended) -> BatchTable:
        self._tables.append(
            BatchTable(self._spark, f"{self._folder}/{name}", schema, merge)
        )
        return self._tables[-1]
