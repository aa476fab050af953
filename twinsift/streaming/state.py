"""State tracking across micro-batches, using a streaming aggregation in Spark's state store.

Spark looks up only the keys in the current batch, so batch cost is independent of state size.
Partial aggregation prevents a hot bucket from overloading a single task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators.buckets import BUCKET_KEYS
from twinsift.profiles import Profile


def _batch_number() -> Column:
    """Return a column with the current micro-batch number, read from the task's local properties."""

    @F.arrow_udf("bigint")
    def get_batch_number(rows: pa.Array) -> pa.Array:
        batch_no = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        return pa.repeat(batch_no, len(rows))

    return get_batch_number.asNondeterministic()(F.lit(True))


def signature_buckets(profile: Profile) -> Column:
    """Return the array of buckets for ``row.signature``, or an empty array for skipped short texts."""
    bands = profile.banding.bands(F.col("row.signature"))
    buckets = F.transform(
        bands, lambda band, i: F.struct(band.alias("band"), i.alias("band_idx"))
    )
    return (
        F.filter(buckets, lambda _: ~F.col("row.is_short"))
        if profile.skip_short
        else buckets
    )


def track_bucket_state(
    stream: DataFrame,
    buckets: Column,
    value: Column,
    known_buckets: DataFrame | None = None,
) -> DataFrame:
    """Track every distinct row in a stream and the minimum ``value`` in each of its ``buckets``.

    Both expressions can reference ``batch_no`` and the ``row`` struct, which holds the stream's
    columns. ``known_buckets`` is an optional stream of additional buckets, each with a ``value``.
    Read a batch's updates with :func:`get_first_seen_rows` and :func:`get_touched_buckets`.
    """
    rows = stream.select(F.struct("*").alias("row"), _batch_number().alias("batch_no"))
    exploded = rows.withColumn(
        "bucket", F.explode(F.concat(buckets, F.array(F.lit(None))))
    )
    is_row_entry = F.isnull("bucket")
    state_entries = exploded.withColumns(
        {
            "value": F.when(~is_row_entry, value),
            "row": F.when(is_row_entry, F.col("row")),
        }
    )
    if known_buckets is not None:
        known_buckets = known_buckets.select(
            F.struct(*BUCKET_KEYS).alias("bucket"), "value"
        )
        state_entries = state_entries.unionByName(
            known_buckets, allowMissingColumns=True
        )
    agg_exprs = F.min("batch_no").alias("since"), F.min("value").alias("value")
    return state_entries.groupBy("bucket", "row").agg(*agg_exprs)


def get_first_seen_rows(updates: DataFrame, batch_no: int) -> DataFrame:
    """Return the distinct rows first seen in the given batch."""
    return updates.filter(F.isnull("bucket") & (F.col("since") == batch_no)).select(
        "row.*"
    )


def get_touched_buckets(updates: DataFrame) -> DataFrame:
    """Return the batch's buckets with their ``value`` and the first batch to add rows to each (``since``)."""
    touched = updates.filter("bucket IS NOT NULL AND since IS NOT NULL")
    return touched.select("bucket.*", "value", "since")
