"""Skew-aware aggregations and joins.

Boilerplate and short texts produce hot keys in every corpus: an oversized bucket, a high-degree
node or a large cluster. Hot keys are detected by sampling, which only affects where a row is
processed: no rows are dropped and results do not depend on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate
from statistics import mean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinsift.limits import BROADCAST_ROWS, HOT_KEY_ROWS, SMALL_INPUT_BYTES, Limit
from twinsift.storage.filesystem import (
    count_row_groups,
    count_rows,
    list_input_files_within_limit,
    file_size,
)
from twinsift.storage.scratch import materialize

# Maximum number of hot keys to broadcast. Any key past the cap has under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLE_HITS = 50

# Limits on the number of files inspected individually before a job starts.
_SMALL_INPUT_FILES = 128
_PROBED_FILES = 16

_SPLIT_BYTES = 128 * 1024 * 1024


def _estimate_splits_per_file(spark: SparkSession, files: list[str]) -> float:
    return mean(
        (
            count_row_groups(spark, file)
            if file.endswith(".parquet")
            else math.ceil(file_size(spark, file) / _SPLIT_BYTES)
        )
        for file in files[:_PROBED_FILES]
    )


def ensure_parallelism(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Repartition across all cores if the input has too few splits; otherwise return it as is."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = list_input_files_within_limit(df, n_cores - 1)
    if files and len(files) * _estimate_splits_per_file(spark, files) < n_cores:
        return df.repartition(n_cores, *partition_columns)
    return df


def _running_totals_below(amounts: Iterable[float], limit: int) -> bool:
    return all(total < limit for total in accumulate(amounts))


def _may_have_hot_keys(df: DataFrame, limit: Limit = HOT_KEY_ROWS) -> bool:
    """Return False only if ``df`` reads Parquet files whose total row count is below ``limit``.

    Exploding into bands, endpoints or shingles yields one row per key for each stored row, so it
    cannot create hot keys.
    """
    spark = df.sparkSession
    files = list_input_files_within_limit(df, _SMALL_INPUT_FILES)
    row_counts = (
        count_rows(spark, file) if file.endswith(".parquet") else math.inf
        for file in files
    )
    return not (files and _running_totals_below(row_counts, limit.of(spark)))


def repartition_if_small(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Repartition a small input across all cores before a compute-heavy step.

    Spark sizes partitions by bytes and would run such an input in one or two tasks. Larger inputs
    already have enough partitions.
    """
    spark = df.sparkSession
    files = list_input_files_within_limit(df, _SMALL_INPUT_FILES)
    sizes = (file_size(spark, file) for file in files)
    if files and _running_totals_below(sizes, SMALL_INPUT_BYTES.of(spark)):
        return df.repartition(spark.sparkContext.defaultParallelism, *partition_columns)
    return df


def materialize_for_skew_scan(df: DataFrame, label: str) -> DataFrame:
    """Materialize an expensive ``df`` if it will also be scanned for hot keys."""
    return materialize(df, label) if _may_have_hot_keys(df) else df


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: Limit = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the keys with roughly ``limit`` or more rows and the ``n_shards`` each needs, or None."""
    if not _may_have_hot_keys(df, limit):
        return None
    row_threshold = limit.of(df.sparkSession)
    min_hits = min(_SAMPLE_HITS, row_threshold)
    frequent_keys = (
        df.select(*keys)
        .sample(min_hits / row_threshold, seed=0)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") >= min_hits)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(*keys, F.ceil(4 * F.col("count") / min_hits).alias("n_shards"))
    )
    # Most scans find no hot keys, in which case the write can be skipped.
    hot_keys = frequent_keys.toArrow()
    if not len(hot_keys):
        return None
    return materialize(
        df.sparkSession.createDataFrame(hot_keys).coalesce(1), "hot-keys"
    )


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_column: str, alias: str
) -> DataFrame:
    """Add the minimum of ``value_column`` per ``keys`` group to each row.

    Non-skewed groups take one shuffle. Rows with hot keys are not shuffled: their minima are
    aggregated map-side and broadcast back. ``df`` is scanned more than once.
    """
    keys = list(keys)
    window_min = F.min(value_column).over(Window.partitionBy(*keys))
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(alias, window_min)
    hot_minima = (
        df.join(F.broadcast(hot_keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.min(value_column).alias(alias))
    )
    non_skewed = df.join(F.broadcast(hot_keys), keys, "left_anti").withColumn(
        alias, window_min
    )
    skewed = df.join(F.broadcast(hot_minima), keys)
    return non_skewed.unionByName(skewed).select(*df.columns, alias)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_column: str, alias: str
) -> DataFrame:
    """Add the preceding ``order_column`` value within each ``keys`` group (a skew-aware ``lag``).

    Hot groups are range-partitioned by ``order_column``, and the first row of each range gets the
    last value of the previous range. That broadcast has at most one row per hot key or range.
    """
    keys = list(keys)

    def lag_over(value_column: str, order_by: str, *extra_keys: str) -> Column:
        return F.lag(value_column).over(
            Window.partitionBy(*keys, *extra_keys).orderBy(order_by)
        )

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(alias, lag_over(order_column, order_column))
    non_skewed = df.join(F.broadcast(hot_keys), keys, "left_anti")
    hot_ranges = df.join(F.broadcast(hot_keys), keys, "left_semi").repartitionByRange(
        *keys, order_column
    )
    hot_ranges = materialize(
        hot_ranges.withColumn("range_no", F.spark_partition_id()), "hot-ranges"
    )
    boundaries = (
        hot_ranges.groupBy(*keys, "range_no")
        .agg(F.max(order_column).alias("last"))
        .select(*keys, "range_no", lag_over("last", "range_no").alias("carried"))
    )
    previous = F.coalesce(lag_over(order_column, order_column, "range_no"), "carried")
    return non_skewed.select(
        *df.columns, lag_over(order_column, order_column).alias(alias)
    ).union(
        hot_ranges.join(F.broadcast(boundaries), [*keys, "range_no"]).select(
            *df.columns, previous
        )
    )


def salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    salt_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add a ``shard`` salt column to both sides of a join to spread ``hot_keys`` across tasks.

    Each hot key's rows are hashed on the ``salt_by`` columns into as many shards as the key needs.
    Only that key's rows in ``table`` are replicated to those shards.
    """
    if hot_keys is None:
        return df.withColumn("shard", F.lit(0)), table.withColumn("shard", F.lit(0))
    n_shards = F.coalesce("n_shards", F.lit(1))
    salted = df.join(F.broadcast(hot_keys), list(keys), "left").select(
        *df.columns, F.pmod(F.xxhash64(*salt_by), n_shards).alias("shard")
    )
    replicated = table.join(F.broadcast(hot_keys), list(keys), "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), n_shards - 1)).alias("shard")
    )
    return salted, replicated


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int | None = None,
    key_source: DataFrame | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has few rows per key.

    A narrow table is broadcast if ``table_rows``, a measured upper bound on its row count, is within
    the limit. Otherwise hot keys are salted on ``salt_by`` (default: all columns). Hot keys are
    detected in ``df``, or in ``key_source`` when that has the same keys and is cheaper to scan.
    """
    keys = list(keys)
    if table_rows is not None and table_rows <= BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(table), keys, how)
    hot_keys = find_hot_keys(df if key_source is None else key_source, keys)
    if hot_keys is None:
        return df.join(table, keys, how)
    salted, replicated = salt_hot_keys(df, table, keys, hot_keys, salt_by or df.columns)
    return salted.join(replicated, [*keys, "shard"], how).drop("shard")


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_right_rows: int | None = None,
) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``. Handles skew on both sides."""
    distinct_keys = right.select(*keys).distinct()
    matched = lookup_join(
        left, distinct_keys, keys, "left_semi", table_rows=n_right_rows
    )
    return matched.select(*left.columns)


def bloom_prefilter(
    df: DataFrame, key_hash: Column, target_hashes: DataFrame, n_targets: int
) -> DataFrame:
    """Keep rows whose 64-bit ``key_hash`` may be in the single-column ``target_hashes``.

    ``df`` is not shuffled. It is joined to a Bloom filter, stored as a table of 64-bit words within
    the broadcast limit. The false positive rate grows as ``n_targets`` exceeds that limit.
    """
    n_words = min(max(n_targets, 1), BROADCAST_ROWS.of(df.sparkSession))
    if not n_words:
        return df

    def locate_bits(hash_value: Column) -> tuple[Column, Column]:
        shifts = (
            F.shiftright(hash_value, offset).bitwiseAND(63).cast("int")
            for offset in (0, 6, 12)
        )
        a, b, c = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
            for shift in shifts
        )
        return F.pmod(F.shiftright(hash_value, 18), F.lit(n_words)), a.bitwiseOR(
            b
        ).bitwiseOR(c)

    word_no, mask = locate_bits(F.col("hash"))
    bloom_filter = (
        target_hashes.toDF("hash")
        .groupBy(word_no.alias("word_no"))
        .agg(F.bit_or(mask).alias("word"))
    )
    word_no, mask = locate_bits(key_hash)
    might_contain = (word_no == F.col("word_no")) & (
        F.col("word").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
