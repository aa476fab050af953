"""Test correctness and partition balance on skewed data where a third of the rows share one key."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_query_plan, session_settings
from twinsift.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from twinsift.operators import skew
from twinsift.queries.inputs import corpus
from twinsift.storage.scratch import materialize

N_ROWS = 30_000


@pytest.fixture
def rows(spark, large_scale):
    with session_settings(
        spark, {HOT_KEY_ROWS.key: 500, "spark.sql.shuffle.partitions": 16}
    ):
        key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 4001)
        yield spark.range(N_ROWS, numPartitions=8).select(key.alias("key"), "id")


def max_partition_fraction(df):
    """Return the largest partition's fraction of rows. Hashing all columns prevents pruning."""
    counts = df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(F.hash("*")))
    return max(row[1] for row in counts.collect()) / N_ROWS


def test_find_hot_keys_returns_only_skewed_key(rows):
    assert [row.key for row in skew.find_hot_keys(rows, ["key"]).collect()] == [-1]
    assert skew.find_hot_keys(rows, ["id"]) is None


def test_group_minimum_matches_window_min_without_skew(rows):
    result = skew.with_group_minimum(rows, ["key"], "id", "lowest")
    expected = rows.withColumn("lowest", F.min("id").over(Window.partitionBy("key")))
    assert_rows_equal(result, expected)
    assert (
        max_partition_fraction(result) < 0.12 < 1 / 3 < max_partition_fraction(expected)
    )


def test_with_previous_matches_window_lag_without_skew(rows):
    result = skew.with_previous(rows, ["key"], "id", "previous")
    window = Window.partitionBy("key").orderBy("id")
    assert_rows_equal(result, rows.withColumn("previous", F.lag("id").over(window)))
    assert max_partition_fraction(result) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [-1, 0])
def test_lookup_join_matches_regular_join_without_skew(spark, rows, how, first_key):
    lookup_df = spark.range(first_key, 2000).selectExpr("id AS key", "2 * id AS value")
    result = skew.lookup_join(rows, lookup_df, ["key"], how)
    assert_rows_equal(result, rows.join(lookup_df, "key", how))
    assert max_partition_fraction(result) < 0.12


def test_lookup_join_broadcasts_only_within_row_limit(spark, rows):
    lookup_df = spark.range(100)
    with session_settings(spark, {BROADCAST_ROWS.key: 100}):
        assert "Broadcast" in get_query_plan(
            skew.lookup_join(rows, lookup_df, ["id"], table_rows=100)
        )
        assert "Broadcast" not in get_query_plan(
            skew.lookup_join(rows, lookup_df, ["id"], table_rows=101)
        )
        assert "Broadcast" not in get_query_plan(
            skew.lookup_join(rows, lookup_df, ["id"])
        )


def test_ensure_parallelism_repartitions_only_with_too_few_splits(
    spark, sample_dir, tmp_path
):
    single_file_df = corpus(spark, sample_dir)
    assert "Exchange" in get_query_plan(
        skew.ensure_parallelism(single_file_df, ["doc_id"])
    )
    single_file_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/many"
    )
    multi_file_df = spark.read.parquet(f"{tmp_path}/many")
    assert skew.ensure_parallelism(multi_file_df, ["doc_id"]) is multi_file_df


def test_small_input_is_repartitioned_to_default_parallelism(spark, sample_dir):
    single_partition_df = corpus(spark, sample_dir).coalesce(1)
    repartitioned_df = skew.repartition_if_small(single_partition_df, ["doc_id"])
    assert_rows_equal(repartitioned_df, single_partition_df)
    n_partitions = repartitioned_df.select(F.spark_partition_id()).distinct().count()
    assert n_partitions == spark.sparkContext.defaultParallelism


def test_highly_compressible_bucket_is_sharded_with_default_settings(spark):
    bucket_df = materialize(spark.range(3_000_000).selectExpr("7 AS key"), "bucket")
    [hot_key] = skew.find_hot_keys(bucket_df, ["key"]).collect()
    assert 3_000_000 / hot_key.n_shards < HOT_KEY_ROWS.default
