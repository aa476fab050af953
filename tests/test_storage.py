from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from twinsift.storage import scratch
from twinsift.storage.batch_table import BatchTable, keep_max_by_key, sum_by_key

COUNTS_SCHEMA = "key string, n bigint"


def session_without_checkpoints(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://cluster"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_folder(session_without_checkpoints(master))


def test_local_session_sets_default_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch.tempfile, "tempdir", str(tmp_path))
    session = session_without_checkpoints("local[2]")
    scratch.checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = scratch.materialize(spark.range(3), "outside")
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        _, n_odd = scratch.materialize_and_count(
            spark.range(5), "inside", F.col("id") % 2 == 1
        )
        assert (n_odd, len(set(checkpoint_dir.iterdir()) - paths_before)) == (2, 1)
    assert (set(checkpoint_dir.iterdir()), unscoped_df.count()) == (paths_before, 3)


def test_commit_is_idempotent_and_earlier_versions_stay_readable(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key(["key"], ["n"]))
    assert_rows_equal(table.read(), [])
    table.commit(0, create_df(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA))
    for _ in range(2):
        table.commit(1, create_df(spark, [("a", -1), ("b", 5)], COUNTS_SCHEMA))
    assert_rows_equal(table.read(), [("b", 7)])
    assert_rows_equal(table.read(before=1), [("a", 1), ("b", 2)])


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, keep_max_by_key(["key"]))
    table.commit(0, create_df(spark, [("a", 1)], COUNTS_SCHEMA))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'a' AS key", "6 DIV (id - 3) AS n"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.commit(1, failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    table.commit(1, create_df(spark, [("a", 0)], COUNTS_SCHEMA))
    assert_rows_equal(table.read(), [("a", 0)])


@pytest.mark.parametrize(
    ("merge", "fold"),
    [(sum_by_key(["key"], ["n"]), sum), (keep_max_by_key(["key"]), max)],
)
def test_snapshots_limit_directories_read(spark, tmp_path, merge, fold):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, merge)
    for batch_id in range(1, 8):
        table.commit(batch_id, create_df(spark, [("a", batch_id)], COUNTS_SCHEMA))
        if batch_id % 3 == 0:
            table.snapshot()
        assert_rows_equal(table.read(), [("a", fold(range(1, batch_id + 1)))])
    input_files = table.read().inputFiles() + table.read(before=7).inputFiles()
    input_dirs = {Path(file).parent.name for file in input_files}
    superseded_dirs = {Path(path).name for path in table.superseded_paths()}
    assert len(input_dirs) <= 3
    assert superseded_dirs == {path.name for path in tmp_path.iterdir()} - input_dirs
