"""Read and write cluster files: one line per cluster, with the root id before the other member ids.

All output goes through Spark's text writer and the session's Hadoop configuration, so any file
system the session can access is supported. Lines can be any length: long ones are never held in
memory. A directory is complete only once it has a ``_SUCCESS`` marker. Other marker files record
its provenance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinsift.functions.batches import iter_sorted_groups
from twinsift.limits import LINE_IDS
from twinsift.operators.components import filter_non_roots
from twinsift.operators.skew import find_hot_keys, lookup_join
from twinsift.storage import filesystem
from twinsift.storage.commits import ForeignState, digest
from twinsift.storage.scratch import materialize_and_count, scratch_path, scratch_scope

_SUCCESS_MARKER = "_SUCCESS"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Maximum size of a 64-bit id as text, including its sign and separator.
_ID_BYTES = 21

_SPLIT_KEYS = ["file_key", "split_start"]


def _write_whole_lines(members: DataFrame, path: str) -> None:
    ids = F.sort_array(F.collect_list("doc_id")).cast("array<string>")
    lines = members.groupBy("component").agg(F.concat_ws(" ", "component", ids))
    lines.drop("component").write.options(**_NO_SUCCESS_MARKER_OPTIONS).text(path)


def _write_long_lines(members: DataFrame, roots: DataFrame, path: str) -> None:
    """Sort and write each line's ids in parallel, then concatenate its committed part files.

    Spark terminates every row with a separator, here a space. The last one becomes a newline.
    """
    spark = members.sparkSession
    parts_dir = scratch_path(members.sparkSession, "line-parts")
    ids = members.union(roots.select("component", "component")).orderBy(
        "component", "doc_id"
    )
    writer = ids.withColumn("doc_id", F.col("doc_id").cast("string")).write.partitionBy(
        "component"
    )
    writer.option("maxRecordsPerFile", 0).text(
        parts_dir, compression="none", lineSep=" "
    )
    for (root,) in roots.toLocalIterator():
        files = filesystem.glob_files(
            spark, f"{filesystem.escape_glob(parts_dir)}/*={root}/part-*"
        )
        sorted_files = sorted(
            files, key=lambda uri: int(re.search(r"part-(\d+)[^/]*$", uri)[1])
        )
        filesystem.concatenate_files(
            spark, sorted_files, f"{path}/part-line-{root}.txt", last_byte=b"\n"
        )


def write_clusters(labels: DataFrame, path: str, **provenance: str) -> None:
    """Write each non-singleton cluster as a line of ascending ids to a new directory of text files.

    ``provenance`` describes the inputs that produced the labels, for :func:`validate_provenance`.
    Spark's committer discards output from failed and duplicate task attempts, and the ``_SUCCESS``
    marker is written last.
    """
    spark = labels.sparkSession
    members = filter_non_roots(labels).select("component", "doc_id")
    filesystem.require_absent(spark, path)
    with scratch_scope(spark):
        hot_keys = find_hot_keys(members, ["component"], LINE_IDS)
        if hot_keys is None:
            _write_whole_lines(members, path)
        else:
            roots = F.broadcast(hot_keys.select("component"))
            _write_whole_lines(members.join(roots, "component", "left_anti"), path)
            _write_long_lines(
                members.join(roots, "component"), hot_keys.select("component"), path
            )
    for name, description in provenance.items():
        filesystem.touch(spark, f"{path}/_{name}-{digest(description)}")
    filesystem.touch(spark, f"{path}/{_SUCCESS_MARKER}")


def validate_provenance(spark: SparkSession, path: str, **provenance: str) -> None:
    """Raise ``ForeignState`` if ``path`` was not written with the given provenance."""
    for name, description in provenance.items():
        if not filesystem.exists(spark, f"{path}/_{name}-{digest(description)}"):
            raise ForeignState(f"{path} was not made from the {name} given now")


def _finished(spark: SparkSession, path: str) -> str:
    if not filesystem.exists(spark, f"{path}/{_SUCCESS_MARKER}"):
        raise ValueError(
            f"{path} is not a finished folder of cluster lines: it has no {_SUCCESS_MARKER}"
        )
    return filesystem.escape_glob(path)


def read_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``line``, with its root as ``component`` and its id count as ``n_docs``."""
    lines = spark.read.text(_finished(spark, path)).toDF("line")
    root = F.substring_index("line", " ", 1).cast("bigint").alias("component")
    n_spaces = F.length("line") - F.length(F.replace("line", F.lit(" ")))
    return lines.select(root, (n_spaces + 1).cast("bigint").alias("n_docs"), "line")


def _labels_by_line(lines: DataFrame) -> DataFrame:
    ids = lines.select(
        F.array_remove(F.split("value", " "), "").cast("array<bigint>").alias("ids")
    )
    ids_with_root = ids.select("ids", F.get("ids", 0).alias("component"))
    return ids_with_root.select(F.explode("ids").alias("doc_id"), "component")


def _forward_fill_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forward-fill each line's ``root`` to the subsequent ids in the same input split."""
    for (_, split_start), split_batches in iter_sorted_groups(batches, _SPLIT_KEYS):
        last_root = None
        for batch in split_batches:
            if last_root is None:
                last_root = batch["root" if split_start else "doc_id"][:1]
            roots = pc.fill_null_forward(pa.concat_arrays([last_root, batch["root"]]))
            yield batch.drop_columns("root").append_column("root", roots[1:])
            last_root = roots[-1:]


def _labels_by_id(tokens: DataFrame) -> DataFrame:
    """Parse labels from space-delimited tokens.

    A line that starts in an earlier input split inherits the last root from the preceding splits.
    """
    ids = tokens.select(
        F.xxhash64("_metadata.file_path").alias("file_key"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.posexplode(F.split("value", "\r?\n")).alias("n_breaks", "digits"),
    )
    doc_id = F.col("digits").cast("bigint")
    row_order = F.monotonically_increasing_id()
    columns = {
        "doc_id": doc_id,
        "place": row_order,
        "root": F.when(F.col("n_breaks") > 0, doc_id),
    }
    ids = ids.filter("digits != ''").withColumns(columns).drop("n_breaks", "digits")
    filled = ids.mapInArrow(_forward_fill_roots, ids.schema)
    last_roots = filled.groupBy(*_SPLIT_KEYS).agg(
        F.max_by("root", "place").alias("root")
    )
    file_window = Window.partitionBy("file_key").orderBy("split_start")
    previous_root = F.last("root", True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited_roots = last_roots.select(*_SPLIT_KEYS, previous_root.alias("carried"))
    inherited_roots, n_splits = materialize_and_count(inherited_roots, "carried-roots")
    joined = lookup_join(filled, inherited_roots, _SPLIT_KEYS, table_rows=n_splits)
    return joined.selectExpr("doc_id", "coalesce(root, carried) AS component")


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of cluster files as one row per id, labelled with the first id on its line.

    The ids are not shuffled. Files large enough to contain a long line are read one id at a time.
    """
    escaped_path = _finished(spark, path)
    max_bytes = LINE_IDS.of(spark) * _ID_BYTES
    is_small = F.col("_metadata.file_size") <= max_bytes
    labels = _labels_by_line(spark.read.text(escaped_path).filter(is_small))
    if filesystem.total_size(spark, path) <= max_bytes:
        return labels
    return labels.union(
        _labels_by_id(spark.read.text(escaped_path, lineSep=" ").filter(~is_small))
    )
