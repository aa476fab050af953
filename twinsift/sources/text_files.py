"""Read text files with one document per line and assign deterministic line numbers and IDs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinsift.limits import BROADCAST_ROWS
from twinsift.operators.skew import lookup_join
from twinsift.sources import misnamed_files
from twinsift.sources.file_scans import scan_files
from twinsift.storage import filesystem
from twinsift.storage.commits import fingerprint
from twinsift.storage.scratch import materialize, materialize_and_count

# A file, directory or glob, or a list of them.
Paths = str | Sequence[str]

_SPLIT_KEYS = ["path_idx", "file_path", "split_start"]
_POSITION_COLUMNS = [*_SPLIT_KEYS, "line_counter", "doc_counter"]

# Files with these extensions are not splittable, so each is read in full by a single task.
_UNSPLITTABLE_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_LARGE_UNSPLITTABLE_BYTES = 256 * 1024 * 1024


def _normalize_paths(paths: Paths) -> list[str]:
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if not path_list:
        raise ValueError("at least one input path is needed")
    return path_list


def _list_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    files = scan_files(spark, path, "binaryFile", **options)
    return files.selectExpr("_metadata.file_path AS path", "length", "modificationTime")


def describe_files(spark: SparkSession, paths: Paths) -> str:
    """Fingerprint file names, sizes and modification times without reading file contents."""

    def describe_path(path: str) -> tuple:
        skipped_files = misnamed_files.list_files_skipped_by_spark(spark, path)
        return fingerprint(_list_files(spark, path)), (
            [] if skipped_files is None else [fingerprint(skipped_files)]
        )

    return repr([describe_path(path) for path in _normalize_paths(paths)])


def _scan_lines(spark: SparkSession, path_idx: int, path: str) -> DataFrame:
    """Read lines with their input split and per-task counters of lines and non-empty lines."""
    if nested := next(
        filesystem.glob_files(spark, f"{path}/[^_.]*/*", folders_too=True), None
    ):
        raise ValueError(
            f"{nested} is in a subfolder of {path}; list that folder or use a glob"
        )
    compressed_files = _list_files(
        spark, path, pathGlobFilter=misnamed_files.CODEC_EXTENSION_GLOB
    )
    has_compressed = filesystem.has_input_files(compressed_files)
    files_to_check = (
        misnamed_files.list_files_with_codec_extensions(spark, path)
        if has_compressed
        else None
    )
    extensions = (
        misnamed_files.find_misleading_extensions(files_to_check)
        if has_compressed
        else []
    )
    misnamed = (
        misnamed_files.filter_by_extensions(files_to_check, extensions)
        if extensions
        else None
    )
    is_hidden = F.col("_metadata.file_name").startswith("_")
    has_misleading_extension = misnamed_files.file_extension(
        "_metadata.file_name"
    ).isin(extensions)
    raw_lines = scan_files(spark, path, "text").filter(
        ~is_hidden & ~has_misleading_extension
    )
    lines = raw_lines.select(
        "_metadata.file_path",
        F.monotonically_increasing_id().alias("line_counter"),
        F.when(F.col("value") != "", F.monotonically_increasing_id()).alias(
            "doc_counter"
        ),
        "value",
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    for fallback_files in (
        misnamed,
        misnamed_files.list_files_skipped_by_spark(spark, path),
    ):
        if fallback_files is not None:
            columns = {"value": F.col("value").cast("string"), "split_start": F.lit(0)}
            lines = lines.unionByName(
                misnamed_files.read_by_content(fallback_files).withColumns(columns)
            )
    extension = F.concat(F.lit("."), misnamed_files.file_extension("path"))
    is_large_unsplittable = extension.isin(*_UNSPLITTABLE_EXTENSIONS) & (
        F.col("length") > _LARGE_UNSPLITTABLE_BYTES
    )
    if has_compressed and not compressed_files.filter(is_large_unsplittable).isEmpty():
        lines = lines.repartition("line_counter")
    lines = lines.withColumn("path_idx", F.lit(path_idx).cast("bigint"))
    return lines.select(*_POSITION_COLUMNS, F.make_valid_utf8("value").alias("text"))


def _min_contiguous_counter(counter_col: str) -> Column:
    """Return a split's minimum counter. Gaps raise an error, as numbering adds a fixed offset."""
    min_counter = F.min(counter_col)
    has_gap = F.max(counter_col) - min_counter + 1 != F.count(counter_col)
    return F.when(
        has_gap, F.raise_error("a split was not read in one piece")
    ).otherwise(min_counter)


def _range_partition_splits(lines: DataFrame) -> DataFrame:
    """Aggregate counts per split, range-partition them by path and add the partition ID."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        F.count("line_counter").alias("n_lines"),
        F.count("doc_counter").alias("n_docs"),
        _min_contiguous_counter("line_counter").alias("first_line"),
        _min_contiguous_counter("doc_counter").alias("first_doc"),
    )
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    partitioned = splits.withColumn("path", decoded_path).repartitionByRange(
        "path_idx", "path"
    )
    return partitioned.withColumn("range_no", F.spark_partition_id())


def _compute_split_offsets(splits: DataFrame) -> DataFrame:
    """Compute the offsets that convert each split's counters to line numbers and document IDs.

    Running sums are computed within each range partition; only one total per range is collected.
    """
    totals = dict(splits.groupBy("range_no").sum("n_docs").collect())
    ordered_totals = (
        totals.get(range_no, 0) for range_no in range(max(totals, default=0))
    )
    range_offsets = F.lit(list(accumulate(ordered_totals, initial=0)))

    def sum_preceding(count_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy("range_no", *partition_cols).orderBy(
            "path_idx", "path", "split_start"
        )
        return F.sum(count_col).over(window) - F.col(count_col)

    docs_before = range_offsets[F.col("range_no")] + sum_preceding("n_docs")
    return splits.select(
        *_SPLIT_KEYS,
        F.substring_index("path", "/", -1).alias("file_name"),
        (docs_before - F.col("first_doc")).alias("doc_shift"),
        (sum_preceding("n_lines", "path_idx", "path") - F.col("first_line") + 1).alias(
            "line_shift"
        ),
    )


def _read_numbered_lines(
    spark: SparkSession, paths: Paths, derive: Callable[[DataFrame], DataFrame] | None
) -> DataFrame:
    lines = reduce(
        DataFrame.union,
        (_scan_lines(spark, *entry) for entry in enumerate(_normalize_paths(paths))),
    )
    lines = materialize(derive(lines) if derive else lines, "lines")
    splits, n_splits = materialize_and_count(_range_partition_splits(lines), "splits")
    numbered = lookup_join(
        lines, _compute_split_offsets(splits), _SPLIT_KEYS, table_rows=n_splits
    ).select(
        (F.col("doc_counter") + F.col("doc_shift")).alias("doc_id"),
        *([] if isinstance(paths, str) else ["path_idx"]),
        "file_name",
        (F.col("line_counter") + F.col("line_shift")).alias("line_no"),
        *(name for name in lines.columns if name not in _POSITION_COLUMNS),
    )
    # With too many splits to broadcast, the join shuffles. Materialize it to avoid repeating that.
    return (
        numbered
        if n_splits <= BROADCAST_ROWS.of(spark)
        else materialize(numbered, "numbered")
    )


def read_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read a file, directory or glob as rows of ``file_name``, 1-based ``line_no`` and ``text``.

    Passing a list of paths adds ``path_idx``, the index in that list. A file is decompressed if its
    extension and magic bytes indicate the same codec; both the Hadoop and lz4 CLI formats of LZ4
    are supported. Names starting with ``_`` or ``.`` are skipped. Subdirectories and paths that
    match nothing raise an error. Lines end with LF, CRLF or CR. A leading byte order mark is
    stripped and malformed UTF-8 is replaced with U+FFFD.
    """
    return _read_numbered_lines(spark, path, None).drop("doc_id")


def read_documents(
    spark: SparkSession,
    path: Paths,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read non-empty lines with a consecutive 0-based ``doc_id`` in path, file and line order.

    Files are read once and the lines are materialized, so IDs are independent of Spark's input
    splits and the lines need no sort. ``derive`` may replace ``text`` with something smaller, such
    as a signature, before materialization; it must preserve all rows and the other columns.
    """
    return _read_numbered_lines(spark, path, derive).filter(F.col("doc_id").isNotNull())
