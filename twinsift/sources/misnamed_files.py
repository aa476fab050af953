"""Read text files that Spark would skip or decompress incorrectly because of their names.

Each file is a DataFrame row with a ``path`` and either a ``source`` URI that a task streams through
PyArrow or, if the storage is only accessible with the session's configuration, its ``content``.
"""

from __future__ import annotations

import io
import re
import string
from collections.abc import Iterator, Sequence
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.sources.block_streams import BlockStream
from twinsift.sources.file_scans import scan_files
from twinsift.storage import filesystem
from twinsift.storage.scratch import scratch_path

# PyArrow codec and magic byte pattern for each extension (case-insensitive) that Spark decompresses.
# Hadoop's LZ4 and Snappy files have no magic bytes but start with a small big-endian length.
_COMPRESSION_FORMATS = {
    "bz2": ("bz2", rb"BZh[1-9](1AY&SY|\x17rE8P\x90)"),
    "deflate": ("gzip", rb"\x78[\x01\x5e\x9c\xda]"),
    "gz": ("gzip", rb"\x1f\x8b"),
    "gzip": ("gzip", rb"\x1f\x8b"),
    "lz4": ("lz4_raw", rb"\x00"),
    "snappy": ("snappy", rb"\x00"),
    "zst": ("zstd", rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18"),
    "zstd": ("zstd", rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18"),
}

CODEC_EXTENSION_GLOB = "*.{%s}" % re.sub(
    "[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", ",".join(_COMPRESSION_FORMATS)
)

# Codecs that use Hadoop's block format.
_BLOCK_CODECS = ("lz4_raw", "snappy")

# Codec and magic bytes of the frame format written by the lz4 CLI. Only PyArrow decompresses it.
_FRAMED_LZ4 = "lz4_frame"
_FRAMED_LZ4_MARK = b"\x04\x22\x4d\x18"

# Framed Snappy formats, which neither Hadoop nor PyArrow can decompress.
_UNSUPPORTED_MAGIC_PATTERN = rb"\xff\x06\x00\x00sNaPpY|\x82SNAPPY"

_COPYING_SUFFIX = "._COPYING_"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_HEADER_BYTES = 16
_BATCH_BYTES = 4 << 20
_LISTING_BATCH_SIZE = 10_000

_LINES_SCHEMA = (
    "file_path string, line_counter bigint, doc_counter bigint, value binary"
)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", quote(uri, string.punctuation))
    )


def _can_stream(uri: str) -> bool:
    try:
        fs, path = resolve_arrow_path(uri)
        return fs.get_file_info(path).type == FileType.File
    except (OSError, pa.ArrowException):
        return False


def _open(source: str | None, content: bytes | None) -> pa.NativeFile:
    if source is None:
        return pa.BufferReader(content)
    fs, path = resolve_arrow_path(source)
    return fs.open_input_stream(path, compression=None)


def _detect_codec(path: str, source: str | None, content: bytes | None) -> str | None:
    """Return the PyArrow codec for a compressed file, or None for an uncompressed one."""
    codec, magic_pattern = _COMPRESSION_FORMATS.get(
        path.rpartition(".")[2].lower(), (None, b"")
    )
    if codec is None:
        return None
    with _open(source, content) as stream:
        header = stream.read(_HEADER_BYTES)
    if re.match(_UNSUPPORTED_MAGIC_PATTERN, header):
        raise ValueError(f"{path} is compressed in a form that Spark cannot read")
    if header.startswith(_FRAMED_LZ4_MARK):
        return _FRAMED_LZ4
    return codec if re.match(magic_pattern, header) else None


def file_extension(column_name: str) -> Column:
    """Extract the text after the last dot from a column of file names."""
    return F.substring_index(column_name, ".", -1)


def list_files_with_codec_extensions(spark: SparkSession, path: str) -> DataFrame:
    """List non-hidden files matching ``CODEC_EXTENSION_GLOB``, except ``.gz``, which is trusted."""
    files = scan_files(spark, path, "binaryFile", pathGlobFilter=CODEC_EXTENSION_GLOB)
    files = files.filter(~F.col("_metadata.file_name").rlike(r"^_|\.gz$"))
    files = files.selectExpr("_metadata.file_path AS path", "content")
    can_stream = F.arrow_udf(
        lambda uris: pa.array(map(_can_stream, uris.to_pylist())), "boolean"
    )
    if all(row[0] for row in files.limit(1).select(can_stream("path")).collect()):
        return files.selectExpr("path", "path AS source", "binary(NULL) AS content")
    return files.selectExpr("path", "string(NULL) AS source", "content")


def find_misleading_extensions(files: DataFrame) -> list[str]:
    """Return the extensions of uncompressed or LZ4-framed files, which Spark's reader must skip."""

    @F.arrow_udf("boolean")
    def spark_can_decompress(
        paths: pa.Array, sources: pa.Array, headers: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (paths, sources, headers))
        codecs = map(_detect_codec, *columns)
        return pa.array(
            (codec not in (None, _FRAMED_LZ4) for codec in codecs), pa.bool_()
        )

    header = F.substring("content", 1, _HEADER_BYTES)
    misnamed = files.filter(
        ~spark_can_decompress.asNondeterministic()("path", "source", header)
    )
    return [
        row[0] for row in misnamed.select(file_extension("path")).distinct().collect()
    ]


def filter_by_extensions(files: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Return the files that have one of the given extensions."""
    return files.filter(file_extension("path").isin(*extensions))


def list_files_skipped_by_spark(spark: SparkSession, path: str) -> DataFrame | None:
    """List non-hidden files that Spark skips as in-progress copies, with their ``length``.

    No Spark reader lists these files, so Hadoop's listing is written to a scratch table in batches.
    Returns None if there are no such files.
    """
    patterns = [f"{path}/[^_.]*{_COPYING_SUFFIX}"]
    if path.endswith((*"*?]}", _COPYING_SUFFIX[-1])):
        patterns.append(path)
    matched_uris = (
        uri for pattern in patterns for uri in filesystem.glob_files(spark, pattern)
    )
    visible_uris = filter(
        re.compile(f"/[^_./][^/]*{re.escape(_COPYING_SUFFIX)}$").search, matched_uris
    )
    table_path = None
    while uris := list(islice(visible_uris, _LISTING_BATCH_SIZE)):
        table_path = table_path or scratch_path(spark, "skipped-files")
        columns = {
            "path": uris,
            "source": [filesystem.resolve_mounts(spark, uri) for uri in uris],
            "content": pa.nulls(len(uris), pa.binary()),
            "length": [filesystem.file_size(spark, uri) for uri in uris],
        }
        spark.createDataFrame(pa.table(columns)).write.mode("append").parquet(
            table_path
        )
    return (
        spark.read.parquet(filesystem.escape_glob(table_path)) if table_path else None
    )


def _open_decompressed(
    path: str, source: str | None, content: bytes | None
) -> pa.NativeFile | io.IOBase:
    codec = _detect_codec(path, source, content)
    stream = _open(source, content)
    if codec in _BLOCK_CODECS:
        return io.BufferedReader(BlockStream(stream, codec))
    return pa.CompressedInputStream(stream, codec) if codec else stream


def _iter_line_batches(
    path: str, source: str | None, content: bytes | None
) -> Iterator[pa.RecordBatch]:
    line_counter, doc_counter = count(), count()
    # Latin-1 preserves the raw bytes, while the wrapper handles LF, CRLF and CR line endings.
    with io.TextIOWrapper(
        _open_decompressed(path, source, content), "latin-1"
    ) as stream:
        while lines := stream.readlines(_BATCH_BYTES):
            line_numbers = [next(line_counter) for _ in lines]
            values = [line.encode("latin-1") for line in lines]
            if line_numbers[0] == 0:
                values[0] = values[0].removeprefix(_BYTE_ORDER_MARK)
            if values[0]:
                values = [value.removesuffix(b"\n") for value in values]
                doc_numbers = pa.array(
                    [next(doc_counter) if v else None for v in values], pa.int64()
                )
                columns = [[path] * len(lines), line_numbers, doc_numbers, values]
                yield pa.record_batch(
                    columns, [column.split()[0] for column in _LINES_SCHEMA.split(",")]
                )


def read_by_content(files: DataFrame) -> DataFrame:
    """Read each line as a binary ``value``, with per-file counters of lines and non-empty lines."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            yield from _iter_line_batches(**file)

    return files.select("path", "source", "content").mapInArrow(
        read_partition, _LINES_SCHEMA
    )
