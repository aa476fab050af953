"""File operations missing from Spark's readers and writers, for any Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession


def _get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers, including session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, before the job computes its output."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI with its scheme and authority."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file that does not exist yet."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller created."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_files(
    spark: SparkSession, glob: str, folders_too: bool = False
) -> Iterator[str]:
    """Return an iterator over the URIs of the files matching a glob."""
    fs, pattern = _resolve_path(spark, glob)
    statuses = (
        status
        for status in fs.globStatus(pattern) or ()
        if folders_too or status.isFile()
    )
    return (status.getPath().toUri().toASCIIString() for status in statuses)


def list_subfolders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the sorted names of the immediate subdirectories that contain ``file_name``."""
    fs, pattern = _resolve_path(spark, f"{escape_glob(folder)}/*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def _resolve_uri(spark: SparkSession, uri: str):
    return _resolve_path(spark, getattr(spark._jvm, "java.net.URI")(uri))


def has_input_files(df: DataFrame) -> bool:
    """Return whether ``df`` has any input files."""
    return len(df._jdf.inputFiles()) > 0


def list_input_files_within_limit(df: DataFrame, limit: int) -> list[str]:
    """Return the input files of ``df``, or an empty list if there are more than ``limit``."""
    files = [] if df.isStreaming else df._jdf.inputFiles()
    return list(files) if len(files) <= limit else []


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_uri(spark, uri)
    return fs.getFileStatus(hadoop_path).getLen()


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def resolve_mounts(spark: SparkSession, uri: str) -> str:
    """Resolve mount points and return the file's URI on the underlying storage."""
    fs, hadoop_path = _resolve_uri(spark, uri)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def concatenate_files(
    spark: SparkSession, uris: Sequence[str], path: str, last_byte: bytes
) -> None:
    """Concatenate files, replace the final byte with ``last_byte`` and publish atomically."""
    folder, _, name = path.rpartition("/")
    (fs, temp_path), (_, target_path) = _resolve_path(
        spark, f"{folder}/.{name}"
    ), _resolve_path(spark, path)
    copy = getattr(spark._jvm, "org.apache.commons.io.IOUtils").copyLarge
    with closing(fs.create(temp_path, False)) as output:
        for uri in uris:
            source_fs, source_path = _resolve_uri(spark, uri)
            with closing(source_fs.open(source_path)) as part:
                copy(part, output, 0, file_size(spark, uri) - (uri == uris[-1]))
        output.write(last_byte)
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


@lru_cache(maxsize=1)
def _make_parquet_opener(spark: SparkSession) -> Callable:
    """Return a function that opens a Parquet file by URI.

    Cached because looking up the JVM classes takes longer than reading a footer.
    """
    class_names = "hadoop.ParquetFileReader", "hadoop.util.HadoopInputFile"
    reader_cls, input_file_cls = (
        getattr(spark._jvm, f"org.apache.parquet.{name}") for name in class_names
    )
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(spark._jvm, "java.net.URI")
    hadoop_conf = _get_hadoop_conf(spark)
    open_file = reader_cls.open
    from_path = input_file_cls.fromPath
    return lambda file_uri: closing(
        open_file(from_path(path_cls(uri_cls(file_uri)), hadoop_conf))
    )


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return a Parquet file's row group count, which is its maximum read parallelism."""
    with _make_parquet_opener(spark)(uri) as reader:
        return reader.getRowGroups().size()


def count_rows(spark: SparkSession, uri: str) -> int:
    """Return the row count from a Parquet file's footer."""
    with _make_parquet_opener(spark)(uri) as reader:
        return reader.getRecordCount()
