"""Spark file readers tuned for directories that may contain many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DEFAULT_SCAN_CONF = {
    # Spark's default open cost adds 4 MiB per file, so only a few small files fit in a partition
    # and every downstream step runs with many tiny tasks.
    "spark.sql.files.openCostInBytes": str(16 * 1024),
    # Listing with block locations also fetches each file's owner. On local or network mounts,
    # Hadoop does this by spawning one process per file, sequentially.
    "spark.sql.sources.ignoreDataLocality": "true",
}


def scan_files(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Read a path with its ``_metadata`` column, in partitions sized by bytes.

    The two scan settings are not reader options, so the scan is configured in a separate session.
    The caller's settings are copied to it, override these defaults, and are never modified.
    """
    scan_session = spark.newSession()
    for key, value in (
        _DEFAULT_SCAN_CONF | spark.conf.getAll
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    df = scan_session.read.load(path, file_format, **options).select("*", "_metadata")
    # A union runs in the session of its left side, which here is the caller's.
    null_columns = (F.lit(None).cast(dtype).alias(name) for name, dtype in df.dtypes)
    return spark.range(0).select(*null_columns).limit(0).union(df)
