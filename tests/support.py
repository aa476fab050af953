"""Test helpers for building inputs, comparing results and inspecting query plans."""

from __future__ import annotations

import io
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift import limits
from twinsift.sources.tables import SCHEMAS
from twinsift.streaming.job import StreamJob, read_parquet_stream

LARGE_SCALE_CONF = {
    limits.SMALL_INPUT_BYTES.key: 0,
    limits.HOT_KEY_ROWS.key: 10,
    limits.BROADCAST_ROWS.key: 0,
    limits.TASK_EDGES.key: 60,
    limits.LINE_IDS.key: 20,
    limits.TILE_SIGNATURES.key: 4,
    limits.BLOCK_SIGNATURES.key: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def read_table_rows(folder: str, table_name: str) -> list[tuple]:
    """Read a Parquet table as row tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def assert_matches_sql(actual_df: DataFrame, query: str, folder: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        cursor = connection.execute(query)
        expected_dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    assert [
        (name, dtype.replace("string", "varchar")) for name, dtype in actual_df.dtypes
    ] == expected_dtypes
    assert_rows_equal(actual_df, expected)


def feed_stream(job: StreamJob, df: DataFrame, source_dir: Path) -> None:
    """Append ``df`` to the source directory and run the streaming job on all available data."""
    df.write.mode("append").parquet(str(source_dir))
    job.catch_up(
        read_parquet_stream(df.sparkSession, str(source_dir), df.schema.toDDL())
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def task_totals(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Aggregate I/O and shuffle metrics from Spark's event log for tasks run in the block.

    The yielded counter is populated only after the block exits.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    settings = sc.getConf().set("spark.eventLog.compress", "false")
    settings.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), settings
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    totals = Counter()
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
            totals["rows_written"] += metrics["Output Metrics"]["Records Written"]
            totals["bytes_shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
