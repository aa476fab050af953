from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import LARGE_SCALE_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.shuffle.partitions", 4)
        # Several queries run concurrently, and finished streams leave their state on the heap.
        .config("spark.driver.memory", "3g")
        # Reduce per-job overhead, since the suite runs many small jobs.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        # Fault injection can fail the same stage several times in a row.
        .config("spark.stage.maxConsecutiveAttempts", 20)
        # Use a time zone with DST transitions; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_scale(spark) -> Iterator[None]:
    """Lower the size thresholds so a few hundred rows exercise the large-scale code paths."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["default limits", "large scale"])
def any_scale(request, spark) -> Iterator[None]:
    with session_settings(
        spark, LARGE_SCALE_CONF if request.param == "large scale" else {}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="class", params=["sample", "odd", "empty"])
def data_dir(request, spark) -> Iterator[str]:
    """Yield each test data directory; the edge-case data uses the large-scale code paths."""
    with session_settings(spark, LARGE_SCALE_CONF if request.param == "odd" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")
