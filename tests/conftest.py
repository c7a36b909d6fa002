"""Shared fixtures for the Spark session, streaming harness and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.rig import StreamHarness


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session with a fractional-hour UTC offset, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.driver.memory", "6g")
        # Disable the C2 JIT compiler: the tests run many small plans once each, so it costs more than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def rig(spark, tmp_path):
    """Return a streaming test harness backed by fresh temporary directories."""
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a shared dataset large enough to contain every kind of data quality issue."""
    return _get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    """Return the path to the smallest shared dataset."""
    return _get_shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to the largest shared dataset, for models that need many labels."""
    return _get_shared_data_dir("sf0.1")


def _get_shared_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
