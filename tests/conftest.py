"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.made_up import generate_synthetic_rows
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that serves as the sample tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The next three settings reduce per-job overhead, since the tests run many small jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request):
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def large_sample():
    """Tables with enough test rows to distinguish models by held-out accuracy."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    return Tables.create(
        tmp_path_factory.mktemp("made_up"), **generate_synthetic_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Tables.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["made_up", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["made_up", "sample", "empty"])
def any_tables(request):
    return request.getfixturevalue(request.param)
