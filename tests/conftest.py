"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fieldbrief.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_source
from tests.doubles import CallLog


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session that retries failed tasks once. Results must not depend on its time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1g -Xmn512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical_source() -> str:
    """Path to a realistic dataset of about 300 trials."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_source() -> str:
    """Path to a realistic dataset of about 3,000 trials, for tests of statistical accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def source_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """A factory that writes the given tables to a new source directory and returns its path."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def calls(tmp_path_factory: pytest.TempPathFactory) -> CallLog:
    return CallLog(tmp_path_factory.mktemp("calls"))
