"""Shared fixtures for the Spark session and test exports."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caregraph.graph.store import StoredGraph
from caregraph.loading.loader import Load
from caregraph.plans import PLANS
from caregraph.session import build_session
from caregraph.sources.export import Export
from tests.exports import generate_dirty_export, write_export

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    # The tests run many short jobs, which finish faster without the JVM's optimizing compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("caregraph-tests", "local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the sample export directory, or skip the test if ``TEST_DATA_DIR`` is not set."""
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("messy"), **generate_dirty_export(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def messy_graph(spark: SparkSession, messy_dir: str) -> StoredGraph:
    """Load the full dirty export in a single pass. The graph is shared, so tests must not modify it."""
    return Load.of_datasets(Export(spark, messy_dir), PLANS).write()


@pytest.fixture
def make_export(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Export]:
    """Return a factory that builds an export from rows by table name. Omitted columns are null, omitted tables empty."""
    return lambda **tables: Export(
        spark, write_export(tmp_path_factory.mktemp("export"), **tables)
    )
