"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from runledger.session import build_session, preferring
from runledger.sources.tables import ALL_TABLES
from tests.awkward import generate_edge_case_tables
from tests.support import write_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # A fractional UTC offset and daylight saving expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that applies Spark settings until the test ends."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(preferring(spark, conf))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with a few thousand runs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with ties, boundary values, nulls and duplicates."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table, rows in generate_edge_case_tables().items():
        write_rows(rows, table.schema, table.path_in(data_dir))
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in ALL_TABLES:
        write_rows([], table.schema, table.path_in(data_dir))
    return data_dir
