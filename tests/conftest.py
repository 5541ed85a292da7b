"""Shared fixtures for the Spark session, input table directories and query results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, nullcontext
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession

from shardalign.session import local_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.settings import cramped_limits, session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session(
        4, {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def cramped(spark: SparkSession) -> Iterator[None]:
    with cramped_limits(spark):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd-tables")))


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="session")
def query_runs(
    request: pytest.FixtureRequest, spark: SparkSession, tables: str, odd_tables: str
) -> dict:
    """Run the queries in the selected tests' markers, with reduced limits for the edge-case tables.

    The queries run concurrently, which is faster and verifies that they share no scratch space.
    """
    queries = dict.fromkeys(
        mark.kwargs["run"]
        for item in request.session.items
        for mark in item.iter_markers("query")
    )
    with (
        cramped_limits(spark) if tables == odd_tables else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, tables).collect(), query
            )
            for query in queries
        }


@pytest.fixture
def rows(
    request: pytest.FixtureRequest, query_runs: dict[Callable, Future]
) -> list[Row]:
    """Return the result of the query in the test's ``query`` marker."""
    return query_runs[request.node.get_closest_marker("query").kwargs["run"]].result()
