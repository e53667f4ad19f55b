"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starwright.session import build_session, session_setting
from starwright.sources.extracts import Sources
from tests.awkward import generate_edge_case_tables
from tests.building import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:

        def apply_settings(settings: dict[str, str]) -> None:
            for name, value in settings.items():
                stack.enter_context(session_setting(spark, name, value))

        yield apply_settings


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Stop AQE from coalescing small test data into a single partition, which would hide bugs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path: Path) -> str:
    """Return a warehouse root path that does not exist yet."""
    return str(tmp_path / "warehouses")


@pytest.fixture
def sources_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Sources]:
    """Return a factory that builds the current sources from literal records keyed by table name."""
    return lambda **tables: Sources(
        spark, write_sources(tmp_path_factory.mktemp("sources"), **tables), extract_no=2
    )
