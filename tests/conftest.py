"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from depmine import start_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import shrink_limits

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # A time zone with a half-hour offset and DST exposes unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.log.level": "ERROR",
    }
    session = start_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory, small_data: str) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, like=Path(small_data), seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory, small_data: str) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir, like=Path(small_data))
    return str(data_dir)


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    shrink_limits(monkeypatch)


@pytest.fixture(params=["as it is", "as if large"])
def either_size(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    if request.param == "as if large":
        shrink_limits(monkeypatch)
