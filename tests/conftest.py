"""Shared fixtures for the Spark session, sample data and scratch warehouse."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logweir.plans.access_logs import ACCESS_LOGS_TABLE
from logweir.session import build_session
from logweir.sinks.table import Table
from logweir.sinks.warehouse import Warehouse
from tests.awkward_fleet import write_edge_case_fleet
from tests.building import FeedBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a DST time zone, which must not affect any result. Failed tasks are retried once."""
    base_dir = tmp_path_factory.getbasetemp() / "spark"
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("logweir-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample feeds for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def feeds(spark: SparkSession, tmp_path: Path) -> FeedBuilder:
    return FeedBuilder(tmp_path / "feeds", spark)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def access_logs(warehouse: Warehouse) -> Table:
    return warehouse.table(ACCESS_LOGS_TABLE)
