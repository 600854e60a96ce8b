"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rackrank.session import build_session
from tests import shops
from tests.helpers import NO_BROADCAST_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample retail dataset with a few hundred buyers per week."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case dataset with hot keys, gaps, ties, nulls and malformed text."""
    return shops.write_data_folder(
        tmp_path_factory.mktemp("awkward"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset of 18 purchases, small enough to compute expected results by hand."""
    return shops.write_data_folder(
        tmp_path_factory.mktemp("tiny"), shops.make_tiny_tables()
    )


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        yield
