"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.samples import EdgeCaseTableGenerator, Tables, land, sentence_encoder
from trendloom.session import build_session, session_settings
from trendloom.settings import BROADCAST_THRESHOLD_BYTES_KEY, SKEW_THRESHOLD_ROWS_KEY
from trendloom.sources.warehouse import Warehouse

# Force the large-input code paths on a few hundred rows: skewed keys are split and broadcast joins are disabled.
LARGE_INPUT_CONF = {
    SKEW_THRESHOLD_ROWS_KEY: "16",
    BROADCAST_THRESHOLD_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Queries on a few hundred rows finish too quickly to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables() -> Tables:
    return EdgeCaseTableGenerator(1).tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory) -> str:
    return land(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return land(
        tmp_path_factory.mktemp("empty"), {"sentence_encoder": sentence_encoder()}
    )


@pytest.fixture(params=["recorded_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the same warehouse root, simulating a new application without a persistent catalog."""
    return Warehouse(
        warehouse.spark, warehouse.root, f"test_{uuid4().hex}", warehouse.table_format
    )
