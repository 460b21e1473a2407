"""Shared fixtures for Spark sessions, test data and warehouses."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.operators.skew import HOT_ROWS_SETTING
from starloom.plans.colocation import BUCKET_ROWS_SETTING
from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_source

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session that shuffles, partitions and salts small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(HOT_ROWS_SETTING, "6")
    return session


@pytest.fixture(scope="session")
def bucketing(spark: SparkSession) -> SparkSession:
    """Return a session where edge-case tables fill five buckets and are too large to broadcast."""
    session = spark.newSession()
    tables = make_edge_case_tables(seed=1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set(
        BUCKET_ROWS_SETTING, (len(tables["payment"]) + len(tables["rental"])) // 5 + 1
    )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
