"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from saldo.session import build_session
from saldo.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import NO_BROADCAST, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Retain executions so that tests can inspect their query plans.
            "spark.sql.ui.retainedExecutions": "100000",
            "spark.sql.maxMetadataStringLength": "1000",
            # Avoid recompiling the same generated code across thousands of tiny jobs.
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return a function that maps a scale factor to its sample table directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale="sf0.01": str(root / scale)


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(spark, output_dir, seed=1)
    return output_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast, like the growing tables in production."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["broadcast", "shuffle"])
def either_join(spark, request):
    with settings(spark, request.param):
        yield
