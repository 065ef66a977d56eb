"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadcast import settings
from loadcast.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On small inputs, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "checkpoints"),
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.getbasetemp() / "warehouse"
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session whose low thresholds trigger the code paths for large series and lookups.

    Its time zone observes DST, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(settings.MIN_BLOCK_ROWS.name, "16")
    session.conf.set(settings.IN_MEMORY_QUANTILE_ROWS.name, "150")
    session.conf.set(settings.BROADCAST_BYTES.name, "0")
    session.conf.set("spark.sql.session.timeZone", "Europe/London")
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request) -> SparkSession:
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def inputs(
    spark, strained, sample_dir, awkward_dir
) -> dict[str, tuple[SparkSession, str]]:
    """Return the session and input directory for each end-to-end test configuration."""
    return {"sample": (spark, sample_dir), "awkward": (strained, awkward_dir)}


@pytest.fixture
def lake_root(tmp_path) -> str:
    return str(tmp_path / "lake")
