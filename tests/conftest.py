"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from erstwhile import build_session
from tests.support import STRESS_SETTINGS, session_with_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, too short to benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session configured so that a few dozen rows trigger the hot-key code paths."""
    return session_with_settings(spark, STRESS_SETTINGS)


@pytest.fixture(params=["plain", "strained"])
def either_spark(request, spark, strained_spark):
    return spark if request.param == "plain" else strained_spark


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
