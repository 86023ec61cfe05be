"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from gridmatch.session import build_session
from tests.support import odd_tables
from tests.support.frames import new_session_without_broadcast, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a non-UTC session with broadcast joins disabled to mimic plans for large tables."""
    session = new_session_without_broadcast(spark)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["broadcast", "shuffle"])
def either_spark(request, spark, shuffling_spark):
    return spark if request.param == "broadcast" else shuffling_spark


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Return the rows of the edge-case tables, keyed by table name."""
    return odd_tables.build_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
