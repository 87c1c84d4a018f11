"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from firmtree.scratch import BROADCAST_LIMIT_SETTING
from firmtree.session import get_session
from tests.brute_force.basics import Tables
from tests.odd_tables import build_edge_case_tables, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a non-UTC session time zone to verify that dates and hours are computed in UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    """Return handwritten tables consisting mostly of edge cases."""
    return Tables(
        write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    """Return empty input tables."""
    return Tables(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session")
def sample() -> Tables:
    """Return generated tables large enough to exercise row limits, approximations and models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans by disabling size-based broadcasts and partition coalescing."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
