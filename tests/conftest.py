"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from hearthlog.session import build_session
from tests.brute_force import BruteForce
from tests.odd_fleet import EdgeCaseFleetGenerator, write_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a non-UTC zone to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Test data is tiny, so favor fast JIT compilation and small memory pages.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
        ),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample captures sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory) -> str:
    return write_capture(
        tmp_path_factory.mktemp("odd"), EdgeCaseFleetGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def expected(odd_capture) -> BruteForce:
    return BruteForce(odd_capture)
