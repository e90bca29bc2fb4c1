"""Shared fixtures: a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward_data
from tripledger.session import build_session

# Short queries finish before the JVM's optimizing JIT compiler pays off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST, since results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tripledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir / 'derby.log'}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    """Return a data directory with a few thousand generated trips."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Return a data directory with enough generated trips to test estimates and models."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a data directory of hand-built tables in which nearly every row is an edge case."""
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.build_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a data directory in which every table is empty."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
