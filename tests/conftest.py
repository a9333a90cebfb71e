import os
from pathlib import Path

import pytest

from hazemark.session import build_session

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries a failed task once, to mimic a cluster."""
    session = build_session("local[*, 2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a dataset with all twelve tables and about 150,000 fact rows."""
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    """Return the path to a dataset with all twelve tables and about 12,000 fact rows."""
    return _get_data_folder("sf0.001")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(settings) -> None:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
