from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import snapshots
from tests.support import LocalBucket

PROVIDED_SNAPSHOTS = ("sf0.001", "sf0.01", "sf0.1")


def data_folder() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        required = ", ".join(PROVIDED_SNAPSHOTS)
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {required}", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def snapshot_dir(tmp_path_factory):
    """Return a function that resolves a provided or generated snapshot's directory by name."""
    cache = {}

    def get_snapshot_dir(name: str) -> str:
        if name in PROVIDED_SNAPSHOTS:
            return str(data_folder() / name)
        if name not in cache:
            cache[name] = snapshots.write(
                tmp_path_factory.mktemp(name), **snapshots.SNAPSHOT_BUILDERS[name]()
            )
        return cache[name]

    return get_snapshot_dir


@pytest.fixture
def bucket(tmp_path) -> LocalBucket:
    # The brackets, spaces and percent sign expose code that treats the path as a glob or a URL.
    return LocalBucket(str(tmp_path / "bucket [1] 50%"))
