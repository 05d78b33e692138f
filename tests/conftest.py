import os

import pytest
from undertone.session import build_session
from undertone.sources.tables import read_table

CONCURRENT_JOBS = 6
SCALES = {"small": "sf0.001", "medium": "sf0.01"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with DST to expose unintended conversions of naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class LazyDataDirs(dict):
    """Resolves dataset paths lazily, so only tests that use them require TEST_DATA_DIR."""

    def __missing__(self, name):
        return f"{os.environ['TEST_DATA_DIR']}/{SCALES[name]}"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
