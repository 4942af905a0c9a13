"""Shared fixtures: the Spark session, test datasets and temporary data lakes."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from meterlake.queries.trial import create_temp_lake
from meterlake.session import default_settings, get_session
from tests.odd_data import write_with_edge_cases

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler or concurrent GC.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Uses a half-hour UTC offset with DST to expose time zone dependence."""
    session = get_session(
        "meterlake tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the small dataset: two weeks of readings from about twenty meters."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the medium dataset: ten times as many meters, for distribution and accuracy tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Path to a copy of the small dataset with extra rows covering the jobs' edge cases."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_with_edge_cases(small_dir, str(data_dir))
    return str(data_dir)


@pytest.fixture
def lake(spark):
    return create_temp_lake(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a default session setting for the duration of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            default_settings(spark, {key: value})
        )
