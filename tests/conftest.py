"""Spark session and data directory fixtures shared by all tests."""

import itertools
import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from startally.session import HOT_KEY_ROWS, build_session
from startally.sources.filesystem import FileSystem
from startally.sources.scratch import CHECKPOINT_DIR
from tests.made_up import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        # On tables this small, the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("startally-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Create a session that forces large-data code paths and uses a time zone with a half-hour offset.

    Broadcast joins are disabled, the hot-key threshold is low, and sorted groups are always split into slices.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    session.conf.set(HOT_KEY_ROWS, "10")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request) -> SparkSession:
    """Parametrize a test over the small-data and large-data code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at_marker(monkeypatch) -> Callable[..., None]:
    """Return a function that injects one failure just before or after the n-th subsequent marker file is created."""
    create_marker = FileSystem.create_marker

    def inject_failure(n: int = 1, after: bool = False) -> None:
        call_counter = itertools.count(1)

        def create_marker_or_fail(fs: FileSystem, path: str) -> None:
            should_fail = next(call_counter) == n
            if after or not should_fail:
                create_marker(fs, path)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(FileSystem, "create_marker", create_marker_or_fail)

    return inject_failure


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
