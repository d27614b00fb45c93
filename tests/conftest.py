"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from crosspaths.operators.skew import HOT_ROWS_SETTING
from crosspaths.session import local_session
from crosspaths.sources.scratch import CHECKPOINT_DIR_KEY, scratch_scope
from crosspaths.sources.stored_table import NUM_BUCKETS_KEY
from tests.support import recording_writer
from tests.workload import measure
from tests.worlds import make_edge_case_dataset, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # On tiny inputs the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        NUM_BUCKETS_KEY: "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    with patch.object(type(session.range(0)), "write", property(recording_writer)):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Return a session that simulates large inputs: a low hot-key threshold and no auto-broadcast.

    Its time zone is far from UTC, which must not affect results either.
    """
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "60")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture
def unaided(spark) -> SparkSession:
    """Return a session with auto-broadcast, AQE skew joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "5000")
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "24",
        "adaptive.skewJoin.enabled": "false",
        "adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def measured(spark, tmp_path):
    """Return a helper that runs a function with its own event log and summarizes task metrics."""
    return partial(measure, spark, tmp_path)


@pytest.fixture(autouse=True)
def clean_scratch(spark):
    with scratch_scope(spark):
        yield


def _sample(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(data_dir, name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _sample("sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return _sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _sample("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_dataset(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
