import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillcast.operators.lookup import BROADCAST_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # On tiny tables, capturing the call site of every expression takes longer than processing the data.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Codegen compilation also dominates, unless the code is cached and its classes are resolved locally.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_test_data_dir("sf0.1")


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins for all lookup tables."""
    overrides = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
