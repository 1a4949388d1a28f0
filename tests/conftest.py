"""Shared fixtures for the local Spark session and the test data directories."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tidecast.runtime import build_session

# The tests run thousands of tiny queries, for which the optimising JIT compiler (C2) costs more time than it saves.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g"
JVM_OPTIONS += " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark):
    """Override ``spark.tidecast`` size settings for one test so small inputs exercise the large-scale code paths."""
    overridden_keys = set()

    def set_overrides(**overrides):
        for name, value in overrides.items():
            overridden_keys.add(f"spark.tidecast.{name}")
            spark.conf.set(f"spark.tidecast.{name}", str(value))

    yield set_overrides
    for key in overridden_keys:
        spark.conf.unset(key)
