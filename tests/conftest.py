"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.builders import read_rows, write_tables
from tests.odd_rows import EDGE_CASE_ROWS

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Simulate large inputs by disabling partition coalescing and automatic broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def large_files(monkeypatch):
    """Make keyed tables treat every layer as large, so it is searched instead of rewritten."""
    monkeypatch.setattr("cursorsift.sources.keyed_table.SMALL_LAYER_BYTES", 0)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    """Tables with a few hundred labeled records, enough to evaluate a model."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_dir, tmp_path_factory) -> str:
    """The sf0.001 tables with handwritten edge-case rows appended."""
    tables = {
        name: read_rows(data_dir / "sf0.001", name) + rows
        for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)
