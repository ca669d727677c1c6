"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest
from helpers import TABLE_SCHEMAS, write_input
from network import make_dirty_tables, make_weather_tables

from gaugecast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table_root() -> Path:
    """Root directory of the test tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def _write_input_tables(input_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table_name in TABLE_SCHEMAS:
        write_input(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


@pytest.fixture(scope="session")
def small_dir(table_root) -> str:
    return str(table_root / "sf0.001")


@pytest.fixture(scope="session")
def weather_dir(tmp_path_factory) -> str:
    """Input directory with a few stations whose rainfall is learnable, plus some that are hard to train on."""
    return _write_input_tables(
        tmp_path_factory.mktemp("weather"), make_weather_tables()
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Input directory with dirty data: nulls, non-finite values, duplicates and unusual names."""
    return _write_input_tables(tmp_path_factory.mktemp("odd"), make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return _write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
