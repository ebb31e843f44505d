"""Shared Spark session and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import LARGE_SCALE_CONF, write_warehouse
from wardledger.session import session_builder, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("wardledger-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    """Disable broadcasts of unbounded tables and split skewed groups above a few dozen rows."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """A realistic warehouse of about 30,000 transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    """A realistic warehouse of about 300,000 transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """A small warehouse with nulls, duplicates, ties, hot keys and edge-case text."""
    return write_warehouse(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A warehouse in which every table is empty."""
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})
