"""Shared fixtures for the Spark session and shop datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from cellarbook import get_session
from tests.messy import generate_messy_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = get_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with 7,500 orders."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample tables with 75,000 orders, enough to evaluate estimates and models."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small shop dataset with a large share of dirty records in every table."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A shop dataset in which only the campaign planning and state zone tables are populated."""
    populated = ("campaigns", "campaign_goals", "campaign_days", "state_zones")
    tables = {
        name: rows if name in populated else []
        for name, rows in generate_messy_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
