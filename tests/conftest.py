"""Shared test fixtures. TEST_DATA_DIR points to the directory with the sf0.001, sf0.01 and sf0.1 tables."""

import os
from pathlib import Path

import pytest

from tests.builders import write_tables
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop_data():
    """Return a function that maps a scale factor such as `sf0.01` to its retail data directory."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale_factor: str(root / scale_factor)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.open(spark, str(tmp_path / "lake"))


@pytest.fixture
def data_folder(spark, tmp_path):
    """Return a function that appends rows, keyed by table name, to a per-test data directory and returns its path."""
    return lambda **rows: write_tables(tmp_path / "data", **rows)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
